"""Reports on payouts, deliveries, customers and products."""
