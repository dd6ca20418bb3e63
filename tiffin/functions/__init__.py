"""Column expressions for JSON documents, timestamps, money and the payout tariff."""
