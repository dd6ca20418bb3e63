"""Data quality audits that explain warehouse figures: rejected records, conflicts and reconciliation gaps."""
