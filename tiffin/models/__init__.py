"""Estimation and prediction models for warehouse data. Anything that scales with data volume is kept as a table."""
