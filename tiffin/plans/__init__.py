"""Warehouse table definitions, transformations and load steps."""
