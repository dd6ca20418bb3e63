"""Parquet storage on the cluster's shared file system: keyed tables, load progress and intermediate results."""
