"""Parquet tables, progress metadata and scratch space on shared storage."""
