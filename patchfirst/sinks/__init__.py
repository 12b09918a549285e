"""Parquet table definitions and utilities to create, overwrite, tag and describe tables."""
