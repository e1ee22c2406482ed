"""Readers: Parquet tables, CSV export lines and message topics."""
