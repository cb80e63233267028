"""Readers and writers for LibSVM and CSV text, Parquet tables, and incrementally updated tables."""
