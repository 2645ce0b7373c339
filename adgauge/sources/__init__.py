"""Readers and writers for Parquet, CSV, SQL, relational databases and versioned tables."""
