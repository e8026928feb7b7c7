"""Readers and writers: CSV files, relational databases and the Parquet warehouse."""
