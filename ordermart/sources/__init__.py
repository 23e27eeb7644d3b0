"""Readers and writers for CSV landing directories, Parquet layers, databases and bulk-index files."""
