"""Readers and writers for text files, Parquet directories, the warehouse, databases and SQL."""
