"""Readers and writers for raw files, Parquet tables and output directories. Paths can be any Hadoop URI."""
