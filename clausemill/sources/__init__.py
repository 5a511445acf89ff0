"""Readers and writers for Parquet tables, the archive directory tree, the name file and CSV exports."""
