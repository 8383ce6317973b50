"""Readers and writers: Parquet tables, raw dumps, snapshot files, datasets."""
