"""Readers and writers: Parquet tables, topic logs and streams, CSV corpora."""
