"""Readers and writers: Parquet tables, Avro and JSON tick files, topics, snapshots."""
