"""Readers: project tables, CSV snapshots, partitioned Parquet trees, JSON over HTTP."""
