"""Writers: CSV snapshots and (partitioned) Snappy Parquet with save modes."""
