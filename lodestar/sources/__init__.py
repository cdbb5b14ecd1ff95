"""Readers and writers: Parquet tables, earlier-run peak tables, wide score
matrices and CSV shard output."""
