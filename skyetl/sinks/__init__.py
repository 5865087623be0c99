"""Writers for Parquet tables, keyed stores and CSV exports. All writes are idempotent."""
