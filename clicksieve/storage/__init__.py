"""Output storage: atomically committed Parquet folders and external stores."""
