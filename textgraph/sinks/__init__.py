"""Writers: Parquet or JSON Lines outputs, per-batch folders and atomic snapshots."""
