"""Storage I/O: feeds, CSV, Parquet, change logs and the Gold catalog."""
