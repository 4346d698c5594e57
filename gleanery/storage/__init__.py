"""Storage layer: plain Parquet and CSV folders on any file system that Spark supports."""
