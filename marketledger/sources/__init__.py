"""Input readers, API response parsing and Parquet table storage."""
