"""Writers for two CSV dialects and for incrementally updated Parquet tables."""
