"""Schema definitions, readers and writers for Parquet, CSV, JSON and database tables."""
