"""Data sources and sinks: hourly CSV partitions, Parquet, catalog tables and databases."""
