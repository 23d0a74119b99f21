"""Data sources and sinks: Parquet, CSV, uploads, reports and output tables."""
