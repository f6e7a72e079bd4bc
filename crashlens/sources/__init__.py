"""Sources and sinks: Parquet and CSV files, and catalog tables."""
