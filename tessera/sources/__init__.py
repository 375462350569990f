"""Sources and sinks: Parquet and CSV reads, safe column names, versioned tables."""
