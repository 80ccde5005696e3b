"""Sources and sinks: Parquet scans with lineage, named tables, source checks."""
