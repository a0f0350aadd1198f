"""Table sources and sinks: declared schemas, Parquet scans, CSV and binary files."""
