"""Table sources and sinks: Parquet tables, the text access log, CSV and JSON exchange."""
