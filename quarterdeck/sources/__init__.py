"""Sources and sinks: Parquet tables, raw CSV exports, catalog tables, views and CSV exports."""
