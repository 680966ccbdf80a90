"""Sources and sinks: raw Parquet folders, CSV and ZIP snapshots, and the versioned table store."""
