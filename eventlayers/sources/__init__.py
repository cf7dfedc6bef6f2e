"""I/O for landing directories, Parquet tables, the catalog and JSON records."""
