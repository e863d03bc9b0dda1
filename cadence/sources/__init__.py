"""Sources: the Parquet tables and the CSV text of delivered feed files."""
