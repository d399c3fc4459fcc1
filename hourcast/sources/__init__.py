"""Data sources and sinks: Parquet inputs, the store, spreadsheets and databases."""
