"""Read exports, workbooks and CSV files, and write tables."""
