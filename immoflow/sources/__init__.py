"""Reading the given tables, the layered table store, and CSV files."""
