"""Column-to-column functions: the per-value rules, as native Spark expressions."""
