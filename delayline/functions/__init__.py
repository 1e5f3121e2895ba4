"""Column-level helpers built from Spark SQL expressions (no Python per row)."""
