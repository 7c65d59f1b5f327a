"""Column-level helpers: every function maps Columns to a Column and stays JVM-side."""
