"""Scalar functions. Each takes a column or its name and returns a native Spark ``Column``."""
