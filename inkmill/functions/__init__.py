"""Spark SQL column expressions for text patterns, keys and statistics."""
