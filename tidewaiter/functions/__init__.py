"""Column functions. All use built-in Spark expressions and tolerate malformed values."""
