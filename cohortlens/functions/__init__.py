"""Row-level and aggregate expressions, built entirely from Spark's built-in functions."""
