"""Column functions composed entirely of Spark's built-in expressions."""
