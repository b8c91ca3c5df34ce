"""Helpers for whitespace and empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as defined by HTML. Spark's trim() strips only spaces; \s also matches vertical tabs.
ASCII_SPACE = " \t\n\f\r"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.trim(text, F.lit(ASCII_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_null_or_empty(text: Column) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings are not empty."""
    return F.coalesce(text, F.lit("")) == ""
