"""An optimiser barrier that evaluates expensive columns exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new ``columns`` so that each is evaluated once per row, at this point in the plan.

    Predicate pushdown moves a filter below ``withColumn`` by inlining the column's expression at
    every reference. Over a chain of pattern matches those copies multiply. Spark never inlines the
    output of a generator, so the columns are produced by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
