"""Check hosts against the site's allow list.

A pattern matches a host exactly, ignoring case. A pattern ``.d`` also matches ``d`` and every host
that ends in ``.d``. No other wildcards are supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import null_if_empty
from footfall.functions.urls import normalise_host
from footfall.operators.patterns import PatternTable
from footfall.operators.pinning import with_pinned


class AllowList:
    """A host allow list of any size, reusable across batch and streaming DataFrames."""

    def __init__(self, patterns: DataFrame):
        # Prepending a dot and reversing the host turns domain suffix matching into prefix matching.
        pattern = F.lower("pattern")
        is_domain = pattern.startswith(".")
        rules = patterns.filter("pattern <> ''").select(
            F.when(is_domain, "prefix").otherwise("exact").alias("kind"),
            F.when(is_domain, F.reverse(pattern))
            .otherwise(_reverse_host(pattern))
            .alias("pattern"),
            F.lit(True).alias("outcome"),
        )
        self._patterns = PatternTable(rules)

    def check(self, df: DataFrame, host: str = "host") -> DataFrame:
        """Add ``host_name``, the normalised ``host`` header, and the ``host_allowed`` flag."""
        return self.flag(
            with_pinned(df, host_name=normalise_host(F.col(host))), "host_name"
        )

    def flag(self, df: DataFrame, host: str) -> DataFrame:
        """Add ``host_allowed`` for a ``host`` column that is already normalised."""
        matched = self._patterns.match(
            df, _reverse_host(null_if_empty(F.col(host))), "host_allowed"
        )
        return matched.withColumn("host_allowed", F.isnotnull("host_allowed"))


def filter_hosts(df: DataFrame, host: str, patterns: DataFrame) -> DataFrame:
    """Keep the rows whose raw ``host`` header matches the allow list once normalised."""
    return (
        check_hosts(df, patterns, host)
        .filter("host_allowed")
        .drop("host_name", "host_allowed")
    )


def check_hosts(df: DataFrame, patterns: DataFrame, host: str = "host") -> DataFrame:
    """Add ``host_name``, the normalised ``host`` header, and the ``host_allowed`` flag."""
    return AllowList(patterns).check(df, host)


def flag_allowed(df: DataFrame, host: str, patterns: DataFrame) -> DataFrame:
    """Add ``host_allowed`` for a normalised ``host``. Null and empty hosts are never allowed."""
    return AllowList(patterns).flag(df, host)


def _reverse_host(host: Column) -> Column:
    return F.reverse(F.concat(F.lit("."), host))
