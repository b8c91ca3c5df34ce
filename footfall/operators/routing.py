"""Match request paths against the route table.

A route has a ``priority``, a ``kind``, a literal ``pattern``, a ``handler`` and a ``template``. An
``exact`` route matches a path equal to its pattern, and a ``prefix`` route matches any path that
starts with it. Matching is case-sensitive, and the lowest ``priority`` value takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.patterns import PatternTable

UNMATCHED = "unmatched"


class Router:
    """An index over a route table of any size, reusable across batch and streaming DataFrames."""

    def __init__(self, routes: DataFrame):
        route = F.struct("priority", "handler", "template").alias("outcome")
        self._patterns = PatternTable(routes.select("kind", "pattern", route))

    @property
    def shuffles(self) -> bool:
        """Whether the route table is too large to broadcast, so that lookups need a shuffle."""
        return self._patterns.shuffles

    def look_up(self, df: DataFrame, path: Column, **fields: str) -> DataFrame:
        """Add fields of the best matching route, given as ``new_column="field"``, or nulls."""
        routed = self._patterns.match(df, path, "_route").drop(*fields)
        route_columns = {name: F.col("_route")[field] for name, field in fields.items()}
        return routed.withColumns(route_columns).drop("_route")

    def with_handler(self, requests: DataFrame) -> DataFrame:
        """Add the ``handler`` of each request's route, or ``unmatched``."""
        routed = self.look_up(requests, F.col("path"), handler="handler")
        return routed.withColumn("handler", F.coalesce("handler", F.lit(UNMATCHED)))


def resolve_routes(df: DataFrame, path: str, routes: DataFrame) -> DataFrame:
    """Add ``handler`` and ``template`` of the first route that matches ``path``, or nulls."""
    return Router(routes).look_up(
        df, F.col(path), handler="handler", template="template"
    )


def with_handler(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``handler`` that reports group by: the matching route's, or ``unmatched``."""
    return Router(routes).with_handler(requests)


def join_matching_routes(df: DataFrame, path: str, routes: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every route that matches ``path``, adding a ``route`` struct.

    A path starts with a pattern only if its prefix of the same length equals the pattern. Each path
    is therefore exploded into one join key per distinct pattern length, which allows an equi-join.
    """
    # Safe to collect: k distinct lengths require about k * k / 2 characters of patterns.
    prefix_routes = routes.filter(F.col("kind") == "prefix")
    (lengths,) = prefix_routes.agg(F.collect_set(F.length("pattern"))).first()

    def build_join_key(kind: str, pattern: Column) -> Column:
        return F.struct(F.lit(kind).alias("_kind"), pattern.alias("_pattern"))

    candidate_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"), lambda n: n <= F.length(path)
    )
    join_keys = F.array_append(
        F.transform(
            candidate_lengths, lambda n: build_join_key("prefix", F.left(path, n))
        ),
        build_join_key("exact", F.col(path)),
    )
    keyed_routes = routes.select(
        F.col("kind").alias("_kind"),
        F.col("pattern").alias("_pattern"),
        F.struct(*routes.columns).alias("route"),
    )
    matches = df.select("*", F.inline(join_keys)).join(
        keyed_routes, ["_kind", "_pattern"]
    )
    return matches.drop("_kind", "_pattern")
