"""Page recommendations using item-based collaborative filtering.

Two pages are neighbours when a client first viewed them within a few pages of each other. A
candidate's score is the sum of its neighbour weights (``vote``) from the pages the client has seen,
plus a popularity prior, so cold-start clients get the most popular pages. The cost is linear in the
number of views: no step pairs all of a client's pages or cross joins clients with pages.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import WEEK, timestamp_literal
from footfall.functions.urls import is_page
from footfall.operators.joins import lookup_join
from footfall.operators.keys import assign_ids
from footfall.operators.neighbours import sorted_neighbourhood_pairs
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources import VersionedTable
from footfall.sources.scratch import materialize

RECOMMENDATIONS_TABLE = "page_recommendations"
RELATED_PAGES_TABLE = "related_pages"
HIT_REPORT_NAME = "recommendation_hits"

# Votes are scaled to integers so that their sums don't depend on aggregation order.
_VOTE_SCALE = 10**9
_RANK_BLOCK_SIZE = 1_024

log = logging.getLogger(__name__)


class PageRecommender:
    """Co-occurrence recommender built from ``views`` with ``client_id``, ``ts`` and ``path``.

    Page ids start at 1 and are ordered by distinct client count descending, then by path.
    """

    def __init__(self, views: DataFrame):
        first_views = materialize(
            views.groupBy("client_id", "path").agg(F.min("ts").alias("ts"))
        )
        popularity = materialize(
            first_views.groupBy("path").agg((-F.count("*")).alias("fewer"))
        )
        vote = F.floor(-F.col("fewer") / max(first_views.count(), 1) * _VOTE_SCALE)
        ranked = assign_ids(popularity, ["fewer", "path"]).select("id", "path", vote)
        self.pages = materialize(ranked.toDF("page", "path", "popular_vote"))
        indexed_views = lookup_join(first_views, self.pages, "path")
        self.seen = materialize(indexed_views.select("client_id", "ts", "page"))

    def neighbours(
        self, span: int = 8, n_kept: int = 25, smoothing: int = 50
    ) -> DataFrame:
        """Return the top ``n_kept`` neighbours of each ``page``, weighted by ``vote``.

        The vote is the ``other`` page's share of all co-occurrences within ``span`` positions.
        ``smoothing`` is added to the denominator to down-weight pages with few views.
        """
        pairs = sorted_neighbourhood_pairs(
            self.seen, ["client_id"], ["ts", "page"], "page", span
        )
        symmetric_pairs = pairs.selectExpr(
            "stack(2, page, other, other, page) AS (page, other)"
        )
        counts = materialize(symmetric_pairs.groupBy("page", "other").count())
        totals = counts.groupBy("page").agg(F.sum("count").alias("total"))
        rank = F.row_number().over(
            Window.partitionBy("page").orderBy(F.desc("count"), "other")
        )
        top_neighbours = counts.withColumn("place", rank).filter(
            F.col("place") <= n_kept
        )
        vote = F.floor(
            F.col("count") / (F.col("total") + smoothing) * _VOTE_SCALE
        ).alias("vote")
        return materialize(
            top_neighbours.join(totals, "page").select("page", "other", vote)
        )

    def related_pages(self, neighbours: DataFrame) -> DataFrame:
        """Return each ``path``'s ``neighbours`` as ``related_path``, best first by ``position``.

        These can be shown to visitors with no history. ``share`` is the vote on a 0 to 1 scale.
        """
        position = F.row_number().over(
            Window.partitionBy("page").orderBy(F.desc("vote"), "other")
        )
        paths = self.pages.select("page", "path")
        ranked = neighbours.withColumn("position", position).join(paths, "page")
        return lookup_join(ranked, paths.toDF("other", "related_path"), "other").select(
            "path",
            "position",
            "related_path",
            (F.col("vote") / _VOTE_SCALE).alias("share"),
        )

    def recommend(
        self,
        neighbours: DataFrame | None,
        n_pages: int = 10,
        clients: DataFrame | None = None,
    ) -> DataFrame:
        """Return each client's top ``n_pages`` unseen pages, ranked by ``position``.

        If ``neighbours`` is None, pages are ranked by popularity alone. If ``clients`` is given,
        the result is restricted to its ``client_id`` values.
        """
        seen = self.seen
        if clients is not None:
            seen = lookup_join(
                seen, clients.select("client_id"), "client_id", "left_semi"
            )
        candidates = _get_popular_candidates(seen, n_pages)
        if neighbours is not None:
            neighbour_votes = seen.join(neighbours, "page")
            candidates = candidates.union(
                neighbour_votes.select("client_id", "other", "vote")
            )
        unseen = (
            candidates.unionByName(seen, allowMissingColumns=True)
            .groupBy("client_id", "page")
            .agg(F.sum("vote").alias("vote"), F.count("ts").alias("n_seen"))
            .filter("n_seen = 0")
        )
        score = F.col("vote") + F.col("popular_vote")
        rank_window = Window.partitionBy("client_id").orderBy(score.desc(), "page")
        return (
            lookup_join(unseen, self.pages, "page", "inner")
            .select(
                "client_id", F.row_number().over(rank_window).alias("position"), "path"
            )
            .filter(F.col("position") <= n_pages)
        )


def _get_popular_candidates(seen: DataFrame, n_pages: int) -> DataFrame:
    """Return the ``k + n_pages`` most popular page ids for a client that has seen ``k`` pages.

    At most ``k`` of them have been seen, which leaves at least ``n_pages`` candidates.
    """
    block_start = F.col("first")
    max_rank = F.col("count") + n_pages
    page_ids = F.sequence(
        block_start, F.least(block_start + _RANK_BLOCK_SIZE - 1, max_rank)
    )
    return (
        seen.groupBy("client_id")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANK_BLOCK_SIZE)))
        )
        .select("client_id", F.explode(page_ids).alias("page"), F.lit(0).alias("vote"))
    )


def get_page_views(requests: DataFrame) -> DataFrame:
    """Return ``client_id``, ``ts`` and ``path`` of successful page GETs by known clients."""
    successful_gets = filter_trackable_requests(requests).filter(
        "http_method = 'GET' AND status = 200"
    )
    return successful_gets.filter(is_page(F.col("path"))).select(
        "client_id", "ts", "path"
    )


def recommend_pages(
    requests: DataFrame, cutoff: datetime, output_folder: str, n_pages: int = 10
) -> DataFrame:
    """Train on the views before ``cutoff``, then write and return ``page_recommendations``.

    ``hit`` is whether the client viewed the page in the holdout week starting at ``cutoff``. The
    single-row ``recommendation_hits`` table compares the hit count with a popularity baseline.
    The model itself is written to ``related_pages``.
    """
    spark = requests.sparkSession
    views = get_page_views(requests)
    ts = F.col("ts")
    model = PageRecommender(views.filter(ts < timestamp_literal(cutoff)))
    holdout_views = views.filter(
        (ts >= timestamp_literal(cutoff)) & (ts < timestamp_literal(cutoff + WEEK))
    )
    holdout = materialize(
        holdout_views.select("client_id", "path", F.lit(True).alias("hit")).distinct()
    )

    neighbours = model.neighbours()
    related_table = VersionedTable(spark, f"{output_folder}/{RELATED_PAGES_TABLE}")
    related_table.replace(model.related_pages(neighbours))
    output_table = VersionedTable(spark, f"{output_folder}/{RECOMMENDATIONS_TABLE}")
    recommendations = model.recommend(neighbours, n_pages)
    output_table.replace(
        lookup_join(recommendations, holdout, ["client_id", "path"]).fillna(
            False, "hit"
        )
    )

    baseline = model.recommend(
        None, n_pages, clients=holdout.select("client_id").distinct()
    )
    metric_dfs = {
        "n_tested_clients": holdout.select("client_id").intersect(
            model.seen.select("client_id")
        ),
        "n_hits": output_table.read().filter("hit"),
        "n_popular_hits": baseline.join(holdout, ["client_id", "path"]),
    }
    counts = {name: df.count() for name, df in metric_dfs.items()}
    report = (
        spark.range(1)
        .select([F.lit(n).cast("long") for n in counts.values()])
        .toDF(*counts)
    )
    VersionedTable(spark, f"{output_folder}/{HIT_REPORT_NAME}").replace(report)
    log.info("%(n_hits)d hits; the most popular pages have %(n_popular_hits)d", counts)
    return output_table.read()
