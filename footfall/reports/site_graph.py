"""Graph reports over the site's pages, links and redirects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.responses import is_redirect, is_success
from footfall.functions.urls import is_home_page
from footfall.operators import graphs
from footfall.operators.joins import lookup_join
from footfall.operators.links import get_latest_fetches, extract_page_links
from footfall.sources.scratch import materialize


def link_graph(site_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the link graph as pages (``node``, ``url``) and distinct edges (``src``, ``dst``).

    A page has an edge to every other fetched page that any of its fetches links or redirects to.
    Nodes have numeric IDs so that iterative algorithms don't shuffle URLs. The IDs are
    nondeterministic, so they are materialized before use.
    """
    urls = site_pages.select("url").distinct()
    pages = materialize(
        urls.select(F.monotonically_increasing_id().alias("node"), "url")
    )
    redirects = site_pages.select("url", "redirect_to").dropna()
    links = (
        extract_page_links(site_pages)
        .select("url", "target")
        .union(redirects)
        .distinct()
    )
    links = lookup_join(links, pages.toDF("dst", "target"), "target", "inner")
    links = lookup_join(links, pages.toDF("src", "url"), "url", "inner")
    return pages, materialize(links.select("src", "dst").filter("src <> dst"))


def page_rank(site_pages: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank ``score``, in-degree and out-degree."""
    pages, edges = link_graph(site_pages)
    ranks = graphs.compute_page_rank(pages, edges, damping)
    return pages.join(ranks, "node").select("url", "n_in", "n_out", "score")


def click_depth(site_pages: DataFrame) -> DataFrame:
    """Compute the shortest path length from any home page to each page; null if unreachable."""
    pages, edges = link_graph(site_pages)
    depths = graphs.compute_hop_counts(
        edges, starts=pages.filter(is_home_page(F.col("url")))
    )
    return pages.join(depths, "node", "left").select("url", "depth")


def redirect_chains(site_pages: DataFrame) -> DataFrame:
    """Resolve the final destination of each URL whose latest fetch is a redirect.

    ``verdict`` is ``ok`` if the final URL returns a success status, ``dead`` if it doesn't,
    ``not_fetched`` if it was never fetched, and ``loop`` if the chain ends in a cycle.
    """
    latest_fetches = materialize(
        get_latest_fetches(site_pages).select("url", "status", "redirect_to")
    )
    redirects = latest_fetches.filter(
        is_redirect(F.col("status")) & F.col("redirect_to").isNotNull()
    )
    chains = graphs.resolve_chains(
        redirects.select("url", "redirect_to").toDF("src", "dst")
    )
    outcome = F.when(is_success(F.col("status")), "ok").otherwise("dead")
    outcomes = latest_fetches.select(
        F.col("url").alias("end"), outcome.alias("outcome")
    )
    fallback_verdict = F.when(F.col("end").isNull(), "loop").otherwise("not_fetched")
    return lookup_join(chains, outcomes, "end").select(
        F.col("src").alias("url"),
        F.coalesce("outcome", fallback_verdict).alias("verdict"),
        F.col("end").alias("final_url"),
        F.col("hops").cast("int").alias("n_hops"),
    )
