"""Extract and resolve links from fetched pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import STATIC_URL
from footfall.functions.markup import extract_link_attributes, extract_quoted_value
from footfall.functions.urls import (
    parse_base_url,
    extract_origin,
    resolve_ref,
    normalize_ref,
)
from footfall.operators.pinning import with_pinned


def resolve_links(
    df: DataFrame, url: str = "url", html: str = "html", static_url: str = STATIC_URL
) -> DataFrame:
    """Explode ``html`` into one row per double-quoted ``href`` or ``src``, dropping ``html``.

    Adds ``pos`` (zero-based), ``attribute`` (``href`` or ``src``), ``ref`` (the raw value) and
    ``resolved``: the absolute URL without its fragment, or null if ``ref`` is relative and ``url``
    isn't absolute. ``{% static 'p' %}`` expands to ``static_url`` plus ``p``, and ``\\`` is treated
    as ``/``.
    """
    passthrough_cols = [name for name in df.columns if name != html]
    links = with_pinned(df, _base=parse_base_url(F.col(url))).select(
        *passthrough_cols,
        "_base",
        F.posexplode(extract_link_attributes(F.col(html))).alias("pos", "_link")
    )
    ref = extract_quoted_value(F.col("_link"))
    return (
        links.transform(with_pinned, _tidy=normalize_ref(ref, static_url))
        .transform(with_pinned, resolved=resolve_ref(F.col("_base"), F.col("_tidy")))
        .withColumns(
            {"attribute": F.lower(F.substring_index("_link", "=", 1)), "ref": ref}
        )
        .select(*passthrough_cols, "pos", "attribute", "ref", "resolved")
    )


def get_latest_fetches(site_pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each ``url`` by ``fetched_at``, breaking ties by ``page_id``.

    Spark keeps only the latest fetch per URL in each task before the shuffle, so frequently
    fetched pages don't cause skew.
    """
    recency_window = Window.partitionBy("url").orderBy(
        F.desc("fetched_at"), F.desc("page_id")
    )
    ranked = site_pages.withColumn("_age", F.row_number().over(recency_window))
    return ranked.filter("_age = 1").drop("_age")


def extract_page_links(site_pages: DataFrame) -> DataFrame:
    """Return ``url``, ``attribute`` and ``target`` for every link on pages with an absolute URL."""
    pages = site_pages.filter(extract_origin(F.col("url")).isNotNull()).select(
        "url", "html"
    )
    return resolve_links(pages).select(
        "url", "attribute", F.col("resolved").alias("target")
    )


def extract_internal_links(site_pages: DataFrame) -> DataFrame:
    """Filter :func:`extract_page_links` to same-origin links (scheme, host and port as written)."""
    return extract_page_links(site_pages).filter(
        extract_origin(F.col("target")) == extract_origin(F.col("url"))
    )
