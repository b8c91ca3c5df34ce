"""Reports on page content: forms, static assets and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.defaults import STATIC_URL
from footfall.functions.aggregates import stable_max_by
from footfall.functions.markup import (
    attribute,
    extract_forms,
    extract_input_tags,
    extract_asset_markup,
    extract_opening_tag,
    extract_quoted_value,
    strip_html_comments,
)
from footfall.functions.urls import extract_path, extract_http_host
from footfall.operators.hosts import flag_allowed
from footfall.operators.joins import lookup_join
from footfall.operators.links import (
    extract_internal_links,
    get_latest_fetches,
    extract_page_links,
)
from footfall.operators.pinning import with_pinned
from footfall.operators.routing import Router

_CSRF_TOKEN_PATTERN = r"\{%\s*csrf_token\s*%\}"


def page_form_fields(site_pages: DataFrame) -> DataFrame:
    """Return one row per form input in every page fetch, with browser defaults applied."""
    inputs = F.posexplode(extract_input_tags(F.col("form"))).alias("field_pos", "tag")
    attribute_cols = [
        value.alias(name)
        for name, value in _parse_field_attributes(F.col("tag")).items()
    ]
    fields = _extract_forms(site_pages, "page_id", F.col("html")).select("*", inputs)
    return fields.select(
        "page_id", "form_pos", "field_pos", "form_method", *attribute_cols
    )


def form_problems(site_pages: DataFrame) -> DataFrame:
    """Find forms in each page's latest fetch that fail CSRF checks or handle passwords unsafely.

    ``problem`` is ``no_token`` for a POST form with neither a hidden token field nor the
    ``csrf_token`` template tag, which the site's CSRF check rejects; ``password_in_url`` for a
    password field in a non-POST form; and ``optional_password`` for a password field that isn't
    ``required``. HTML comments are ignored, including when numbering ``form_pos``.
    """
    field = _parse_field_attributes(F.col("tag"))
    is_password = field["field_type"] == "password"
    is_token = (field["field_type"] == "hidden") & F.lower(
        field["field_name"]
    ).contains("token")
    is_post = F.col("form_method") == "POST"
    checks = {
        "no_token": is_post & ~F.col("has_token_tag") & (F.count_if(is_token) == 0),
        "password_in_url": ~is_post & F.bool_or(is_password),
        "optional_password": F.bool_or(is_password & ~field["required"]),
    }
    problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        _extract_forms(
            get_latest_fetches(site_pages), "url", strip_html_comments(F.col("html"))
        )
        .transform(with_pinned, has_token_tag=F.col("form").rlike(_CSRF_TOKEN_PATTERN))
        .withColumn("tag", F.explode_outer(extract_input_tags(F.col("form"))))
        .groupBy("url", "form_pos", "form_method", "has_token_tag")
        .agg(problems.alias("problems"))
        .select("url", "form_pos", F.explode("problems").alias("problem"))
    )


def page_assets(site_pages: DataFrame, static_files: DataFrame) -> DataFrame:
    """Check whether the static files referenced by each page's latest fetch would be served.

    ``verdict`` is ``found``, ``missing``, or ``misplaced`` if the static prefix appears in the
    middle of the path, as happens with a relative link on a page in a subdirectory.
    """
    served_paths = static_files.select(
        F.concat(F.lit(STATIC_URL), "file_path"), F.lit(True)
    ).distinct()
    verdict = (
        F.when(F.col("served"), "found")
        .when(F.col("asset_path").startswith(STATIC_URL), "missing")
        .otherwise("misplaced")
    )
    served_paths = served_paths.toDF("asset_path", "served")
    asset_refs = lookup_join(
        _extract_static_refs(site_pages), served_paths, "asset_path"
    )
    return asset_refs.select("url", "asset_path", "n_refs", verdict.alias("verdict"))


def page_weights(site_pages: DataFrame, static_files: DataFrame) -> DataFrame:
    """Count the static files and bytes loaded on a first visit to each page's latest version.

    Only files referenced by a ``src`` or a ``<link>`` outside HTML comments are counted; download
    links are not. References are deduplicated per page. If two apps ship the same file, the larger
    size is used. Pages that load no known file get zero counts.
    """
    file_sizes = static_files.groupBy(
        F.concat(F.lit(STATIC_URL), "file_path").alias("asset_path")
    ).agg(F.max("size_bytes").alias("size_bytes"))
    latest_fetches = get_latest_fetches(
        site_pages.withColumn("html", extract_asset_markup(F.col("html")))
    )
    assets = extract_internal_links(latest_fetches).select(
        "url", extract_path(F.col("target")).alias("asset_path")
    )
    weights = (
        lookup_join(assets.distinct(), file_sizes, "asset_path", "inner")
        .groupBy("url")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            stable_max_by("size_bytes", "asset_path")["asset_path"].alias(
                "heaviest_file"
            ),
        )
    )
    return site_pages.select("url").distinct().join(weights, "url", "left").fillna(0)


def broken_links(site_pages: DataFrame, routes: DataFrame) -> DataFrame:
    """Find broken internal link targets in each page's latest fetch.

    ``problem`` is ``fetch_failed`` if the target's latest fetch failed, and ``no_route`` if it
    was never fetched and no route matches its path.
    """
    latest_fetches = get_latest_fetches(site_pages)
    targets = (
        extract_internal_links(latest_fetches)
        .groupBy("target")
        .agg(F.count("*").alias("n_links"), F.count_distinct("url").alias("n_pages"))
    )
    is_failed = F.coalesce(F.col("status") >= 400, F.lit(True))
    fetch_results = latest_fetches.select(
        F.col("url").alias("target"), is_failed.alias("failed")
    )
    targets = with_pinned(
        targets.join(fetch_results, "target", "left"),
        path=extract_path(F.col("target")),
    )
    problem = F.when(F.col("failed"), "fetch_failed").when(
        F.col("failed").isNull() & F.col("route").isNull(), "no_route"
    )
    return (
        Router(routes)
        .look_up(targets, F.col("path"), route="priority")
        .select("target", problem.alias("problem"), "n_links", "n_pages")
        .dropna(subset="problem")
    )


def external_hosts(site_pages: DataFrame, allowed_hosts: DataFrame) -> DataFrame:
    """Count links per external host in the latest fetches; ``n_embedded`` counts ``src`` links."""
    hosts = (
        extract_page_links(get_latest_fetches(site_pages))
        .transform(with_pinned, host=extract_http_host(F.col("target"), any_case=True))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(F.col("attribute") == "src").alias("n_embedded"),
            F.count_distinct("url").alias("n_pages"),
        )
    )
    flagged_hosts = flag_allowed(hosts, "host", allowed_hosts)
    return flagged_hosts.filter("host IS NOT NULL AND NOT host_allowed").drop(
        "host_allowed"
    )


def _extract_forms(pages: DataFrame, key_col: str, html: Column) -> DataFrame:
    method = F.upper(
        extract_quoted_value(attribute(extract_opening_tag(F.col("form")), "method"))
    )
    forms = pages.select(
        key_col, F.posexplode(extract_forms(html)).alias("form_pos", "form")
    )
    return with_pinned(forms, form_method=F.coalesce(method, F.lit("GET")))


def _parse_field_attributes(tag: Column) -> dict[str, Column]:
    return {
        "field_name": extract_quoted_value(attribute(tag, "name")),
        "field_type": F.coalesce(
            F.lower(extract_quoted_value(attribute(tag, "type"))), F.lit("text")
        ),
        "required": attribute(tag, "required").isNotNull(),
    }


def _extract_static_refs(site_pages: DataFrame) -> DataFrame:
    return (
        extract_internal_links(get_latest_fetches(site_pages))
        .transform(with_pinned, asset_path=extract_path(F.col("target")))
        .filter(F.col("asset_path").contains(STATIC_URL))
        .groupBy("url", "asset_path")
        .agg(F.count("*").alias("n_refs"))
    )
