"""Rule-based URL filtering that propagates blocks through redirects and canonical links.

URLs linked by a redirect or canonical link serve the same content. They form the connected
components of a graph, and blocking one URL blocks every URL in its component that isn't explicitly
allowed. Uses only DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.urls import parse_base_url, resolve_ref, strip_fragment
from footfall.llm.components import connected_components
from footfall.llm.frames import ascii_lower, join_lookup, quoted_col
from footfall.operators.joins import lookup_join
from footfall.operators.pinning import with_pinned
from footfall.sources.scratch import materialize

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"

# Comments and scripts are matched only so that the tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+)>?)"
)
_REFRESH_TARGET_PATTERN = (
    r"""(?is)\A[\s0-9.]*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*+)"""
)

# Splitting a URL on "/" gives the scheme, an empty segment and the host before the path.
_N_ORIGIN_SEGMENTS = 3


def filter_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` columns for each URL.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``, and may
    be of any size. A rule matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest match wins, with ties going to ``allow``, and ``rule`` holds its
    concatenated host and path. Rules with a null field are ignored.

    ``aliases`` has the absolute ``url`` and ``target`` of redirects and canonical links, as returned
    by :func:`extract_url_aliases`. A URL with no matching rule is blocked if it is transitively
    linked, in either direction, to a URL blocked by a rule; ``blocked_alias`` is the first such URL
    in sort order. All other unmatched URLs are allowed. URLs that differ only in scheme, fragment or
    host case are treated as equal.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. If there are no
    rules, every URL is allowed. URLs may be of any length. All rows (including duplicates) are
    preserved, so empty input gives empty output. Existing columns with the same names are replaced.
    """
    rules = materialize(_normalize_rules(rules))
    edges_df = aliases.select(
        _normalize_url(F.col("url")), _normalize_url(F.col("target"))
    )
    components_df = connected_components(edges_df)

    normalized_url = _normalize_url(quoted_col(url_col))
    urls_df = pages.select(normalized_url.alias("address")).union(
        components_df.select(F.explode(F.array("node", "root")))
    )
    rule_matches_df = join_lookup(
        _match_rules(urls_df.distinct(), rules), F.col("address"), components_df
    )
    rule_matches_df = materialize(
        rule_matches_df.withColumn("root", F.coalesce("root", "address"))
    )

    blocked_roots_df = (
        rule_matches_df.filter("verdict = 'block'")
        .groupBy("root")
        .agg(F.min("address").alias("cause"))
    )
    blocked_alias = F.when(F.col("rule").isNull(), F.col("cause"))
    inherited_verdict = F.when(blocked_alias.isNotNull(), "block").otherwise("allow")
    verdicts_df = join_lookup(rule_matches_df, F.col("root"), blocked_roots_df).select(
        "address",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", inherited_verdict).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )
    return join_lookup(pages, normalized_url, verdicts_df)


def extract_url_aliases(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of each canonical link and meta refresh.

    Tags inside comments and scripts are ignored. Pages that lack HTML or an absolute URL produce no
    rows.
    """
    tags = F.array_remove(
        F.regexp_extract_all(quoted_col(html_col), F.lit(_LINK_OR_META_PATTERN), 1), ""
    )
    tags_df = pages.select(
        quoted_col(url_col).alias("url"), F.explode(tags).alias("tag")
    )

    tag = F.col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(?<!\S)canonical(?!\S)"
    )
    is_refresh = tag.ilike("meta%") & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    ref = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )
    cleaned_ref = strip_fragment(F.replace(F.trim(ref), F.lit("&amp;"), F.lit("&")))
    refs_df = with_pinned(tags_df, ref=cleaned_ref).filter("ref <> ''")
    refs_df = with_pinned(refs_df, base=parse_base_url(F.col("url"))).filter(
        "base IS NOT NULL"
    )
    target = _remove_dot_segments(resolve_ref(F.col("base"), F.col("ref")))
    return refs_df.select("url", target.alias("target"))


def _normalize_url(url: Column) -> Column:
    """Return the lowercased host followed by the path and query, or null if ``://`` is missing."""
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group) for group in (1, 2, 3)
    )
    return F.when(url.contains("://"), F.concat(ascii_lower(host), path, query))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules_df = rules.filter(
        "verdict IN ('allow', 'block') AND host <> '' AND path IS NOT NULL"
    )
    key_cols = [
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
    ]
    return valid_rules_df.groupBy(*key_cols).agg(F.min("verdict").alias("verdict"))


def _match_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best-matching ``rule`` with its ``verdict``.

    Each URL is joined on every domain suffix of its host, then on its path truncated to each prefix
    length used by that domain's rules. Both are equi-joins, which avoids quadratic cost for hosts
    with many rules and many URLs.
    """
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host, path = (
        F.regexp_extract("address", r"\A([^/?]*+)([^?]*+)", group) for group in (1, 2)
    )
    parsed_df = urls_df.withColumns({"host": host, "path": path}).fillna(
        "", ["host", "path"]
    )
    domain_suffixes = F.array(
        *[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    prefix_lengths_df = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    domains_df = parsed_df.withColumn(
        "domain", F.explode(F.array_distinct(domain_suffixes))
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    candidates_df = lookup_join(domains_df, prefix_lengths_df, "domain").withColumn(
        "prefix", F.explode_outer(prefixes)
    )
    rule = F.concat("domain", "prefix").alias("rule")
    sort_key = F.when(
        F.col("verdict").isNotNull(), F.struct(-F.length(rule), "verdict", rule)
    )
    return (
        lookup_join(candidates_df, rules, ["domain", "prefix"])
        .groupBy("address", "host", "path")
        .agg(F.min(sort_key).alias("best"))
        .select("address", "host", "path", "best.rule", "best.verdict")
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))"""
    return F.concat(*[F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)])


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.slice(
            acc, 1, F.greatest(F.size(acc) - 1, F.lit(_N_ORIGIN_SEGMENTS))
        )
        child_path = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    before_query = F.substring_index(url, "?", 1)
    segments = F.split(F.regexp_replace(before_query, r"/\.\.?\z", "$0/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    query = F.substr(url, F.length(before_query) + 1)
    return F.when(before_query.contains("/."), F.concat(resolved, query)).otherwise(url)
