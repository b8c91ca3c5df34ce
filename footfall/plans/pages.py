"""Plans for reports on the site's pages and link graph."""

from pyspark.sql import DataFrame, SparkSession

from footfall import operators
from footfall.jobs.asset_check import check_page_assets
from footfall.plans import sql_parts as sql
from footfall.reports import pages, site_graph
from footfall.sources import load_table, load_tables
from footfall.sources.scratch import new_scratch_path


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the links and asset references in each fetched page to absolute URLs."""
    links = operators.resolve_links(
        load_table(spark, root, "site_pages"), "url", "html"
    )
    return links.select("page_id", "pos", "ref", "resolved")


RESOLVE_LINKS_SQL = (
    f"SELECT page_id, pos, ref, resolved FROM {sql.extract_links('site_pages')}"
)


def page_form_fields(spark: SparkSession, root: str) -> DataFrame:
    """Extract the method and fields of every form on the site's pages."""
    return pages.page_form_fields(load_table(spark, root, "site_pages"))


def _attribute_sql(tag: str, name: str) -> str:
    attributes = (
        rf"""regexp_extract_all({tag}, '"[^"]*"?|\s([^\s=/>"]+(?:="[^"]*")?)', 1)"""
    )
    return f"([a FOR a IN {attributes} IF lower(split_part(a, '=', 1)) = '{name}'])[1]"


def _attribute_value_sql(tag: str, name: str) -> str:
    return f"""string_split({_attribute_sql(tag, name)}, '"')[2]"""


def _forms_sql(source: str) -> str:
    return rf"""(
        SELECT *, form[:instr(form, '>')] AS head,
            coalesce(upper({_attribute_value_sql("head", "method")}), 'GET') AS form_method
        FROM (
            SELECT page_id, url, unnest(found) AS form, unnest(range(len(found)))::INT AS form_pos
            FROM (
                SELECT *, regexp_extract_all(html, '(?is)<form(?:[\s=/][^>]*)?>.*?</form>') AS found
                FROM {source})))"""


def _fields_sql(forms: str) -> str:
    return rf"""(
        SELECT page_id, url, form_pos, field_pos, form_method,
            {_attribute_value_sql("tag", "name")} AS field_name,
            coalesce(lower({_attribute_value_sql("tag", "type")}), 'text') AS field_type,
            {_attribute_sql("tag", "required")} IS NOT NULL AS required
        FROM (
            SELECT *, unnest(found) AS tag, unnest(range(len(found)))::INT AS field_pos
            FROM (
                SELECT *, regexp_extract_all(
                    form[length(head) + 1:-8], '(?i)<input(?:[\s=/][^>]*)?>') AS found
                FROM {forms})))"""


PAGE_FORM_FIELDS_SQL = (
    f"SELECT * EXCLUDE (url) FROM {_fields_sql(_forms_sql('site_pages'))}"
)


def form_problems(spark: SparkSession, root: str) -> DataFrame:
    """Find forms on current pages with a missing CSRF token or an insecure password field."""
    return pages.form_problems(load_table(spark, root, "site_pages"))


_SHOWN_PAGES_SQL = f"""(
    SELECT * REPLACE (regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS html)
    FROM {sql.CURRENT_PAGES})"""

FORM_PROBLEMS_SQL = rf"""
WITH forms AS {_forms_sql(_SHOWN_PAGES_SQL)},
fields AS {_fields_sql("forms")},
tokens AS (FROM fields WHERE field_type = 'hidden' AND field_name ILIKE '%token%'),
passwords AS (FROM fields WHERE field_type = 'password')
SELECT url, form_pos, 'no_token' AS problem FROM forms ANTI JOIN tokens USING (url, form_pos)
WHERE form_method = 'POST' AND NOT regexp_matches(form, '\{{%\s*csrf_token\s*%\}}')
UNION SELECT url, form_pos, 'password_in_url' FROM passwords WHERE form_method <> 'POST'
UNION SELECT url, form_pos, 'optional_password' FROM passwords WHERE NOT required
"""


def page_asset_check(spark: SparkSession, root: str) -> DataFrame:
    """Check whether the static files referenced by each current page exist."""
    tables = load_tables(spark, root, "site_pages", "static_files")
    return check_page_assets(*tables, new_scratch_path(spark, "asset-check"))


PAGE_ASSET_CHECK_SQL = f"""
SELECT *, CASE WHEN asset_path IN (SELECT '/static/' || file_path FROM static_files) THEN 'found'
    WHEN asset_path LIKE '/static/%' THEN 'missing' ELSE 'misplaced' END AS verdict
FROM (
    SELECT url, {sql.url_path("resolved")} AS asset_path, count(*) AS n_refs
    FROM {sql.INTERNAL_LINKS} GROUP BY ALL)
WHERE asset_path LIKE '%/static/%'
"""


def page_weights(spark: SparkSession, root: str) -> DataFrame:
    """Compute the count and total size of static files each current page loads on a first visit."""
    return pages.page_weights(*load_tables(spark, root, "site_pages", "static_files"))


PAGE_WEIGHTS_SQL = rf"""
WITH loading AS (
    SELECT * REPLACE (array_to_string(
        regexp_extract_all(html, '(?i)<link\s(?:"[^"]*"|[^>])*|\ssrc="[^"]*"'), ' ') AS html)
    FROM {_SHOWN_PAGES_SQL}),
loaded AS (
    SELECT url, '/static/' || file_path AS asset_path, max(size_bytes) AS size
    FROM {sql.extract_links("loading")} JOIN static_files
        ON {sql.url_path("resolved")} = '/static/' || file_path
    WHERE {sql.origin("resolved")} = origin GROUP BY ALL)
SELECT url, count(size) AS n_files, coalesce(sum(size), 0)::BIGINT AS total_bytes,
    first(asset_path ORDER BY size DESC, asset_path) AS heaviest_file
FROM loading LEFT JOIN loaded USING (url) GROUP BY url
"""


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Find internal link targets that match no route or whose latest fetch failed."""
    return pages.broken_links(*load_tables(spark, root, "site_pages", "routes"))


BROKEN_LINKS_SQL = f"""
WITH judged AS (
    SELECT resolved AS target, link.url, CASE
        WHEN fetched.url IS NOT NULL THEN if(status < 400, NULL, 'fetch_failed')
        WHEN NOT {sql.is_routed(sql.url_path("resolved"))} THEN 'no_route' END AS problem
    FROM {sql.INTERNAL_LINKS} link LEFT JOIN {sql.CURRENT_PAGES} fetched ON fetched.url = resolved)
SELECT target, problem, count(*) AS n_links, count(DISTINCT url) AS n_pages
FROM judged WHERE problem IS NOT NULL GROUP BY ALL
"""


def external_hosts(spark: SparkSession, root: str) -> DataFrame:
    """List the external hosts that current pages link to or load content from."""
    return pages.external_hosts(
        *load_tables(spark, root, "site_pages", "allowed_hosts")
    )


EXTERNAL_HOSTS_SQL = f"""
SELECT host, count(*) AS n_links, count(*) FILTER (attribute = 'src') AS n_embedded,
    count(DISTINCT url) AS n_pages
FROM (
    SELECT *, {sql.normalize_host("regexp_extract(lower(resolved), '^https?://([^/?]*)', 1)")} AS host
    FROM {sql.extract_links(sql.CURRENT_PAGES)} WHERE origin IS NOT NULL)
WHERE host <> '' AND NOT {sql.is_allowed_host("host")} GROUP BY host
"""


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """Compute each page's PageRank over the internal link graph."""
    return site_graph.page_rank(load_table(spark, root, "site_pages"))


LINK_GRAPH_SQL = f"""
FROM (
    SELECT url AS src, resolved AS dst FROM {sql.extract_links("site_pages")} WHERE origin IS NOT NULL
    UNION SELECT url, redirect_to FROM site_pages)
WHERE src <> dst AND dst IN (SELECT url FROM site_pages)
"""


def click_depth(spark: SparkSession, root: str) -> DataFrame:
    """Compute the shortest-path distance from a home page to each page, or null if unreachable."""
    return site_graph.click_depth(load_table(spark, root, "site_pages"))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED ({LINK_GRAPH_SQL}),
reached (url, depth) USING KEY (url) AS (
    SELECT DISTINCT url, 0 FROM site_pages
    WHERE url IN ({sql.origin("url")}, {sql.origin("url")} || '/')
    UNION ALL
    SELECT DISTINCT dst, depth + 1 FROM reached JOIN edges ON src = url
    WHERE dst NOT IN (SELECT url FROM recurring.reached))
SELECT DISTINCT url, depth FROM site_pages LEFT JOIN reached USING (url)
"""


def redirect_chains(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each redirect chain to its final URL, flagging loops and broken targets."""
    return site_graph.redirect_chains(load_table(spark, root, "site_pages"))


REDIRECT_CHAINS_SQL = f"""
WITH RECURSIVE pages AS (
    SELECT url, status, CASE WHEN status BETWEEN 300 AND 399 THEN redirect_to END AS target
    FROM {sql.CURRENT_PAGES}),
walks AS (
    SELECT url, target AS here, [url] AS passed FROM pages WHERE target IS NOT NULL
    UNION ALL
    SELECT walks.url, target, list_append(passed, here) FROM walks JOIN pages ON pages.url = here
    WHERE target IS NOT NULL AND NOT list_contains(passed, here)),
ends AS (
    SELECT DISTINCT ON (url) *, list_contains(passed, here) AS loops
    FROM walks ORDER BY len(passed) DESC)
SELECT ends.url,
    CASE WHEN loops THEN 'loop' WHEN pages.url IS NULL THEN 'not_fetched'
        WHEN status BETWEEN 200 AND 299 THEN 'ok' ELSE 'dead' END AS verdict,
    if(loops, NULL, here) AS final_url, if(loops, NULL, len(passed))::INT AS n_hops
FROM ends LEFT JOIN pages ON pages.url = here
"""
