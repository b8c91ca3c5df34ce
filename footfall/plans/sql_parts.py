"""SQL fragments shared by the query plans."""

WHITESPACE = "E' \\t\\n\\f\\r'"

EMAIL_PATTERN = (
    "[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
    r"(\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)*"
)

# Matches one percent-encoded UTF-8 character or its longest valid prefix, falling back to a
# single encoded byte or a run of unencoded text.
_PERCENT_ENCODED_CHAR_PATTERN = (
    "(?i)(?:%F0%[9AB].|%F[1-3]%[89AB].|%F4%8.)(?:%[89AB].){0,2}"
    "|(?:%E0%[AB].|%ED%[89].|%E[1-9ABCEF]%[89AB].)(?:%[89AB].)?"
    "|%(?:C[2-9A-F]|D.)%[89AB].|%..|[^%]+"
)

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM requests)"

CURRENT_PAGES = """(
    SELECT * FROM site_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)"""


def route_matches(path: str, route_alias: str = "routes") -> str:
    """Build a predicate that checks whether the route in ``route_alias`` matches ``path``."""
    return f"""({route_alias}.kind = 'exact' AND {path} = {route_alias}.pattern
        OR {route_alias}.kind = 'prefix' AND starts_with({path}, {route_alias}.pattern))"""


def is_routed(path: str) -> str:
    """Build a predicate that checks whether any route matches ``path``."""
    return f"EXISTS (FROM routes WHERE {route_matches(path)})"


def route_field(path: str, column: str) -> str:
    """Build a subquery for ``column`` of the first route, by priority, that matches ``path``."""
    matching_routes = f"SELECT routes.{column} FROM routes WHERE {route_matches(path)}"
    return f"({matching_routes} ORDER BY priority LIMIT 1)"


def with_handler(source: str = DISTINCT_REQUESTS) -> str:
    """Build a subquery that adds a ``handler`` column to ``source``."""
    handler = route_field("r.path", "handler")
    return f"(SELECT *, coalesce({handler}, 'unmatched') AS handler FROM {source} r)"


def normalize_host(host: str) -> str:
    """Build an expression that lowercases ``host``, then strips its port and one trailing dot."""
    return rf"regexp_replace(regexp_replace(lower({host}), ':[0-9]+$', ''), '\.$', '')"


def is_allowed_host(host: str) -> str:
    """Build a predicate that checks a normalized ``host`` against the allowlist."""
    return f"""EXISTS (
        FROM (SELECT lower(pattern) AS p FROM allowed_hosts)
        WHERE {host} <> ''
          AND ({host} = p OR p LIKE '.%' AND ({host} = p[2:] OR ends_with({host}, p))))"""


def url_decode(value: str) -> str:
    """Build an expression that URL-decodes ``value``, yielding null for malformed escapes."""
    tokens = f"regexp_extract_all(replace({value}, '+', ' '), '{_PERCENT_ENCODED_CHAR_PATTERN}')"
    return f"""CASE WHEN regexp_full_match({value}, '([^%]|%[0-9A-Fa-f]{{2}})*') THEN coalesce(
        array_to_string([coalesce(try(url_decode(c)), chr(65533)) FOR c IN {tokens}], ''),
        '') END"""


def field_value(text: str, key: str) -> str:
    """Build an expression that decodes the last value for ``key`` in URL-encoded ``text``."""
    pairs = f"[p FOR p IN string_split({text}, '&') IF split_part(p, '=', 1) = '{key}']"
    return url_decode(f"({pairs})[-1][{len(key) + 2}:]")


def address(email: str) -> str:
    """Build an expression that normalizes ``email`` for comparison."""
    return f"nullif(lower(trim({email}, {WHITESPACE})), '')"


def decode_posts(source: str) -> str:
    """Build a subquery adding ``email``, ``password``, ``remember`` and ``address`` columns."""
    return f"""(SELECT *, {address("email")} AS address FROM (
        SELECT *, {field_value("body", "email")} AS email, {field_value("body", "password")} AS password,
            'remember' IN [split_part(p, '=', 1) FOR p IN string_split(body, '&')] AS remember
        FROM {source}))"""


DECODED_POSTS = decode_posts("(SELECT DISTINCT * FROM form_posts)")


def is_common(password: str) -> str:
    """Build a predicate that checks ``password`` against the denylist; null for null input."""
    denylist = "SELECT lower(trim(word, ' ')) FROM common_values WHERE word IS NOT NULL"
    return f"CASE WHEN {password} IS NOT NULL THEN lower(trim({password}, ' ')) IN ({denylist}) END"


def is_similar_to_any(password: str, attributes: str) -> str:
    """Build a predicate that checks whether ``password`` is too similar to an attribute.

    Each value in the ``attributes`` list is compared both whole and token by token.
    """
    lowered = f"lower({password})"
    candidates = f"""flatten([[lower(t)] || regexp_split_to_array(lower(t), '[^a-z0-9_]+')
        FOR t IN {attributes} IF t IS NOT NULL])"""
    n_common_chars = f"""list_sum([least(len(string_split({lowered}, c)), len(string_split(b, c))) - 1
        FOR c IN list_distinct(regexp_extract_all(b, '(?s).'))])"""
    is_similar = (
        f"b <> '' AND 200 * {n_common_chars} >= 70 * (length({lowered}) + length(b))"
    )
    n_similar = f"len([b FOR b IN {candidates} IF {is_similar}])"
    return f"CASE WHEN {password} IS NOT NULL THEN {n_similar} > 0 END"


def with_session(source: str = DISTINCT_REQUESTS) -> str:
    """Build a subquery that adds a per-client ``session`` number to ``source``.

    Rows with a null ``client_id`` or ``ts`` are dropped.
    """
    return f"""(
        SELECT *, sum(begins::INT) OVER (PARTITION BY client_id ORDER BY ts, request_id) AS session
        FROM (
            SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY client_id ORDER BY ts, request_id)
                > INTERVAL 30 MINUTE, true) AS begins
            FROM {source} WHERE client_id IS NOT NULL AND ts IS NOT NULL))"""


def sessions(source: str = DISTINCT_REQUESTS) -> str:
    """Build a subquery with one row per session, including its ``first_row`` and ``last_row``."""
    return f"""(
        SELECT client_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
            count(*) AS n_events,
            first(r ORDER BY ts, request_id) AS first_row,
            last(r ORDER BY ts, request_id) AS last_row
        FROM {with_session(source)} r GROUP BY client_id, session)"""


PAGE_VIEWS = f"(FROM {DISTINCT_REQUESTS} WHERE NOT starts_with(path, '/static/'))"


def with_login(source: str = DISTINCT_REQUESTS) -> str:
    """Build an as-of join adding the active login's ``login_id`` and ``account_id`` to each row."""
    return f"""(
        SELECT r.*, l.login_id, l.account_id
        FROM {source} r LEFT JOIN LATERAL (
            FROM logins
            WHERE succeeded AND logins.client_id = r.client_id
              AND logins.ts <= r.ts AND r.ts < logins.ts + INTERVAL 14 DAY
            ORDER BY logins.ts DESC, login_id DESC LIMIT 1) l ON true)"""


def origin(url: str) -> str:
    """Build an expression for the ``scheme://host`` prefix of ``url``, or null if it has none."""
    return f"nullif(regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+'), '')"


def url_path(url: str) -> str:
    """Build an expression for the path of an absolute ``url``, defaulting to ``/`` if empty."""
    return f"coalesce(nullif(regexp_extract({url}, '^[^/]*//[^/?#]*([^?#]*)', 1), ''), '/')"


def extract_links(source: str) -> str:
    """Build a subquery of the links in ``source``'s fetched pages, with each page's ``origin``."""
    return rf"""(
        SELECT page_id, url, origin, pos, attribute, ref, CASE
            WHEN regexp_matches(tidy, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN tidy
            WHEN origin IS NULL THEN NULL
            WHEN tidy LIKE '//%' THEN split_part(url, ':', 1) || ':' || tidy
            WHEN tidy LIKE '/%' THEN origin || tidy
            WHEN tidy LIKE '?%' THEN regexp_extract(url, '^[^?#]*') || tidy
            WHEN tidy = '' THEN split_part(url, '#', 1)
            ELSE origin || regexp_replace({url_path("url")}, '[^/]*$', '') || tidy END AS resolved
        FROM (
            SELECT *, {origin("url")} AS origin,
                lower(split_part(found[2:], '=', 1)) AS attribute, split_part(found, '"', 2) AS ref,
                split_part(replace(regexp_replace(
                    ref, '\{{% static ''([^'']*)'' %\}}', '/static/\1', 'g'
                ), '\', '/'), '#', 1) AS tidy
            FROM (
                SELECT page_id, url, unnest(found) AS found, unnest(range(len(found)))::INT AS pos
                FROM (
                    SELECT *, regexp_extract_all(
                        html, '\s([hH][rR][eE][fF]|[sS][rR][cC])="[^"]*"') AS found
                    FROM {source}))))"""


INTERNAL_LINKS = (
    f"(FROM {extract_links(CURRENT_PAGES)} WHERE {origin('resolved')} = origin)"
)

LATEST_EDITS = """(
    SELECT DISTINCT ON (account_id) * FROM account_edits ORDER BY edited_at DESC, edit_id DESC)"""
