"""Parsing and normalization of hosts, paths and URLs.

URLs are parsed with regexes because ``parse_url`` rejects the spaces and backslashes found in
real-world pages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.defaults import STATIC_URL
from footfall.functions.text import null_if_empty

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"{_SCHEME}//[^/?#]++"
_STATIC_TAG = r"\{% static '([^']*+)' %\}"


def normalise_host(host: Column) -> Column:
    """Lowercase ``host`` and strip its port and one trailing dot."""
    stripped_host = F.regexp_replace(host, r"(?:\.?:[0-9]++|\.)\z", "")
    return F.lower(
        F.when(host.contains(":") | host.endswith("."), stripped_host).otherwise(host)
    )


def extract_http_host(url: Column, any_case: bool = False) -> Column:
    """Extract the normalized host of an ``http://`` or ``https://`` URL; null for anything else.

    The scheme must be lowercase unless ``any_case`` is set.
    """
    scheme_pattern = "(?i:https?)" if any_case else "https?"
    host_pattern = rf"\A{scheme_pattern}://([^/?#]*?)\.?(?::[0-9]++)?(?![^/?#])"
    return null_if_empty(F.lower(F.regexp_extract(url, host_pattern, 1)))


def extract_origin(url: Column) -> Column:
    """Extract scheme, host and port verbatim; null unless ``url`` starts with ``scheme://host``."""
    return null_if_empty(F.regexp_extract(url, rf"\A{_ORIGIN}", 0))


def extract_path(url: Column) -> Column:
    """Extract the path of an absolute URL without decoding it; ``/`` if the path is empty."""
    return F.coalesce(
        null_if_empty(F.regexp_extract(url, rf"\A{_ORIGIN}([^?#]*+)", 1)), F.lit("/")
    )


def is_home_page(url: Column) -> Column:
    """Check whether ``url`` is just an origin with an optional trailing slash."""
    return url.rlike(rf"\A{_ORIGIN}/?\z")


def is_page(path: Column) -> Column:
    """Check whether ``path`` refers to a page rather than a static file; null for a null path."""
    return ~path.startswith(STATIC_URL)


def strip_fragment(url: Column) -> Column:
    """Truncate ``url`` before its first ``#``."""
    return F.substring_index(url, "#", 1)


def normalize_ref(ref: Column, static_url: str = STATIC_URL) -> Column:
    """Expand static tags, convert backslashes and strip the fragment in an ``href`` or ``src``."""
    prefix = static_url.replace("\\", "/").replace("$", r"\$")
    expanded = F.regexp_replace(ref, _STATIC_TAG, f"{prefix}$1")
    return strip_fragment(F.replace(expanded, F.lit("\\"), F.lit("/")))


def parse_base_url(url: Column) -> Column:
    """Parse a page URL into the struct used by :func:`resolve_ref`; null if it has no origin."""
    origin = extract_origin(url)
    document_url = strip_fragment(url)
    parts = F.struct(
        F.regexp_extract(url, rf"\A{_SCHEME}", 0).alias("scheme"),
        origin.alias("origin"),
        F.concat(origin, F.regexp_extract(extract_path(url), r"(?s)\A.*/", 0)).alias(
            "folder"
        ),
        F.substring_index(document_url, "?", 1).alias("before_query"),
        document_url.alias("document"),
    )
    return F.when(origin.isNotNull(), parts)


def resolve_ref(base: Column, ref: Column) -> Column:
    """Resolve a normalized ``ref`` to an absolute URL per RFC 3986, but keep dot segments."""
    prefix = (
        F.when(ref.startswith("//"), base["scheme"])
        .when(ref.startswith("/"), base["origin"])
        .when(ref.startswith("?"), base["before_query"])
        .when(ref == "", base["document"])
        .when(ref.rlike(rf"\A{_SCHEME}"), "")
        .otherwise(base["folder"])
    )
    return F.concat(prefix, ref)
