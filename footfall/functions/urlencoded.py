"""Parse URL-encoded form bodies and query strings (``name=value&name=value``).

Parameter names are matched literally, without decoding. A pair without ``=`` has an empty value.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_BAD_ESCAPE = "%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD = "%[Ee][Dd](?=%[ABab])"


def decode_value(value: Column) -> Column:
    """Decode ``+`` and ``%XX`` in ``value``; null if any ``%`` is not followed by two hex digits.

    Invalid UTF-8 is replaced with U+FFFD, as in browsers. The JVM decoder alone would accept
    escapes such as ``%+1``, and emit one replacement character instead of three for an encoded
    surrogate.
    """
    return F.when(
        ~value.rlike(_BAD_ESCAPE),
        F.url_decode(F.regexp_replace(value, _SURROGATE_LEAD, "%FF")),
    )


def field_value(text: Column, name: str) -> Column:
    """Return the decoded value of the last ``name`` parameter; null if missing or malformed."""
    values = F.regexp_extract_all(
        _prepend_delimiter(text), F.lit(_build_param_pattern(name)), 1
    )
    return decode_value(F.try_element_at(values, F.lit(-1)))


def has_field(text: Column, name: str) -> Column:
    """Check whether the ``name`` parameter is present, regardless of its value."""
    return _prepend_delimiter(text).rlike(_build_param_pattern(name))


def extract_param_name(pair: Column) -> Column:
    """Return the text before the first ``=`` in ``pair``."""
    return F.substring_index(pair, "=", 1)


def extract_param_value(pair: Column) -> Column:
    """Return the text after the first ``=`` in ``pair``, without decoding it."""
    return F.substr(pair, F.length(extract_param_name(pair)) + 2)


def _prepend_delimiter(text: Column) -> Column:
    # Lets the regex start with a literal prefix, which the JVM matches several times faster.
    return F.concat(F.lit("&"), text)


def _build_param_pattern(name: str) -> str:
    return f"&{re.escape(name)}(?:=([^&]*+))?(?![^&])"
