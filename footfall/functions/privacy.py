"""Taking out of a value what would identify a person."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# The block size of SHA-256 and the two pads of HMAC, from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"


def pseudonym(value: Column, key: bytes) -> Column:
    """The first 128 bits of the HMAC-SHA-256 of ``value`` as text, in hexadecimal; null for null.

    Without the key, trying all possible values doesn't tell which one a pseudonym stands for. The
    key can be worked out from the query plan, so guard event logs as well as the key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    short = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in short.ljust(_BLOCK_BYTES, b"\0")))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    hashed = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.left(F.sha2(F.concat(outer, hashed), 256), F.lit(32))


def network_of(ip: Column) -> Column:
    """The /24 network of an IPv4 address, or the /48 of one in IPv6; null for any other text."""
    is_v4 = ip.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    is_full_v6 = ip.rlike(rf"\A{_GROUP}(?::{_GROUP}){{7}}\z")
    n_omitted = 8 - F.regexp_count(ip, F.lit(_GROUP))
    is_short_v6 = ip.rlike(rf"\A{_GROUPS}::{_GROUPS}\z") & (n_omitted > 0)

    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), n_omitted))
    written_out = F.trim(F.replace(F.lower(ip), F.lit("::"), zeros), F.lit(":"))
    first_groups = F.regexp_replace(
        F.substring_index(written_out, ":", 3), r"\b0+\B", ""
    )
    return F.when(is_v4, F.concat(F.substring_index(ip, ".", 3), F.lit(".0"))).when(
        is_full_v6 | is_short_v6, F.concat(first_groups, F.lit("::"))
    )


def remove_query_params(query: Column, names: tuple[str, ...]) -> Column:
    """A query string without the pieces that have one of these ``names``, in any ASCII case."""
    named = r"(?i)\A(?:" + "|".join(rf"\Q{name}\E" for name in names) + r")(?:=|\z)"
    return F.array_join(
        F.filter(F.split(query, "&"), lambda piece: ~piece.rlike(named)), "&"
    )


def strip_query_and_fragment(url: Column) -> Column:
    """``url`` up to its first ``?`` or ``#``."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)
