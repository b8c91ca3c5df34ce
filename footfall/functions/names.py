"""Normalization and fuzzy matching for names and usernames."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import null_if_empty

_END_OF_LATIN = 0x1F00


def plain_spelling(text: Column) -> Column:
    """Lowercase ``text``, strip accents and keep only letters and digits; null if none remain."""
    unaccented = F.translate(F.lower(text), *_build_accent_mapping())
    return null_if_empty(F.regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", ""))


def is_within_one_edit(a: Column, b: Column) -> Column:
    """Check whether two strings differ by at most one edit, counting a transposition as one."""
    edit_distance = F.levenshtein(a, b, 2)
    is_anagram = F.sort_array(F.split(a, "")) == F.sort_array(F.split(b, ""))
    return F.when(edit_distance == 2, is_anagram).otherwise(edit_distance >= 0)


def is_prefix_match(a: Column, b: Column) -> Column:
    """Check whether either string is a prefix of the other, such as an initial and a name."""
    return F.startswith(a, b) | F.startswith(b, a)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented lowercase Latin letters and their base letters as two aligned strings."""
    unicode_names = {
        letter: unicodedata.name(letter, "")
        for letter in map(chr, range(_END_OF_LATIN))
    }
    matches = {
        letter: re.match("LATIN SMALL LETTER (.) WITH ", n)
        for letter, n in unicode_names.items()
    }
    base_letters = {
        letter: match[1].lower() for letter, match in matches.items() if match
    }
    return "".join(base_letters), "".join(base_letters.values())
