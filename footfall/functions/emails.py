"""Email address validation, normalization and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import null_if_empty, strip_whitespace

# The HTML standard's grammar for <input type="email">. The possessive quantifier prevents the
# JVM regex engine from recursing once per label.
_LOCAL_PART = r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]++"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
_EMAIL_PATTERN = rf"\A{_LOCAL_PART}@{_LABEL}(?:\.{_LABEL})*+\z"


def is_valid_email(text: Column) -> Column:
    """Check whether ``text`` passes browser email validation (ASCII only, no dot required)."""
    return text.rlike(_EMAIL_PATTERN)


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address for comparison; null if empty."""
    return null_if_empty(F.lower(strip_whitespace(email)))


def domain_of(address: Column) -> Column:
    """Extract the domain; null if it is empty or ``address`` does not have exactly one ``@``."""
    return null_if_empty(F.regexp_extract(address, r"\A[^@]*+@([^@]++)\z", 1))
