"""Decode and validate form submissions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_FORM
from footfall.functions.emails import normalize_email, is_valid_email
from footfall.functions.text import is_null_or_empty, null_if_empty, strip_whitespace
from footfall.functions.urlencoded import field_value, has_field
from footfall.operators.pinning import with_pinned

_FIELD_PARSERS = {"text": field_value, "checkbox": has_field}


def decode_forms(
    df: DataFrame, body: str = "body", fields: Mapping[str, str] = LOGIN_FORM
) -> DataFrame:
    """Add a column for each field of a URL-encoded ``body``.

    ``fields`` maps field names to types. A ``text`` field yields the last value for that name, or
    null if it is missing or has a malformed escape. A ``checkbox`` field yields whether the name
    is present. A null body yields null for every field.
    """
    if unknown_types := set(fields.values()) - set(_FIELD_PARSERS):
        raise ValueError(
            f"unknown kinds of field {sorted(unknown_types)}; use {sorted(_FIELD_PARSERS)}"
        )
    field_cols = {
        name: _FIELD_PARSERS[field_type](F.col(body), name)
        for name, field_type in fields.items()
    }
    return df.withColumns(field_cols)


def with_email_address(posts: DataFrame) -> DataFrame:
    """Add the login form's ``email``, and its normalised value for matching as ``address``."""
    decoded = with_pinned(posts, email=field_value(F.col("body"), "email"))
    return with_pinned(decoded, address=normalize_email(F.col("email")))


def with_password(posts: DataFrame) -> DataFrame:
    """Add the login form's ``password``."""
    return with_pinned(posts, password=field_value(F.col("body"), "password"))


def validate_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``missing``, an array of the names in ``cols`` whose value is null or empty, in order."""
    missing_names = [
        F.when(is_null_or_empty(F.col(name).cast("string")), name) for name in cols
    ]
    return df.withColumn(
        "missing", F.array_compact(F.array(*missing_names)).cast("array<string>")
    )


def validate_email(df: DataFrame, col: str) -> DataFrame:
    """Add ``email_valid``, ignoring leading and trailing whitespace.

    The result is null for null or blank input; :func:`validate_required` reports missing values.
    """
    return df.withColumn(
        "email_valid", is_valid_email(null_if_empty(strip_whitespace(F.col(col))))
    )
