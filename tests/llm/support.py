"""Test corpus builders and reference implementations for the corpus operators."""

import re
import string
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

CORPUS_TABLES = ("documents", "pages", "benchmark", "labels")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts with their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", pairs)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns with the space-separated ``names``, plus one whose name needs quoting."""
    return df.select(
        "*", *[F.lit("clutter").alias(name) for name in [*names.split(), "a.b c"]]
    )


def random_text(seed: int, n_words: int, letters: str = string.ascii_lowercase) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, lower(text))


def read_rows(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def write_corpus(output_dir: Path, schema_dir: str, **tables: list[dict]) -> str:
    """Write the corpus tables using their schemas in ``schema_dir``. Omitted tables are empty."""
    for name in CORPUS_TABLES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_leading_columns_match_sql(
    df: DataFrame, query: str, corpus_dir: str
) -> None:
    """Assert that the leading columns of ``df`` match the DuckDB result of ``query``.

    The first column must uniquely identify each row.
    """
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        result = connection.sql(query)
        columns = result.columns
        expected = sorted(result.fetchall())
    assert expected and df.columns[: len(columns)] == columns
    assert sorted(map(list, df.select(columns).collect())) == [
        [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        ]
        for row in expected
    ]
