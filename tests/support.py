"""Helpers for building small test tables and comparing results."""

import io
from collections import Counter
from collections.abc import Collection
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from footfall.sources.files import Folder
from footfall.sources.schemas import SCHEMAS

NOON = datetime(2025, 10, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset) -> datetime:
    """Return a timestamp offset from noon on 1 October 2025."""
    return NOON + timedelta(**offset)


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts using the named table's schema; omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name: str, records: list[dict] = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, list(records)), SCHEMAS[table_name]
    )


def make_df(spark, schema: str, data: list[tuple]) -> DataFrame:
    columns = [column.split() for column in schema.split(",")]
    arrays = {
        name: pa.array([row[i] for row in data], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays), schema)


def write_site(site_dir: Path, **tables: list[dict]) -> str:
    """Write every site table as Parquet; omitted tables are written empty."""
    site_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), site_dir / f"{name}.parquet"
        )
    return str(site_dir)


def write_inbox_file(inbox: Path, table_name: str, records: list[dict]) -> None:
    """Write ``records`` to a new Parquet file in the ``table_name`` subdirectory of ``inbox``."""
    (inbox / table_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        inbox / table_name / f"{uuid4().hex}.parquet",
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    values = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, column_fn, texts: list) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = make_df(spark, "n int, text string", list(enumerate(texts)))
    return [value for _, value in sorted(df.select("n", column_fn(df.text)).collect())]


def connect_duckdb(site_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{site_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, site_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result.

    The result must be non-empty. Row order is ignored, and floats are compared to nine
    significant digits.
    """
    with connect_duckdb(site_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


def _row_counts(result: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return f"{value:.8e}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in result.columns])
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def read_stored_text(root_dir: Path, excluded: Collection[Path] = ()) -> str:
    """Concatenate all files under ``root_dir`` except ``excluded``, decoding Parquet files."""
    files = [
        path for path in root_dir.rglob("*") if path.is_file() and path not in excluded
    ]
    return " ".join(
        (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else str(path.read_bytes())
        )
        for path in files
    )


@contextmanager
def stopping_before_commit(table_name: str):
    """Inject a failure between a table's file writes and its commit; expect the block to raise."""
    original_publish = Folder.publish_text

    def fail_or_publish(folder, name, text):
        if folder.path.endswith(f"/{table_name}/_versions"):
            raise ConnectionError("stopped midway")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", fail_or_publish):
        with pytest.raises(Exception, match="stopped midway"):
            yield
