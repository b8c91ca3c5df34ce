"""Audit the linked tables for duplicates, missing values, skew and referential integrity."""

from collections import defaultdict
from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import strip_whitespace
from footfall.operators.copies import count_deliveries
from footfall.operators.joins import lookup_join
from footfall.sources import VersionedTable
from footfall.sources.schemas import LINKED_TABLE_KEYS, FOREIGN_KEYS
from footfall.sources.scratch import ScratchTable

AUDIT_TABLE = "table_audit"
DANGLING_REFERENCES_TABLE = "dangling_references"

_COLUMN_KEYS = ["table_name", "column_name"]

# These types would take far more bytes as strings. All other types are profiled as strings.
_PROFILE_TYPES = {"int": "bigint", "bigint": "bigint", "timestamp_ntz": "timestamp_ntz"}


def find_duplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return each duplicated row of ``df`` once, with its extra occurrences in ``_surplus``."""
    duplicates = count_deliveries(df, id_col).filter("n_deliveries > 1")
    return duplicates.select(*df.columns, (F.col("n_deliveries") - 1).alias("_surplus"))


def profile_columns(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Compute exact counts for each ``column_name`` of ``df``, which may be empty.

    ``n_rows`` counts distinct rows and ``n_copies`` the extra duplicates. Among the distinct rows,
    ``n_null`` counts nulls, ``n_blank`` empty or whitespace-only values, and ``n_top`` occurrences
    of the most frequent of the ``n_distinct`` values. To avoid shuffling full rows, values are
    aggregated map-side with duplicates included, and the surplus in ``duplicates`` (from
    :func:`find_duplicate_rows`) is subtracted.
    """
    n_duplicates = duplicates.agg(F.sum("_surplus")).first()[0] or 0
    corrections = duplicates.select(*df.columns, -F.col("_surplus"))
    weighted_df = df.withColumn("_weight", F.lit(1)).union(corrections)
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[_PROFILE_TYPES.get(dtype, "string")].append(name)
    profiles = [
        _profile_columns_as_type(dtype, names, weighted_df, n_duplicates)
        for dtype, names in columns_by_type.items()
    ]
    return reduce(DataFrame.union, profiles)


def _profile_columns_as_type(
    dtype: str, columns: list[str], weighted_df: DataFrame, n_duplicates: int
) -> DataFrame:
    """Compute the :func:`profile_columns` counts for ``columns``, cast to ``dtype``."""
    value = F.col("value")
    n_rows = F.col("n_rows")
    column_names = F.lit(columns)
    cast_values = F.array(*[weighted_df[name].cast(dtype) for name in columns])
    value_counts = (
        weighted_df.select(F.posexplode(cast_values).alias("place", "value"), "_weight")
        .groupBy("place", "value")
        .agg(F.sum("_weight").alias("n_rows"))
    )
    is_blank = strip_whitespace(value) == "" if dtype == "string" else F.lit(False)
    metrics = {
        "n_rows": F.sum(n_rows),
        "n_copies": F.lit(n_duplicates).cast("bigint"),
        "n_null": F.sum(F.when(value.isNull(), n_rows)),
        "n_blank": F.sum(F.when(is_blank, n_rows)),
        "n_distinct": F.count(value),
        "n_top": F.max(F.when(value.isNotNull(), n_rows)),
    }
    column_positions = weighted_df.sparkSession.range(
        0, len(columns), numPartitions=1
    ).toDF("place")
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy("place")
        .agg(*[F.zeroifnull(metric).alias(name) for name, metric in metrics.items()])
        .select(
            F.get(column_names, F.col("place").cast("int")).alias("column_name"),
            *metrics,
        )
    )


def dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``column_name`` and ``row_id`` for each foreign key violation."""
    violations = []
    for (name, column), parent_table in FOREIGN_KEYS.items():
        references = (
            tables[name]
            .select(F.col(LINKED_TABLE_KEYS[name]).alias("row_id"), column)
            .dropna()
        )
        unmatched = lookup_join(
            references,
            tables[parent_table].select(column).distinct(),
            column,
            "left_anti",
        )
        violations.append(
            unmatched.select(F.lit(name), F.lit(column), "row_id").distinct()
        )
    return reduce(DataFrame.union, violations).toDF(*_COLUMN_KEYS, "row_id")


def audit_tables(tables: Mapping[str, DataFrame], output_folder: str) -> DataFrame:
    """Write the ``dangling_references`` and ``table_audit`` tables and return the latter.

    The audit contains the :func:`profile_columns` counts for every table, plus ``n_dangling`` for
    foreign key columns. Neither output contains source values other than row ids. Duplicate rows
    are staged in scratch tables that are freed when the audit ends.
    """
    spark = tables["accounts"].sparkSession
    dangling_table = VersionedTable(
        spark, f"{output_folder}/{DANGLING_REFERENCES_TABLE}"
    )
    dangling_table.replace(dangling_references(tables))

    is_foreign_key = F.concat_ws(".", *_COLUMN_KEYS).isin(
        [".".join(foreign_key) for foreign_key in FOREIGN_KEYS]
    )
    audit_table = VersionedTable(spark, f"{output_folder}/{AUDIT_TABLE}")
    with ExitStack() as stack:
        profiles = []
        for name, df in tables.items():
            duplicates_table = ScratchTable(
                find_duplicate_rows(df, LINKED_TABLE_KEYS.get(name, df.columns[0]))
            )
            stack.callback(duplicates_table.free)
            profile = profile_columns(df, duplicates_table.rows)
            profiles.append(profile.select(F.lit(name).alias("table_name"), "*"))
        audit_table.replace(
            reduce(DataFrame.union, profiles)
            .join(
                dangling_table.read().groupBy(_COLUMN_KEYS).count(),
                _COLUMN_KEYS,
                "left",
            )
            .withColumn("n_dangling", F.when(is_foreign_key, F.zeroifnull("count")))
            .drop("count")
        )
    return audit_table.read()
