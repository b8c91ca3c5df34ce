"""Loading and saving named Parquet tables under a root directory."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.files import Folder
from footfall.sources.schemas import LINKED_TABLE_KEYS, SCHEMAS
from footfall.sources.user_rows import USERS_TABLE, read_users
from footfall.sources.versioned import VersionedTable

_LAYOUT_FILE = "_layout.json"
_BACKUP_FOLDER = "_replaced"
_SAVE_MODES = ("error", "overwrite", "append")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load ``ROOT/NAME.parquet``, falling back to the versioned table at ``ROOT/NAME``.

    Tables written by :func:`save_table` retain their column order and types. The site's own tables
    are read with their declared schemas; for any other, the schema is inferred from its files.
    """
    if not Folder(spark, root).has(f"{name}.parquet"):
        versioned_table = VersionedTable(spark, f"{root}/{name}")
        if not versioned_table.exists:
            raise FileNotFoundError(f"there is no table {name!r} in {root}")
        return (
            read_users(versioned_table)
            if name == USERS_TABLE
            else versioned_table.read()
        )

    folder = Folder(spark, f"{root}/{name}.parquet")
    if folder.has(_LAYOUT_FILE):
        schema, _ = _read_layout(folder)
        return spark.read.schema(schema).parquet(folder.path).select(*schema.names)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(folder.path)


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Load several tables from ``root``, in the order of ``names``."""
    return [load_table(spark, root, name) for name in names]


def load_linked_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Load accounts, account edits, logins, form posts and requests, keyed by table name."""
    return {name: load_table(spark, root, name) for name in LINKED_TABLE_KEYS}


def save_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write ``df`` to ``ROOT/NAME.parquet``.

    If the table exists, ``mode="error"`` fails and leaves it intact, ``"overwrite"`` replaces it
    and ``"append"`` adds rows with the same schema and partitioning. There is no shuffle: every
    task writes its own rows, so a skewed partition is written by all tasks in parallel. Partition
    paths can't distinguish an empty string from null; partition by other types if that matters.

    An overwrite goes to a staging directory and is swapped in once complete, so ``df`` may read
    from the table itself, and a failed write leaves the table unchanged. The old files are kept in
    ``ROOT/_replaced``.
    """
    if mode not in _SAVE_MODES:
        raise ValueError(f"mode must be one of {_SAVE_MODES}, not {mode!r}")
    folder = Folder(df.sparkSession, f"{root}/{name}.parquet")
    partition_by = list(partition_by)
    if mode == "overwrite":
        return _overwrite(df, Folder(df.sparkSession, root), name, partition_by)
    if mode == "append" and folder.has(_LAYOUT_FILE):
        schema, partitioned_by = _read_layout(folder)
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        if column_types != dict(df.dtypes) or partitioned_by != partition_by:
            raise ValueError(
                f"{name} has the columns {column_types}, partitioned by {partitioned_by}"
            )

    df.write.mode(mode).partitionBy(*partition_by).parquet(folder.path)
    if not folder.has(_LAYOUT_FILE):
        layout = {"schema": df.schema.jsonValue(), "partition_by": partition_by}
        folder.publish_text(_LAYOUT_FILE, json.dumps(layout))


def _overwrite(df: DataFrame, root: Folder, name: str, partition_by: list[str]) -> None:
    table_dir = f"{name}.parquet"
    if not root.has(table_dir):
        return save_table(df, root.path, name, partition_by)
    staging = Folder(
        df.sparkSession, f"{root.path}/{_BACKUP_FOLDER}/{name}-{uuid4().hex[:12]}"
    )
    save_table(df, staging.path, "new", partition_by)
    root.move(table_dir, f"{staging.path}/{table_dir}")
    try:
        staging.move("new.parquet", f"{root.path}/{table_dir}")
    except BaseException:
        staging.move(table_dir, f"{root.path}/{table_dir}")
        raise


def _read_layout(folder: Folder) -> tuple[StructType, list[str]]:
    layout = json.loads(folder.read_text(_LAYOUT_FILE))
    return StructType.fromJson(layout["schema"]), layout["partition_by"]
