"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place leaves a mix of old and new files if the job fails. Instead, every
commit is written to a new directory, and a small manifest then lists the table's directories::

    sessions/commit=000001-5f3a9c1e/day=2025-10-01/part-...parquet
    sessions/commit=000002-b07d44a2/day=2025-10-01/part-...parquet
    sessions/_versions/000002.json

Readers see the previous version until the manifest is published. A commit writes only the affected
partitions, and nothing is ever deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from footfall.sources.files import Folder
from footfall.sources.pruning import build_key_range_filter
from footfall.sources.scratch import cached

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFAULT_PARTITION = ""
_MAX_COMMITS = 8


class VersionedTable:
    """The table at ``path``, loaded at the latest version when this object is created.

    ``partition_by`` names a date or integer column and is needed only to create the table.
    Partitions are identified by their values as strings. Each commit can also record metadata in
    ``notes``, such as the processed batch IDs, atomically with its rows. If ``sort_by`` is set,
    files are sorted by that column.

    Rows are shuffled by partition before they are written. Pass ``rebalance=False`` to skip the
    shuffle if each task already holds rows from only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.rebalance = rebalance
        self.sort_by: str | None = None
        self.version = 0
        self.notes: dict = {}
        self._schema: StructType | None = None
        self._commits: dict[str, list[str]] = {}
        self._log = Folder(spark, f"{self.path}/_versions")
        if latest := self._latest_version():
            self._load(latest)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The partitions that contain data files."""
        return sorted(self._commits)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        if not self.partition_by:
            return [] if df.isEmpty() else [_DEFAULT_PARTITION]
        partition_name = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        partitions_df = df.select(self.partition_by).distinct().select(partition_name)
        return sorted(value for (value,) in partitions_df.collect())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._read(
            self._folders(self.partitions if partitions is None else partitions)
        )

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self.restate(df, self.partitions, notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df``, then compact the small commits of any partition over the commit limit."""
        self.restate(df, [], notes)
        to_compact = [
            name
            for name, commits in self._commits.items()
            if len(commits) > _MAX_COMMITS
        ]
        self._merge({name: self._small_commits(name) for name in to_compact})

    def append_new(self, df: DataFrame, key: Sequence[str]) -> list[str]:
        """Idempotently append the rows whose ``key`` is not already in the table.

        Returns the partitions of all rows in ``df``. Only those are scanned for existing keys, so a
        key must always map to the same partition. The scan is further pruned by value ranges of
        the first key column, which must be an integer.
        """
        self.sort_by = key[0]
        if not self._commits:
            self.append(df)
            return self.partitions
        with cached(df):
            if affected_partitions := self.partitions_of(df):
                stored_df = self.read(affected_partitions).filter(
                    build_key_range_filter(df, key[0])
                )
                # Semi-join the stored side first, so that Spark can broadcast a small batch.
                matched_df = _join_on_keys(stored_df, df, key, "left_semi")
                self.append(_join_on_keys(df, matched_df, key, "left_anti"))
        return affected_partitions

    def upsert(
        self, df: DataFrame, key: Sequence[str], notes: Mapping | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows that have the same ``key`` and partition."""
        if not self._commits:
            return self.append(df, notes)
        with cached(df):
            affected_partitions = self.partitions_of(df)
            if affected_partitions or notes:
                unchanged_df = _join_on_keys(
                    self.read(affected_partitions), df, key, "left_anti"
                )
                self.restate(unchanged_df.unionByName(df), affected_partitions, notes)

    def restate(
        self, df: DataFrame, partitions: Collection[str], notes: Mapping | None = None
    ) -> None:
        """Drop ``partitions`` and append ``df`` in a single atomic commit."""
        commits = {
            name: self._commits[name] for name in self._commits.keys() - set(partitions)
        }
        self._commit(df, commits, notes)

    def compact(self) -> None:
        """Rewrite the partitions that span multiple commits into a single commit."""
        self._merge(
            {
                name: commits
                for name, commits in self._commits.items()
                if len(commits) > 1
            }
        )

    def size(self, partitions: Collection[str]) -> int:
        """Return the total size in bytes of the given partitions."""
        return sum(
            Folder(self.spark, path).size() for path in self._folders(partitions)
        )

    def unused_folders(self) -> list[str]:
        """List the data directories this version doesn't use, for a retention job to delete."""
        root = Folder(self.spark, self.path)
        commits = [
            f"{self.path}/{name}" for name in root.names() if name.startswith("commit=")
        ]
        all_paths = {
            self._folder(c, name) for c in commits for name in self._partitions_in(c)
        }
        return sorted(all_paths - set(self._folders(self.partitions)))

    def _commit(
        self, df: DataFrame, commits: dict, notes: Mapping | None = None
    ) -> None:
        schema = self._schema if commits else df.schema
        if _column_types(df.schema) != _column_types(schema):
            raise ValueError(f"{self.path} has the columns {_column_types(schema)}")

        commit = f"commit={self.version + 1:06d}-{uuid4().hex[:8]}"
        for name in self._write(df, f"{self.path}/{commit}"):
            commits[name] = [*commits.get(name, []), commit]
        notes = {**self.notes, **(notes or {})}
        if self.exists and (commits, notes) == (self._commits, self.notes):
            return
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
            "commits": commits,
            "notes": notes,
        }
        self._log.publish_text(
            _version_filename(self.version + 1), json.dumps(manifest, sort_keys=True)
        )
        self._load(self.version + 1)

    def _merge(self, to_compact: Mapping[str, list[str]]) -> None:
        if to_compact:
            remaining_commits = {
                name: [
                    commit
                    for commit in commits
                    if commit not in to_compact.get(name, [])
                ]
                for name, commits in self._commits.items()
            }
            self._commit(
                self._read(self._folders(to_compact, to_compact)), remaining_commits
            )

    def _small_commits(self, partition: str) -> list[str]:
        """Select the commits of ``partition`` to compact.

        The largest commits are skipped while they exceed all smaller ones combined, which limits
        write amplification.
        """
        sizes = [Folder(self.spark, path).size() for path in self._folders([partition])]
        candidates = sorted(zip(sizes, self._commits[partition], strict=True))
        while len(candidates) > 2 and candidates[-1][0] > sum(
            size for size, _ in candidates[:-1]
        ):
            candidates.pop()
        return [commit for _, commit in candidates]

    def _latest_version(self) -> int:
        """Find the latest version by binary search; streams create too many to list every batch."""
        upper_bound = 1
        while self._log.has(_version_filename(upper_bound)):
            upper_bound *= 2
        versions = range(1, upper_bound)
        return bisect_left(
            versions, True, key=lambda n: not self._log.has(_version_filename(n))
        )

    def _load(self, version: int) -> None:
        manifest = json.loads(self._log.read_text(_version_filename(version)))
        self.version = version
        self.partition_by = manifest["partition_by"]
        self.sort_by = manifest.get("sort_by")
        self.notes = manifest["notes"]
        self._schema = StructType.fromJson(manifest["schema"])
        self._commits = manifest["commits"]

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _folders(
        self, partitions: Collection[str], commits: Mapping | None = None
    ) -> list[str]:
        return [
            self._folder(f"{self.path}/{commit}", name)
            for name in sorted(set(partitions))
            for commit in (commits or self._commits).get(name, [])
        ]

    def _folder(self, commit_path: str, partition: str) -> str:
        return (
            f"{commit_path}/{self.partition_by}={partition}"
            if partition
            else commit_path
        )

    def _partitions_in(self, commit_path: str) -> list[str]:
        if not self.partition_by:
            return [_DEFAULT_PARTITION]
        prefix = f"{self.partition_by}="
        names = Folder(self.spark, commit_path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _write(self, df: DataFrame, commit_path: str) -> list[str]:
        if self.partition_by:
            if not isinstance(
                df.schema[self.partition_by].dataType, DateType | IntegralType
            ):
                raise TypeError(
                    f"{self.partition_by} must be a date or an integer to partition by"
                )
            if self.rebalance:
                # Split large partitions across tasks and coalesce each small one into one file.
                df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by, self.sort_by])
            )
        df.write.parquet(commit_path, partitionBy=self.partition_by)
        return self._partitions_in(commit_path)


def _version_filename(version: int) -> str:
    return f"{version:06d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _join_on_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[F.col(name).alias(f"_other_{name}") for name in key])
    join_conditions = [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key]
    return left.join(right_keys, join_conditions, how)
