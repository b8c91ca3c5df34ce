"""Streaming digests of id sets that may not fit in memory."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_CHUNK_BITS = 12
_GROUPS_PER_BATCH = 8_192


def digest_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Group by ``keys`` and compute the SHA-256 of each group's sorted, comma-joined integer ids.

    The ids of a large group are sorted and serialized in parallel, in chunks of bounded size.
    SHA-256 is sequential, so a single task then streams the group's chunks into the hash in order.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    )
    chunks = df.groupBy(*keys, F.shiftright(id_col, _CHUNK_BITS).alias("_piece")).agg(
        serialized_ids
    )
    schema = df.select(*keys, F.lit("").alias(output_col)).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for key, group in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1].encode())
            for *_, chunk in group:
                digest.update(f",{chunk}".encode())
            yield *key, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _GROUPS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    sorted_chunks = chunks.repartition(*keys).sortWithinPartitions(*keys, "_piece")
    return sorted_chunks.drop("_piece").mapInArrow(digest_partition, schema)
