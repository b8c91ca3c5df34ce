"""Reading and writing the JSON Lines files that log collectors deliver to the landing zone."""

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "unreadable_line"

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Gzip is not splittable, so cap the file size to bound the work of each read task.
_LINES_PER_FILE = 250_000


def write_json_lines(df: DataFrame, path: str) -> None:
    """Append ``df`` to ``path`` as gzipped JSON Lines, preserving full precision."""
    (
        df.write.mode("append")
        .option("timestampNTZFormat", _TIME_FORMAT)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", _LINES_PER_FILE)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the plain or gzipped JSON Lines files under ``path`` using ``schema``.

    Malformed records never fail the job. Their raw text goes to the added column
    ``unreadable_line``, which is null for all other rows.
    """
    return (
        spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
        .option("recursiveFileLookup", True)
        .json(path)
    )
