"""Parse server console output into a typed request table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import ASCII_SPACE, is_null_or_empty
from footfall.functions.times import day_of
from footfall.sources import VersionedTable, load_tables
from footfall.sources.scratch import cached

PARSED_TABLE = "access_requests"
QUARANTINE_TABLE = "access_quarantine"

# Example request line: [03/Oct/2025 14:05:09] "GET /login?next=%2F HTTP/1.1" 200 5120
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_DATE = rf"\d\d/(?:{'|'.join(_MONTHS)})/(?!0000)\d{{4}}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_REQUEST_LINE = (
    rf'\A\[{_DATE} {_TIME}\] "[A-Z]++ [^ ]++ HTTP/\d\.\d" \d{{3}} (?:\d{{1,18}}|-)\z'
)
_ANSI_COLOUR_CODE = r"\e\[[0-9;]*+m"


def load_access_log(access_lines: DataFrame, output_folder: str) -> None:
    """Append new lines to ``access_requests`` (by day), or ``access_quarantine`` if malformed."""
    spark = access_lines.sparkSession
    with cached(parse_access_lines(access_lines)) as lines:
        parsed = lines.filter("verdict = 'parsed'").drop("verdict", "raw_line")
        VersionedTable(spark, f"{output_folder}/{PARSED_TABLE}", "day").append_new(
            parsed.withColumn("day", day_of(F.col("ts"))), ["line_id"]
        )
        malformed = lines.filter("verdict = 'malformed'").select(
            "line_id", "node", "raw_line"
        )
        VersionedTable(spark, f"{output_folder}/{QUARANTINE_TABLE}").append_new(
            malformed, ["line_id"]
        )


def reconcile_access_lines(access_lines: DataFrame, output_folder: str) -> DataFrame:
    """Union the stored parsed and malformed lines with blank input lines, adding a ``verdict``."""
    parsed, malformed = load_tables(
        access_lines.sparkSession, output_folder, PARSED_TABLE, QUARANTINE_TABLE
    )
    blank = access_lines.filter(is_null_or_empty(_clean_log_line(F.col("raw_line"))))
    return (
        parsed.withColumn("verdict", F.lit("parsed"))
        .unionByName(
            malformed.withColumn("verdict", F.lit("malformed")),
            allowMissingColumns=True,
        )
        .unionByName(
            blank.withColumn("verdict", F.lit("blank")), allowMissingColumns=True
        )
    )


def parse_access_lines(access_lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` (``parsed``, ``malformed`` or ``blank``) and the parsed request fields.

    ANSI colour codes and trailing whitespace are ignored. The date must be a valid calendar date.
    Fields are not URL-decoded.
    """
    tokens = F.when(F.col("_line").rlike(_REQUEST_LINE), F.split("_line", " "))
    date, time, method, target, _, status, size = (F.col("_words")[i] for i in range(7))
    ts = F.try_make_timestamp_ntz(
        date.substr(9, 4).cast("int"),
        F.array_position(F.lit(_MONTHS), date.substr(5, 3)).cast("int"),
        date.substr(2, 2).cast("int"),
        *[time.substr(start, 2).cast("int") for start in (1, 4, 7)],
    )
    is_parsed = F.col("ts").isNotNull()
    verdict = F.when(is_parsed, "parsed").when(
        is_null_or_empty(F.col("_line")), "blank"
    )
    path_and_query = F.split(target, r"\?", 2)
    fields = {
        "http_method": F.substr(method, F.lit(2)),
        "path": F.get(path_and_query, 0),
        "query_string": F.get(path_and_query, 1),
        "status": status.cast("int"),
        "bytes_sent": F.nullif(size, F.lit("-")).cast("long"),
    }
    return (
        access_lines.withColumn("_line", _clean_log_line(F.col("raw_line")))
        .withColumn("_words", tokens)
        .withColumn("ts", ts)
        .select(
            *access_lines.columns,
            verdict.otherwise("malformed").alias("verdict"),
            "ts",
            *[F.when(is_parsed, value).alias(name) for name, value in fields.items()],
        )
    )


def _clean_log_line(raw_line: Column) -> Column:
    return F.rtrim(
        F.regexp_replace(raw_line, _ANSI_COLOUR_CODE, ""), F.lit(ASCII_SPACE)
    )
