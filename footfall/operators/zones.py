"""Convert timestamps between UTC and a per-row time zone.

A zone is known only if it exactly matches an IANA name. Spark itself would also accept offsets and
abbreviations such as ``+07:00`` and ``PST``, and would fail the job on any other value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# IANA names that the JVM doesn't list, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def to_utc(df: DataFrame, ts: str, zone: str) -> DataFrame:
    """Add ``zone_known`` and ``ts_utc``, the local timestamp ``ts`` converted to UTC.

    A null zone is treated as UTC, and an unknown zone yields null. A time skipped by a transition
    such as DST shifts forward by the length of the gap, and an ambiguous time resolves to the
    earlier instant.
    """
    ts_utc = F.convert_timezone(F.col("_zone"), F.lit("UTC"), ts)
    return _with_jvm_zone(df, zone).withColumn("ts_utc", ts_utc).drop("_zone")


def to_local(df: DataFrame, ts: str, zone: str) -> DataFrame:
    """Add ``zone_known`` and ``ts_local``, the UTC timestamp ``ts`` converted to local time."""
    ts_local = F.convert_timezone(F.lit("UTC"), F.col("_zone"), ts)
    return _with_jvm_zone(df, zone).withColumn("ts_local", ts_local).drop("_zone")


def _with_jvm_zone(df: DataFrame, zone: str) -> DataFrame:
    """Add ``zone_known`` and ``_zone``, the corresponding JVM zone ID."""
    zone_names_sql = ", ".join(
        f"'{name}'" for name in _get_jvm_zone_names(df.sparkSession)
    )
    aliases = F.create_map(
        *[F.lit(name) for pair in _ZONE_ALIASES.items() for name in pair]
    )
    known_zone = F.when(F.expr(f"_zone IN ({zone_names_sql})"), F.col("_zone"))
    return (
        df.withColumn("_zone", F.coalesce(zone, F.lit("UTC")))
        .withColumn("_zone", known_zone.otherwise(F.try_element_at(aliases, "_zone")))
        .withColumn("zone_known", F.col("_zone").isNotNull())
    )


def _get_jvm_zone_names(spark: SparkSession) -> list[str]:
    java = spark._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return sorted(name for name in names if not name.startswith("SystemV/"))
