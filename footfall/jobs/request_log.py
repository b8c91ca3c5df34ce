"""Load and validate raw request logs, then apply host checks, routing and login attribution."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_LIFETIME
from footfall.functions.times import day_of
from footfall.operators.asof import attach_login, get_successful_logins
from footfall.operators.copies import count_deliveries, deduplicate_requests
from footfall.operators.hosts import check_hosts
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import RangePartitionedOrder
from footfall.operators.routing import Router
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources import VersionedTable, load_tables
from footfall.sources.landing import CORRUPT_RECORD_COLUMN, read_json_lines
from footfall.sources.schemas import SCHEMAS
from footfall.sources.scratch import ScratchTable, materialize
from footfall.tuning import ROWS_PER_SLICE

LOADED_TABLE = "requests"
LOAD_QUARANTINE_TABLE = "request_quarantine"
DISPATCHED_TABLE = "dispatched_requests"
HOST_QUARANTINE_TABLE = "host_quarantine"

# The day comes first so that the write partitioned by day can reuse the deduplication sort.
_PARTITION_KEYS = ["_day", "_slice"]


def load_request_log(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Load JSON Lines files into ``requests`` and ``request_quarantine``, partitioned by day.

    Rows are deduplicated, with the number of occurrences in ``n_deliveries``. Requests are
    upserted, so the input may be a new folder or a previously loaded one with additional files.
    The lines are parsed once, into a scratch table that is freed when the load ends.
    """
    staging_table = ScratchTable(
        read_json_lines(spark, input_folder, SCHEMAS["requests"])
    )
    try:
        validated = validate_landed_requests(staging_table.rows)
        valid_requests = validated.filter("reason IS NULL").drop(
            "reason", CORRUPT_RECORD_COLUMN
        )
        VersionedTable(spark, f"{output_folder}/{LOADED_TABLE}", "day").upsert(
            valid_requests, ["request_id"]
        )
        VersionedTable(spark, f"{output_folder}/{LOAD_QUARANTINE_TABLE}", "day").upsert(
            validated.filter("reason IS NOT NULL"),
            ["request_id", CORRUPT_RECORD_COLUMN],
        )
    finally:
        staging_table.free()


def read_stored_requests(spark: SparkSession, output_folder: str) -> DataFrame:
    """Union loaded and quarantined rows; ``verdict`` is ``loaded`` or the quarantine reason."""
    loaded, quarantined = load_tables(
        spark, output_folder, LOADED_TABLE, LOAD_QUARANTINE_TABLE
    )
    return loaded.withColumn("verdict", F.lit("loaded")).unionByName(
        quarantined.withColumnRenamed("reason", "verdict"), allowMissingColumns=True
    )


def validate_landed_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate raw requests and add ``n_deliveries``, ``day`` and a quarantine ``reason``.

    In order of precedence, the reason is ``unreadable`` (schema mismatch or missing request id),
    ``no_time`` or ``bad_path``. It is null for valid rows.
    """
    fields = [name for name in raw_requests.columns if name != CORRUPT_RECORD_COLUMN]
    missing_id_json = F.when(F.col("request_id").isNull(), F.to_json(F.struct(*fields)))
    reason = (
        F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "unreadable")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("path").isNull() | ~F.col("path").startswith("/"), "bad_path")
    )
    return (
        raw_requests.withColumn(
            CORRUPT_RECORD_COLUMN, F.coalesce(CORRUPT_RECORD_COLUMN, missing_id_json)
        )
        .transform(count_deliveries, "request_id")
        .withColumns({"day": day_of(F.col("ts")), "reason": reason})
    )


def dispatch_request_log(
    spark: SparkSession,
    table_folder: str,
    output_folder: str,
    login_lifetime: timedelta = LOGIN_LIFETIME,
) -> None:
    """Write :func:`dispatch` results to ``dispatched_requests`` (by day) and ``host_quarantine``.

    Logins are looked up once, on a three-column projection of the log. Full rows are then split by
    the host check and shuffled once. Requests to allowed hosts are range-partitioned into time
    slices of roughly equal row count, so a single task deduplicates a slice, joins its logins and
    writes the few day partitions it spans.
    """
    requests, allowed_hosts, routes, logins = load_tables(
        spark, table_folder, "requests", "allowed_hosts", "routes", "logins"
    )
    time_order = RangePartitionedOrder(requests, [], ["ts", "request_id"])

    def with_partition_keys(df: DataFrame) -> DataFrame:
        return time_order.with_slice(df).withColumn("_day", day_of(F.col("ts")))

    def repartition_by_slice(df: DataFrame) -> DataFrame:
        return df.repartitionById(time_order.n_slices, "_slice")

    trackable_requests = deduplicate_requests(
        filter_trackable_requests(requests), "client_id", "ts"
    )
    requests_with_login = attach_login(
        trackable_requests, get_successful_logins(logins), ttl=login_lifetime
    )
    request_logins = materialize(
        with_partition_keys(requests_with_login.dropna(subset="login_id")).drop(
            "client_id", "ts"
        )
    )

    checked_requests = check_hosts(requests, allowed_hosts)
    router = Router(routes)
    allowed = _deduplicate_ids(
        _find_skewed_or_split_ids(with_partition_keys(requests)),
        checked_requests.filter("host_allowed"),
    )
    dispatched = dispatch(
        repartition_by_slice(with_partition_keys(allowed)),
        router,
        repartition_by_slice(request_logins),
        within=_PARTITION_KEYS,
    )
    dispatched = dispatched.withColumn("day", F.col("_day")).drop(*_PARTITION_KEYS)
    dispatched_table = VersionedTable(
        spark, f"{output_folder}/{DISPATCHED_TABLE}", "day", rebalance=router.shuffles
    )
    dispatched_table.replace(dispatched)
    rejected = dispatch(
        checked_requests.filter("NOT host_allowed"),
        router,
        request_logins.drop(*_PARTITION_KEYS),
    )
    VersionedTable(spark, f"{output_folder}/{HOST_QUARANTINE_TABLE}").replace(rejected)


def dispatch(
    checked_requests: DataFrame,
    router: Router,
    request_logins: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Route and deduplicate the output of ``check_hosts``, adding each request's ``outcome``.

    The ``outcome`` is ``bad_host``, ``not_found`` or ``served``. Served requests get a ``handler``
    and ``template``, and all requests are left-joined to ``request_logins`` on ``request_id``.
    ``within`` lists additional key columns, present in both DataFrames and constant per request.
    DataFrames that are co-partitioned on one of them are not shuffled by id.
    """
    outcome = (
        F.when(~F.col("host_allowed"), "bad_host")
        .when(F.col("handler").isNull(), "not_found")
        .otherwise("served")
    )
    allowed_path = F.when(F.col("host_allowed"), F.col("path"))
    key_cols = [*within, "request_id"]
    # On wide rows, deduplicating with row_number is faster than dropDuplicates.
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy("request_id")
    )
    return (
        router.look_up(
            checked_requests, allowed_path, handler="handler", template="template"
        )
        .withColumn("outcome", outcome)
        .drop("host_name", "host_allowed")
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
        .join(request_logins, key_cols, "left")
    )


def _find_skewed_or_split_ids(requests: DataFrame) -> DataFrame:
    """Return ids that can't be deduplicated within a slice: too many rows, or in several partitions."""
    partition_hash = F.xxhash64(*_PARTITION_KEYS)
    is_skewed_or_split = (F.count("*") > ROWS_PER_SLICE.of(requests)) | (
        F.min(partition_hash) != F.max(partition_hash)
    )
    flagged_ids = requests.groupBy("request_id").agg(
        is_skewed_or_split.alias("unwieldy")
    )
    return materialize(flagged_ids.filter("unwieldy").select("request_id"))


def _deduplicate_ids(ids: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate the ``requests`` whose id is in ``ids``, leaving all other rows unchanged."""
    if ids.isEmpty():
        return requests
    deduplicated = lookup_join(requests, ids, "request_id", "left_semi").dropDuplicates(
        ["request_id"]
    )
    return lookup_join(requests, ids, "request_id", "left_anti").unionByName(
        deduplicated
    )
