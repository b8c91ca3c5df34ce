"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re
from collections import Counter
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall.jobs.request_log import validate_landed_requests, dispatch_request_log
from footfall.jobs.table_audit import audit_tables
from footfall.jobs.users import UserTable
from footfall.operators import graphs, sequences
from footfall.operators.joins import lookup_join
from footfall.plans.catalog import PLANS
from footfall.session import session_settings
from footfall.sources import VersionedTable, load_table
from footfall.sources.files import Folder
from footfall.sources.scratch import checkpoint, materialize
from footfall.sources.tables import load_linked_tables
from footfall.tuning import MAX_BROADCAST_RULE_BYTES, MAX_INLINE_RULES, ROWS_PER_SLICE
from tests.support import NOON, at, physical_plan, rows, write_site

ROW_WISE_OPERATORS = [
    "decode_forms",
    "flag_similar",
    "page_form_fields",
    "resolve_links",
    "to_utc",
    "validate_email",
]


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_do_not_shuffle_or_join(spark, sample_site, name):
    plan = physical_plan(PLANS[name](spark, sample_site))
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize("name", ["filter_hosts", "resolve_routes"])
def test_inlined_rules_are_evaluated_once_in_a_single_scan(spark, sample_site, name):
    plan = physical_plan(PLANS[name](spark, sample_site))
    assert not re.search("Exchange|Join|from_json", plan)
    assert plan.count("FileScan") == plan.count("struct(_rank") == 1


@pytest.mark.parametrize("name", ["filter_hosts", "resolve_routes"])
def test_small_rule_tables_use_broadcast_join_with_single_log_scan(
    spark, sample_site, name
):
    settings = {"spark.sql.maxMetadataStringLength": 1000, MAX_INLINE_RULES.name: 2}
    with session_settings(spark, settings):
        plan = physical_plan(PLANS[name](spark, sample_site))
    plan_above_scan, _ = plan.split("requests.parquet")
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_site):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(PLANS["top_paths_daily"](spark, sample_site))
    assert "EqualTo(status,200)" in plan
    assert "user_agent" not in plan


@pytest.mark.parametrize("name", ["top_paths_daily", "external_hosts"])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_site, name):
    assert ", Partial" in physical_plan(PLANS[name](spark, sample_site))


def test_link_extraction_runs_once_despite_filters(spark, sample_site):
    assert (
        physical_plan(PLANS["external_hosts"](spark, sample_site)).count("% static")
        == 1
    )


@pytest.mark.parametrize("name", ["active_clients", "error_incidents"])
def test_reports_use_materialized_counts_without_rescanning_log(
    spark, sample_site, name
):
    input_files = PLANS[name](spark, sample_site).inputFiles()
    assert not any("requests.parquet" in path for path in input_files)


def test_lookup_join_supports_aqe_skew_join(spark):
    skew_settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 300_000, 1, 12).withColumn(
        "key", F.expr("if(id < 100000, 0, id)")
    )
    with session_settings(spark, skew_settings):
        joined = lookup_join(df, df.groupBy("key").count(), "key").agg(
            F.sum("count"), F.max("id")
        )
        assert joined.collect()[0][0] == 100_000**2 + 200_000
        assert "skew=true" in physical_plan(joined)


def test_dispatch_shuffles_full_rows_once_before_partitioning_by_day(
    spark, odd_site, tmp_path
):
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        patch.object(VersionedTable, "replace") as replace_mock,
    ):
        dispatch_request_log(spark, odd_site, tmp_path)
        plans = [physical_plan(call.args[0]) for call in replace_mock.call_args_list]
    assert [plan.split("FileScan")[0].count("Exchange") for plan in plans] == [1, 1]


def count_shuffled_rows(plan) -> int:
    """Sum the shuffle records written by all exchanges in a plan executed with AQE disabled."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_rows = metric.get().value() if metric.isDefined() else 0
    return node_rows + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.fixture
def busy_site(tmp_path) -> str:
    """Write 2,000 requests across ten days: over half share a timestamp, one occurs 5,001 times."""
    requests = [
        {"request_id": n, "ts": at(days=max(0, n % 20 - 10))} for n in range(2_000)
    ]
    return write_site(
        tmp_path / "site",
        requests=[
            {**request, "host": "a.test"} for request in requests + requests[:1] * 5_000
        ],
        allowed_hosts=[{"pattern": "a.test"}],
        routes=[{"priority": 1, "kind": "prefix", "pattern": "/", "handler": "home"}],
    )


def capture_dispatched_df(spark, site: str, output):
    """Run the dispatch job and return the DataFrame it wrote partitioned by day."""
    write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as write_spy:
        dispatch_request_log(spark, site, output)
    (df,) = [
        call.args[0]._df
        for call in write_spy.mock_calls
        if call.kwargs.get("partitionBy")
    ]
    return df


def test_dispatch_writes_daily_partitions_without_extra_shuffle(
    spark, sample_site, tmp_path
):
    settings = {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_SLICE.name: 2_000}
    with session_settings(spark, settings):
        plan = physical_plan(capture_dispatched_df(spark, sample_site, tmp_path))
    assert plan.split("FileScan")[0].count("Exchange") == 1


def test_dispatch_deduplicates_before_shuffle_and_splits_skewed_day(
    spark, busy_site, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": False, ROWS_PER_SLICE.name: 200}
    ):
        written = capture_dispatched_df(spark, busy_site, tmp_path)
        assert len(written.collect()) == 2_000
    assert count_shuffled_rows(written._jdf.queryExecution().executedPlan()) < 2_010
    stored = load_table(spark, tmp_path, "dispatched_requests")
    rows_per_file = [
        n for _, n in stored.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) < 400 and len(rows_per_file) < 25


def test_dispatch_writes_one_file_per_day_after_route_shuffle_join(
    spark, busy_site, tmp_path
):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with session_settings(spark, {**settings, MAX_BROADCAST_RULE_BYTES.name: 0}):
        dispatch_request_log(spark, busy_site, tmp_path)
    assert len(load_table(spark, tmp_path, "dispatched_requests").inputFiles()) == 10


def test_delivery_count_shuffles_only_duplicate_requests(spark):
    # Of 20,000 requests, 100 are delivered twice and one other is delivered 10,001 times.
    landed = spark.range(0, 30_100, 1, 4).selectExpr(
        "if(id < 20100, id % 20000, 500) AS request_id",
        "TIMESTAMP_NTZ '2025-10-01 12:00:00' AS ts",
        "'/login' AS path",
        "CAST(NULL AS string) AS unreadable_line",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        validated = validate_landed_requests(landed)
        delivery_counts = Counter(row.n_deliveries for row in validated.collect())
    assert delivery_counts == {1: 19_899, 2: 100, 10_001: 1}
    assert (
        100 < count_shuffled_rows(validated._jdf.queryExecution().executedPlan()) < 1000
    )


def test_sequence_mining_shuffles_counts_instead_of_sequences(spark):
    items = (
        "transform(sequence(1, 20), place -> string(pmod(hash(id, place), 3))) AS items"
    )
    input_df = spark.range(0, 1_000, 1, 2).selectExpr(items, "1L AS weight")
    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": False}),
        patch.object(sequences, "materialize", wraps=materialize) as materialize_spy,
    ):
        assert (
            sequences.mine_frequent_subsequences(input_df, 10, 4).count()
            == 3 + 9 + 27 + 81
        )
        dfs = [call.args[0] for call in materialize_spy.call_args_list]
        n_materialized_rows = sum(len(df.collect()) for df in dfs)
    assert (
        sum(count_shuffled_rows(df._jdf.queryExecution().executedPlan()) for df in dfs)
        < 500
    )
    assert n_materialized_rows == 1_000 + 120


def test_bfs_reads_only_frontier_and_prunes_edges_to_visited_nodes(spark):
    edges = spark.range(10).selectExpr("id AS src", "id + 1 AS dst")
    with patch.object(graphs, "advance", wraps=graphs.advance) as advance_spy:
        depths = graphs.compute_hop_counts(edges, spark.range(1).toDF("node"))
    assert rows(depths) == [(n, n) for n in range(11)]
    frontier, remaining_edges, _ = advance_spy.call_args.args
    assert re.search(r"PushedFilters: .*EqualTo\(depth,6\)", physical_plan(frontier))
    assert remaining_edges.count() == 4


def test_page_rank_does_not_modify_caller_session_config(spark):
    def assert_conf_and_checkpoint(df):
        assert spark.conf.getAll == initial_conf
        return checkpoint(df)

    initial_conf = spark.conf.getAll
    edges = spark.range(2).selectExpr("id AS src", "id + 1 AS dst")
    with patch.object(
        graphs, "checkpoint", side_effect=assert_conf_and_checkpoint
    ) as spy:
        ranks = graphs.compute_page_rank(spark.range(3).toDF("node"), edges)
    assert spy.called and ranks.sparkSession is spark


def measure_batch_io(
    spark, folder, run_batch, n_batches: int
) -> tuple[list[int], list[int]]:
    """Run the batches and return the bytes each one reads from files and adds to ``folder``."""

    def get_io_totals() -> tuple[int, int]:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return (
            sum(stats.getBytesRead() for stats in fs_stats),
            Folder(spark, folder).size(),
        )

    snapshots = [get_io_totals()]
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": False}):
        for batch_id in range(n_batches):
            run_batch(batch_id)
            snapshots.append(get_io_totals())
    return [
        [curr - prev for prev, curr in zip(totals, totals[1:])]
        for totals in zip(*snapshots)
    ]


def test_small_appends_to_large_table_have_bounded_io(spark, tmp_path):
    def append_range(start: int, end: int) -> None:
        keys = spark.range(start, end, 1, 1).selectExpr(
            "id * 4096 + pmod(hash(id), 4096) AS key"
        )
        batch = materialize(keys.selectExpr("key", "DATE '2025-10-01' AS day"))
        VersionedTable(spark, tmp_path, "day").append_new(batch, ["key"])

    n_stored = 1_000_000
    append_range(0, n_stored)
    table_bytes = Folder(spark, tmp_path).size()
    bytes_read, bytes_written = measure_batch_io(
        spark, tmp_path, lambda n: append_range(n_stored - 9, n_stored + n + 1), 30
    )
    assert (
        0 < max(bytes_read) < table_bytes / 5 and max(bytes_written) < table_bytes / 100
    )
    stored = VersionedTable(spark, tmp_path).read()
    assert stored.count() == n_stored + 30 and len(stored.inputFiles()) <= 8


def test_small_edit_batches_do_not_rewrite_buckets_until_compaction(
    spark, make, tmp_path
):
    ids = spark.range(100_000).selectExpr(
        "id AS account_id", "md5(string(id)) AS username"
    )
    accounts = make("accounts", "").unionByName(ids, allowMissingColumns=True)
    users = UserTable.start_from(accounts, tmp_path, n_buckets=16)
    table_bytes = Folder(spark, tmp_path).size()

    def append_batch(batch: int) -> None:
        edits = [
            (100 * batch + n, 1_020 * n, NOON, "change", f"batch {batch}")
            for n in range(100)
        ]
        users.append_edits(
            make("account_edits", "edit_id account_id edited_at op username", *edits)
        )

    bytes_read, bytes_written = measure_batch_io(spark, tmp_path, append_batch, 30)
    assert (
        median(bytes_read) < table_bytes / 100 and max(bytes_written) < table_bytes / 20
    )
    assert len(users.table.read().inputFiles()) <= 16 + 8

    expected = [(1_020 * n, "batch 29") for n in range(100)]
    for _ in range(2):
        stored = load_table(spark, tmp_path, "users")
        assert (
            rows(stored.dropna(subset="last_edit_id"), "account_id", "username")
            == expected
        )
        assert stored.count() == 100_001
        users.fold_pending()
    assert len(users.table.partitions) == 16


def collect_shuffle_stats(spark, job) -> list[tuple[dict[str, str], int]]:
    """Run ``job`` and return the column types and row count of each shuffle feeding its writes."""
    write, shuffle_stats = DataFrameWriter.parquet, []

    def visit(node):
        if node.nodeName() == "Exchange":
            types = {
                field.name(): field.dataType().typeName()
                for field in node.schema().fields()
            }
            shuffle_stats.append(
                (types, node.metrics().apply("shuffleRecordsWritten").value())
            )
        for n in range(node.children().size()):
            visit(node.children().apply(n))

    def measure_and_write(writer, *args, **kwargs):
        writer._df.collect()
        visit(writer._df._jdf.queryExecution().executedPlan())
        write(writer, *args, **kwargs)

    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": False}),
        patch.object(DataFrameWriter, "parquet", measure_and_write),
    ):
        job()
    return shuffle_stats


def test_audit_shuffles_full_rows_only_for_duplicate_ids(spark, busy_site, tmp_path):
    tables = load_linked_tables(spark, busy_site)
    shuffles = collect_shuffle_stats(spark, lambda: audit_tables(tables, tmp_path))
    assert 0 < sum(n for types, n in shuffles if "user_agent" in types) < 20
    assert any(types.get("value") == "timestamp_ntz" for types, _ in shuffles)


def test_visit_paths_aggregate_sessions_within_sorted_partitions(spark, tmp_path):
    pages = [
        {
            "request_id": n,
            "client_id": n // 10,
            "ts": at(seconds=n),
            "path": f"/{n % 2}",
        }
        for n in range(3_000)
    ]
    routes = [{"priority": 1, "kind": "exact", "pattern": "/0", "handler": "home"}]
    site = write_site(tmp_path, requests=pages + pages[:1] * 3_000, routes=routes)
    with session_settings(spark, {ROWS_PER_SLICE.name: 500}):
        shuffles = collect_shuffle_stats(
            spark, lambda: PLANS["frequent_visit_paths"](spark, site)
        )
    assert sum(n for _, n in shuffles) < 2.2 * len(pages)
    assert (
        sum(n for types, n in shuffles if "session" in types and "client_id" in types)
        < 30
    )
