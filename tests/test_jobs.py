"""Test batch job outputs, crash recovery and idempotency.

All addresses, passwords and malformed lines are synthetic test data.
"""

import gzip
from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.jobs import (
    access_log,
    form_intake,
    login_sessions,
    passwords,
    request_log,
)
from footfall.jobs.asset_check import check_page_assets
from footfall.jobs.route_report import refresh_route_report, read_route_report
from footfall.jobs.session_table import read_stored_sessions, update_sessions
from footfall.jobs.users import UserTable
from footfall.plans import accounts as account_plans
from footfall.plans import requests as request_plans
from footfall.plans.traffic import ROUTE_TRAFFIC_SQL
from footfall.session import session_settings
from footfall.sources import VersionedTable, load_table, load_tables
from footfall.sources.files import Folder
from footfall.sources.landing import write_json_lines
from footfall.sources.scratch import shared_folder
from footfall.tuning import ROWS_PER_SLICE
from tests.support import (
    NOON,
    assert_matches_sql,
    at,
    rows,
    stopping_before_commit,
    read_stored_text,
    table,
    write_site,
)


def split_into_batches(df, n_batches: int) -> list:
    """Split rows into batches round-robin, so duplicates can end up in different batches."""
    arrow_table = df.toArrow()
    batch_indices = [
        list(range(offset, len(arrow_table), n_batches)) for offset in range(n_batches)
    ]
    return [
        df.sparkSession.createDataFrame(arrow_table.take(idx), df.schema)
        for idx in batch_indices
    ]


def make_duplicated_posts(spark, bodies: list[str]):
    """Build a form_posts DataFrame with two identical rows for each body."""
    records = [{"post_id": n, "body": body} for n, body in enumerate(bodies)]
    return table(spark, "form_posts", records * 2)


def test_request_load_preserves_all_values_after_crash_and_rerun(
    spark, odd_site, tmp_path
):
    requests = load_table(spark, odd_site, "requests")
    landing_dir = tmp_path / "landed"
    write_json_lines(requests, str(landing_dir))
    # These synthetic lines are intentionally malformed.
    malformed = [
        '{"path":"/no-id"}',
        '{"request_id":1,"ts":"noon"}',
        '{"request_id":2,"pa',
    ]
    (landing_dir / "damaged.json").write_text("\n".join(malformed * 2))

    with stopping_before_commit(request_log.LOAD_QUARANTINE_TABLE):
        request_log.load_request_log(spark, str(landing_dir), tmp_path)
    for _ in range(2):
        request_log.load_request_log(spark, str(landing_dir), tmp_path)

    loaded, quarantined = load_tables(spark, tmp_path, "requests", "request_quarantine")
    unreadable = quarantined.filter("reason = 'unreadable'")
    assert rows(unreadable, "unreadable_line", "n_deliveries") == [
        (line, 2) for line in malformed
    ]
    delivery_counts = requests.groupBy(*requests.columns).count()
    columns = [*requests.columns, "n_deliveries"]
    for stored, predicate in (
        (loaded, "ts IS NOT NULL AND path LIKE '/%'"),
        (quarantined.filter("reason = 'no_time'"), "ts IS NULL"),
        (
            quarantined.filter("reason = 'bad_path'"),
            "ts IS NOT NULL AND (path LIKE '/%') IS NOT TRUE",
        ),
    ):
        assert rows(stored, *columns) == rows(delivery_counts.filter(predicate))
    assert all("/day=2025-" in file for file in loaded.inputFiles())


def test_write_json_lines_compresses_and_limits_records_per_file(spark, tmp_path):
    requests = spark.range(0, 300_000, 1, 1).selectExpr(
        "id AS request_id", "'/login' AS path"
    )
    write_json_lines(requests, str(tmp_path))
    compressed = [path.read_bytes() for path in tmp_path.glob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert sorted(text.count(b"\n") for text in decompressed) == [50_000, 250_000]
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 5


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_request_load_counts_are_exact_regardless_of_filter_saturation(
    spark, tmp_path, max_blocks
):
    deliveries = [(n, "/a") for n in range(600) for _ in range(n % 3 + 1)]
    deliveries += [
        (0, "/b"),
        (1, ""),
        (1, None),
        (None, "/a"),
        (None, "/a"),
        (None, "/b"),
    ]
    records = [{"request_id": n, "ts": NOON, "path": path} for n, path in deliveries]
    write_json_lines(table(spark, "requests", records), str(tmp_path / "landed"))
    with patch("footfall.operators.copies._MAX_FILTER_BLOCKS", max_blocks):
        request_log.load_request_log(spark, str(tmp_path / "landed"), tmp_path)

    stored = request_log.read_stored_requests(spark, tmp_path)
    expected = [
        (*row, n_deliveries) for row, n_deliveries in Counter(deliveries).items()
    ]
    assert Counter(rows(stored, "request_id", "path", "n_deliveries")) == Counter(
        expected
    )


def test_request_load_leaves_no_staging_data(spark, make, tmp_path):
    landing_dir = str(tmp_path / "landed")
    scratch = Folder(spark, shared_folder(spark))
    write_json_lines(make("requests", "ts path", (NOON, "/a")), landing_dir)
    names_before = set(scratch.names())
    with stopping_before_commit(request_log.LOADED_TABLE):
        request_log.load_request_log(spark, landing_dir, tmp_path)
    request_log.load_request_log(spark, landing_dir, tmp_path)
    assert not any(
        name.startswith("stage-") for name in set(scratch.names()) - names_before
    )


def test_access_log_quarantines_raw_text_once(spark, tmp_path):
    lines = [
        '[03/Oct/2025 14:05:09] "GET /a?b HTTP/1.1" 200 -',
        "\x1b[1mTraceback ",
        " ",
        None,
    ]
    records = [
        {"line_id": n, "node": "edge", "raw_line": line} for n, line in enumerate(lines)
    ]
    for _ in range(2):
        access_log.load_access_log(table(spark, "access_lines", records), tmp_path)
    parsed, malformed = load_tables(
        spark, tmp_path, access_log.PARSED_TABLE, access_log.QUARANTINE_TABLE
    )
    assert rows(parsed, "day", "path", "query_string") == [
        (date(2025, 10, 3), "/a", "b")
    ]
    assert rows(malformed) == [(1, "edge", "\x1b[1mTraceback ")]


def test_dispatch_splits_by_host_and_respects_login_lifetime(spark, odd_site, tmp_path):
    request_log.dispatch_request_log(
        spark, odd_site, tmp_path, login_lifetime=timedelta(0)
    )
    allowed, rejected = load_tables(
        spark, tmp_path, "dispatched_requests", "host_quarantine"
    )
    assert set(rows(allowed, "outcome", "login_id")) == {
        ("served", None),
        ("not_found", None),
    }
    assert set(rows(rejected, "outcome", "handler")) == {("bad_host", None)}


@pytest.mark.parametrize("rows_per_slice", [2, 50_000])
def test_dispatch_deduplicates_by_id_including_conflicts_and_nulls(
    spark, tmp_path, rows_per_slice
):
    duplicates = [(1, 7, at()), (2, None, at()), (3, 7, None), (4, 7, at(days=20))] * 2
    conflicting = [
        (5, None, at()),
        (5, None, at(days=1)),
        (6, None, at()),
        (6, None, None),
    ]
    null_id_rows = [(None, 7, at()), (None, 7, at(days=2))]
    requests = [
        {"request_id": request_id, "client_id": client_id, "ts": ts, "host": "a.test"}
        for request_id, client_id, ts in duplicates + conflicting + null_id_rows
    ]
    site = write_site(
        tmp_path / "site",
        requests=requests + [{"request_id": 8, "client_id": 7, "ts": at()}] * 3,
        allowed_hosts=[{"pattern": "a.test"}],
        logins=[{"login_id": 9, "client_id": 7, "ts": at(), "succeeded": True}],
    )
    with session_settings(spark, {ROWS_PER_SLICE.name: rows_per_slice}):
        request_log.dispatch_request_log(spark, site, tmp_path)

    allowed, rejected = load_tables(
        spark, tmp_path, "dispatched_requests", "host_quarantine"
    )
    signed_out = [(n, None) for n in range(2, 7)]
    assert rows(allowed, "request_id", "login_id") == [
        (None, None),
        (1, 9),
        *signed_out,
    ]
    assert all(day == (ts and ts.date()) for ts, day in rows(allowed, "ts", "day"))
    assert rows(rejected, "request_id", "login_id") == [(8, 9)]
    added_columns = ["handler", "template", "outcome", "login_id", "account_id"]
    assert rejected.columns == [*table(spark, "requests").columns, *added_columns]
    assert allowed.columns == [*rejected.columns, "day"]


def test_form_jobs_store_no_passwords_or_duplicates(spark, tmp_path):
    # These credentials are synthetic test data.
    bodies = [
        "email=a%40b&password=Hush1",
        "email=oops&password=Hush2",
        '{"password":"Hush3"}',
    ]
    posts = make_duplicated_posts(spark, bodies)
    for _ in range(2):
        form_intake.ingest_posts(posts, tmp_path)
    accounts = table(spark, "accounts")
    deny_list = table(spark, "common_values")
    passwords.audit_passwords(posts, accounts, deny_list, tmp_path)

    accepted, quarantined = load_tables(
        spark, tmp_path, "accepted_posts", "post_quarantine"
    )
    assert rows(accepted, "post_id", "email") == [(0, "a@b")]
    assert rows(quarantined, "reasons") == [
        (["bad_email"],),
        (["no_email", "no_password"],),
    ]
    assert "oops" in read_stored_text(tmp_path)
    assert "hush" not in read_stored_text(tmp_path).lower()


def test_extended_deny_list_is_deduplicated_and_stores_no_emails(spark, tmp_path):
    # These credentials are synthetic test data.
    credentials = [(name, word) for name in "abc" for word in ("Tulip+", "listed")] + [
        ("a", "rare")
    ] * 3
    bodies = [f"email={name}%40mail.test&password={word}" for name, word in credentials]
    posts = make_duplicated_posts(spark, bodies)
    deny_list = table(
        spark, "common_values", [{"word": w} for w in ("Listed", " listed", None)]
    )
    assert rows(passwords.extend_deny_list(posts, deny_list, tmp_path)) == [
        ("tulip", 3, 3)
    ]
    assert rows(load_table(spark, tmp_path, "common_values"), "word") == [
        ("listed",),
        ("tulip",),
    ]
    assert "mail.test" not in read_stored_text(tmp_path)


def test_asset_report_lists_missing_and_misplaced_assets(spark, odd_site, tmp_path):
    inputs = load_tables(spark, odd_site, "site_pages", "static_files")
    assets = check_page_assets(*inputs, tmp_path)
    problems = load_table(spark, tmp_path, "asset_problems")
    assert set(rows(problems, "verdict")) == {("missing",), ("misplaced",)}
    assert set(rows(assets.exceptAll(problems), "verdict")) == {("found",)}


class TestUserTable:
    @pytest.fixture
    def accounts(self, spark, odd_site):
        return load_table(spark, odd_site, "accounts")

    @pytest.fixture
    def users(self, accounts, tmp_path):
        return lambda: UserTable.start_from(accounts, tmp_path, n_buckets=4)

    def test_merge_edits_is_independent_of_batching(
        self, spark, odd_site, accounts, users
    ):
        edits = load_table(spark, odd_site, "account_edits")
        with stopping_before_commit("users"):
            users().merge_edits(edits)
        assert rows(users().accounts(), *accounts.columns) == rows(accounts)

        for batch in split_into_batches(edits, 3):
            users().merge_edits(batch)
        merged = (
            users().accounts().select(*accounts.drop("last_login").columns, "origin")
        )
        assert_matches_sql(merged, account_plans.ACCOUNT_MERGE_SQL, odd_site)

        version = users().table.version
        users().merge_edits(edits)
        assert users().table.version == version

    def test_one_edit_rewrites_one_bucket(self, spark, users):
        files_before = set(users().table.read().inputFiles())
        edit = {"edit_id": 1, "account_id": 3, "edited_at": NOON, "op": "delete"}
        users().merge_edits(table(spark, "account_edits", [edit]))
        assert (
            len(files_before - set(users().table.read().inputFiles()))
            == 1
            < len(files_before)
        )

    def test_register_is_idempotent(self, spark, odd_site, accounts, users, tmp_path):
        inputs = load_tables(spark, odd_site, "form_posts", "common_values")
        users().register(*inputs)
        first_run_rows = rows(users().accounts())
        users().register(*inputs)
        assert rows(users().accounts()) == first_run_rows
        assert len(first_run_rows) > accounts.count()
        existing_accounts = users().accounts().filter("post_id IS NULL")
        assert rows(existing_accounts, *accounts.columns) == rows(accounts)
        assert "Vt-Kw-Jz-9" not in read_stored_text(tmp_path)

    def test_update_last_login_changes_only_last_login(
        self, spark, odd_site, accounts, users
    ):
        logins = load_table(spark, odd_site, "logins")
        reported = rows(users().update_last_login(logins), "account_id", "last_login")
        assert rows(users().accounts(), "account_id", "last_login") == reported
        without_last_login = accounts.drop("last_login")
        assert rows(users().accounts(), *without_last_login.columns) == rows(
            without_last_login
        )

        version = users().table.version
        assert users().update_last_login(logins).filter("changed").count() == 0
        assert users().table.version == version


class TestSessionTable:
    def test_late_requests_extend_move_and_merge_sessions(self, spark, tmp_path):
        def ingest_batch(batch_id, *minutes):
            records = [
                {"request_id": m, "client_id": 1, "ts": at(minutes=m), "path": f"/{m}"}
                for m in minutes
            ]
            update_sessions(table(spark, "requests", records), batch_id, tmp_path)
            return rows(
                read_stored_sessions(spark, tmp_path),
                "entry_path",
                "exit_path",
                "n_events",
            )

        assert ingest_batch("empty") == []
        assert ingest_batch("a", 680, 740) == [("/680", "/680", 1), ("/740", "/740", 1)]
        assert ingest_batch("b", 650, 680) == [("/650", "/680", 2), ("/740", "/740", 1)]
        assert ingest_batch("c", 710) == [("/650", "/740", 4)]
        assert ingest_batch("c under another name", 710) == [("/650", "/740", 4)]
        assert VersionedTable(spark, tmp_path / "sessions").partitions == ["2025-10-02"]

    def test_session_gap_cannot_change_between_batches(self, spark, tmp_path):
        update_sessions(table(spark, "requests"), "a", tmp_path)
        with pytest.raises(ValueError, match="gap of 0:30:00"):
            update_sessions(
                table(spark, "requests"), "b", tmp_path, gap=timedelta(minutes=5)
            )

    def test_incremental_sessions_match_full_recompute_after_crash(
        self, spark, odd_site, tmp_path
    ):
        batches = dict(
            zip("ab", split_into_batches(load_table(spark, odd_site, "requests"), 2))
        )
        update_sessions(batches["a"], "a", tmp_path)
        with stopping_before_commit("sessions"):
            update_sessions(batches["b"], "b", tmp_path)
        for batch_id, batch in batches.items():
            update_sessions(batch, batch_id, tmp_path)

        sessions = read_stored_sessions(spark, tmp_path).drop("entry_path", "exit_path")
        assert_matches_sql(sessions, request_plans.SESSIONIZE_SQL, odd_site)
        assert VersionedTable(spark, tmp_path / "sessions").notes["batches"] == [
            "a",
            "b",
        ]


def test_route_report_rewrites_only_affected_day_partitions(spark, odd_site, tmp_path):
    requests, routes = load_tables(spark, odd_site, "requests", "routes")
    is_late = F.expr("(date(ts) = '2025-10-12' AND request_id < 900) IS TRUE")

    def list_files():
        return set(load_table(spark, tmp_path, "route_traffic").inputFiles())

    refresh_route_report(requests.filter(~is_late), routes, "first", tmp_path)
    initial_files = list_files()
    with stopping_before_commit("route_traffic"):
        refresh_route_report(requests.filter(is_late), routes, "second", tmp_path)
    assert list_files() == initial_files
    for _ in range(2):
        refresh_route_report(requests.filter(is_late), routes, "second", tmp_path)

    assert ["day=2025-10-12" in file for file in initial_files ^ list_files()] == [
        True,
        True,
    ]
    report = read_route_report(spark, tmp_path)
    assert_matches_sql(report.drop("n_added", "refreshed"), ROUTE_TRAFFIC_SQL, odd_site)
    n_late = requests.filter(is_late).distinct().count()
    assert rows(report.groupBy("refreshed").sum("n_added")) == [
        (False, 0),
        (True, n_late),
    ]


def test_purge_returns_deleted_session_count(spark, tmp_path):
    times = [
        at(days=-30),
        at(days=-14),
        at(days=-14, microseconds=1),
        NOON,
        at(microseconds=1),
    ]
    logins = [
        {"login_id": n, "client_id": n, "ts": ts, "succeeded": True}
        for n, ts in enumerate(times)
    ]
    login_sessions.write_login_sessions(table(spark, "logins", logins), NOON, tmp_path)
    assert [
        login_sessions.purge_login_sessions(spark, NOON, tmp_path) for _ in range(2)
    ] == [2, 0]
    assert rows(load_table(spark, tmp_path, "login_sessions"), "client_id") == [
        (2,),
        (3,),
    ]
