"""Tests for the streaming jobs, restarting each job between input batches.

All addresses and passwords are synthetic test data.
"""

from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from footfall import commands, operators
from footfall.operators.asof import get_successful_logins
from footfall.sources import load_table
from footfall.sources.files import Folder
from footfall.streaming.inbox import read_inbox, start_append_stream
from footfall.streaming.logins import enrich_batch_with_logins
from tests.support import (
    NOON,
    at,
    write_inbox_file,
    rows,
    stopping_before_commit,
    read_stored_text,
    table,
)


class StreamHarness:
    """Test harness that runs a streaming command with its own inbox and output directories."""

    def __init__(self, spark, base_dir, command, **kwargs):
        self.spark = spark
        self.command = command
        self.arguments = kwargs
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"

    def run(self, **records_by_table) -> list:
        """Write the input files, start the job, and wait for it to process them and terminate."""
        for name, records in records_by_table.items():
            write_inbox_file(self.inbox, name, records)
        started = self.command(
            self.spark, inbox=self.inbox, output=self.output, **self.arguments
        )
        queries = started if isinstance(started, list) else [started]
        for query in queries:
            assert query.awaitTermination(300)
        return queries

    def end(self, *tables: str) -> None:
        for name in tables:
            commands.end_input(self.spark, self.inbox, name)
        self.run()

    def stored(self, name: str, *columns: str) -> list[tuple]:
        return rows(load_table(self.spark, self.output, name), *columns)


@pytest.fixture
def stream_of(spark, tmp_path):
    return lambda command, **kwargs: StreamHarness(spark, tmp_path, command, **kwargs)


def request(request_id: int, ts, **overrides) -> dict:
    defaults = {
        "logged_at": ts or NOON,
        "client_id": 1,
        "host": "site.example",
        "path": "/",
    }
    return {"request_id": request_id, "ts": ts, **defaults, **overrides}


def login(login_id: int, ts, **overrides) -> dict:
    defaults = {"client_id": 1, "account_id": 5, "succeeded": True}
    return {"login_id": login_id, "ts": ts, **defaults, **overrides}


def test_request_stream_appends_each_request_exactly_once(stream_of, odd_site):
    stream = stream_of(commands.stream_requests, tables=odd_site)
    first_batch = [
        request(1, NOON, host="A.Site.Example.:80"),
        request(2, None, path=None),
    ]
    stream.run(
        requests=[*first_batch, *first_batch, request(3, NOON, host="other.test")]
    )
    with stopping_before_commit("routed_requests"):
        stream.run(requests=[request(4, at(days=400))])
    stream.run(requests=[*first_batch, request(5, at(days=-400), path="/login")])
    assert stream.stored("routed_requests", "request_id", "host", "handler") == [
        (1, "a.site.example", "home"),
        (2, "site.example", "unmatched"),
        (4, "site.example", "home"),
        (5, "site.example", "login"),
    ]


def test_hourly_traffic_merges_late_data_and_ignores_replayed_batch(
    stream_of, odd_site
):
    stream = stream_of(commands.stream_hourly_traffic, tables=odd_site)
    error_request = request(1, NOON, status=503, bytes_sent=7)
    publish = Folder.publish_text

    def publish_then_fail(folder, name, text):
        publish(folder, name, text)
        raise ConnectionError("stopped before the stream recorded its batch")

    with patch.object(Folder, "publish_text", publish_then_fail):
        with pytest.raises(StreamingQueryException):
            stream.run(requests=[error_request, error_request])

    overrides = {"logged_at": at(days=4)}
    stream.run(requests=[error_request, request(2, at(days=4, hours=1), **overrides)])
    too_late = at(microseconds=-1)
    too_early = at(days=4, hours=1, microseconds=1)
    event_times = {3: NOON, 4: too_late, 5: too_early}
    stream.run(requests=[request(n, ts, **overrides) for n, ts in event_times.items()])
    columns = ("hour_start", "n_requests", "n_server_errors", "total_bytes")
    assert stream.stored("hourly_traffic", *columns) == [
        (NOON, 2, 1, 7),
        (at(days=4, hours=1), 1, 0, 0),
    ]


def test_sessions_stay_open_across_restarts_until_the_watermark_passes(stream_of):
    stream = stream_of(commands.stream_sessions)
    future_dated = request(9, at(days=9), logged_at=NOON)
    stream.run(
        requests=[
            request(1, NOON),
            future_dated,
            request(8, at(days=9), client_id=None),
        ]
    )
    stream.run(requests=[request(1, NOON), request(2, at(minutes=30))])
    assert stream.stored("closed_sessions") == []

    session_query, _ = stream.run(
        requests=[request(3, at(hours=2, milliseconds=1), client_id=2)]
    )
    assert stream.stored("closed_sessions") == [(1, NOON, at(hours=1), 2)]
    assert stream.stored("untimely_requests", "request_id") == [(9,)]
    # The state store holds no sessions, only the one request still ahead of the watermark.
    assert [
        state.numRowsTotal for state in session_query.lastProgress.stateOperators
    ] == [0, 1]


@pytest.mark.parametrize("cut", [2, 3, 5])
def test_rows_exactly_one_hour_late_are_counted_regardless_of_batch_boundaries(
    stream_of, cut
):
    stream = stream_of(commands.stream_sessions)
    events = [(1, 0, 0), (2, 90, 90), (1, 30, 90), (3, 30, 90), (4, 180, 180)]
    log = [
        request(n, at(minutes=ts), client_id=client_id, logged_at=at(minutes=logged_at))
        for n, (client_id, ts, logged_at) in enumerate(events)
    ]
    for batch in filter(None, [log[:cut], log[cut:]]):
        stream.run(requests=batch)
    stream.end("requests")
    # Client 2's session ends exactly at the final watermark.
    assert stream.stored("closed_sessions", "client_id", "n_events") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert stream.stored("untimely_requests") == []


@pytest.mark.parametrize("n_rules", [8, 251, 1_500])
def test_streaming_matches_batch_for_any_rule_count(spark, make, tmp_path, n_rules):
    kinds = ["exact", "prefix"]
    route_rules = [(kinds[n % 2], f"/{n}/", str(n)) for n in range(n_rules)]
    routes = make("routes", "kind pattern handler", *route_rules)
    hosts = make(
        "allowed_hosts", "pattern", *[(f"{'.' * (n % 2)}h{n}",) for n in range(n_rules)]
    )
    targets = [
        ("h6", "/6/"),
        ("a.h6", "/6/"),
        ("a.H7:80", "/7/a"),
        ("h7", "/6/a"),
        (None, None),
    ]
    log = [
        request(n, NOON, host=host, path=path) for n, (host, path) in enumerate(targets)
    ]
    write_inbox_file(tmp_path, "requests", log)

    def apply_rules(requests):
        return operators.resolve_routes(
            operators.filter_hosts(requests, "host", hosts), "path", routes
        )

    stream_df = read_inbox(spark, str(tmp_path / "requests"), "requests")
    start_append_stream(
        apply_rules(stream_df), tmp_path, "served", None
    ).awaitTermination(300)
    for df in (
        load_table(spark, tmp_path, "served"),
        apply_rules(table(spark, "requests", log)),
    ):
        assert rows(df, "request_id", "handler") == [(0, "6"), (2, "7"), (3, None)]


def test_backlog_is_processed_in_bounded_batches_with_rocksdb_state(
    stream_of, odd_site
):
    stream = stream_of(commands.stream_hourly_traffic, tables=odd_site, batch_bytes=1)
    write_inbox_file(
        stream.inbox, "requests", [request(1, NOON, path="/a-path-to-forget")]
    )
    (query,) = stream.run(requests=[request(2, NOON)])
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [1, 1]
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "path-to-forget" not in read_stored_text(stream.output)


def test_streaming_sessionize_matches_batch(spark, tmp_path):
    write_inbox_file(
        tmp_path, "requests", [request(m, at(minutes=m)) for m in (0, 30, 61, 500)]
    )
    stream_df = read_inbox(spark, str(tmp_path / "requests"), "requests")
    with pytest.raises(ValueError, match="watermark"):
        operators.sessionize(stream_df)
    sessions = operators.sessionize(stream_df, watermark=timedelta(hours=1))
    start_append_stream(sessions, tmp_path, "sessions", None).awaitTermination(300)
    batch_sessions = operators.sessionize(
        spark.read.parquet(str(tmp_path / "requests"))
    )
    assert rows(load_table(spark, tmp_path, "sessions")) == rows(batch_sessions)[:2]


def test_logins_persist_across_batches_until_replaced_or_expired(stream_of):
    stream = stream_of(commands.stream_request_logins)
    future_login = login(3, at(days=2))
    stream.run(
        requests=[request(1, at(seconds=-1)), request(2, NOON), request(3, None)],
        logins=[
            login(1, NOON),
            login(2, NOON, succeeded=False),
            login(7, NOON, client_id=2),
            future_login,
        ],
    )
    with stopping_before_commit("current_logins"):
        stream.run(
            requests=[request(3, None), request(4, at(days=1)), request(5, at(days=15))]
        )
    stream.run(requests=[request(6, at(days=15), client_id=2)])
    assert stream.stored("request_logins", "request_id", "login_id") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, 1),
        (5, 3),
        (6, None),
    ]
    assert stream.stored("current_logins", "login_id") == [(3,)]


def test_login_state_scales_with_client_count_not_history(spark, make, tmp_path):
    clients = [n * 10**9 for n in range(2_000)]
    state_sizes = []
    for hour in range(10):
        login_rows = [
            (client + hour, client, at(hours=hour), True) for client in clients
        ]
        logins = get_successful_logins(
            make("logins", "login_id client_id ts succeeded", *login_rows)
        )
        request_rows = [
            (2 * hour + n, clients[7], at(hours=hour, seconds=n - 1)) for n in (0, 1)
        ]
        requests = make("requests", "request_id client_id ts", *request_rows)
        enrich_batch_with_logins(requests, logins, hour, tmp_path, timedelta(days=14))
        state_sizes.append(load_table(spark, tmp_path, "current_logins").count())
    assert max(state_sizes) <= 6 * len(clients)
    enriched = rows(
        load_table(spark, tmp_path, "request_logins"), "request_id", "login_id"
    )
    assert enriched == [(0, None)] + [
        (n, clients[7] + (n - 1) // 2) for n in range(1, 20)
    ]


def test_login_state_is_unaffected_by_replay_or_clock_skew(spark, make, tmp_path):
    def run_batch(batch_id, request_fields, *login_rows):
        new_logins = make("logins", "client_id ts succeeded", *login_rows)
        requests = make(
            "requests", "request_id client_id ts", (batch_id, *request_fields)
        )
        enrich_batch_with_logins(
            requests,
            get_successful_logins(new_logins),
            batch_id,
            tmp_path,
            timedelta(days=14),
        )

    for _ in range(2):
        run_batch(0, (1, NOON), (1, NOON, True))
    run_batch(1, (2, at(days=30)))
    run_batch(2, (1, at(hours=1)))
    assert rows(load_table(spark, tmp_path, "current_logins"), "login_id") == [(1,)]
    enriched = load_table(spark, tmp_path, "request_logins")
    assert rows(enriched, "request_id", "login_id") == [(0, 1), (1, None), (2, 1)]


def test_failed_logins_are_counted_or_quarantined_as_late(stream_of):
    stream = stream_of(commands.stream_login_alerts, lateness=timedelta(minutes=10))
    stream.run(logins=[login(1, at(minutes=20))])
    at_cutoff = [login(n, at(minutes=10), succeeded=False) for n in range(2, 7)]
    too_late = login(7, at(minutes=10, microseconds=-1), account_id=6, succeeded=False)
    stream.run(logins=[*at_cutoff, too_late, login(8, NOON), login(9, at(hours=9))])
    assert stream.stored("failed_login_alerts", "n_failures") == [(5,), (5,)]
    assert stream.stored("late_failures", "login_id") == [(7,)]


def test_posts_and_logins_are_joined_or_quarantined_as_late(stream_of):
    stream = stream_of(commands.stream_post_outcomes)

    def run_batch(*events):
        stream.run(
            form_posts=[{"post_id": n, "ts": ts} for n, ts in events],
            logins=[login(n, ts, post_id=n) for n, ts in events],
        )

    run_batch((1, at(minutes=1)))
    run_batch((2, NOON), (3, at(microseconds=1)), (4, at(hours=9)))
    assert stream.stored("post_outcomes", "post_id", "login_id") == [(1, 1), (3, 3)]
    assert stream.stored("late_posts") == [(2, NOON)]
    assert stream.stored("late_answers", "login_id") == [(2,)]


def test_alert_windows_span_restarts_and_close_at_end_of_input(stream_of):
    stream = stream_of(commands.stream_login_alerts)
    ids = count()

    def make_failed_logins(*minutes):
        return [login(next(ids), at(minutes=m), succeeded=False) for m in minutes]

    stream.run(logins=[*make_failed_logins(0, 5, 6), login(next(ids), at(minutes=6))])
    stream.run(logins=make_failed_logins(6, 9, 10))
    assert stream.stored("failed_login_alerts") == []
    stream.end("logins")
    assert stream.stored("failed_login_alerts") == [
        (5, NOON, 5, at(minutes=9)),
        (5, at(minutes=5), 5, at(minutes=10)),
    ]


def test_form_validation_recovers_both_tables_after_failure(stream_of):
    stream = stream_of(commands.stream_forms)
    # These credentials are synthetic test data.
    valid = {"post_id": 1, "ts": NOON, "body": "email=a%40b&password=Hush1"}
    invalid = {"post_id": 2, "ts": None, "body": "email=+&password=Hush2"}
    with stopping_before_commit("post_quarantine"):
        stream.run(form_posts=[valid, invalid])
    stream.run(
        form_posts=[
            invalid,
            valid,
            {"post_id": 3, "ts": at(days=-400), "body": "email=a"},
        ]
    )
    assert stream.stored("accepted_posts", "post_id") == [(1,)]
    assert stream.stored("post_quarantine", "post_id", "reasons") == [
        (2, ["bad_email"]),
        (3, ["no_password", "bad_email"]),
    ]
    assert "Hush" not in read_stored_text(stream.output)


def test_posts_join_logins_regardless_of_arrival_order(stream_of):
    stream = stream_of(commands.stream_post_outcomes)

    def post(post_id, minute):
        return {"post_id": post_id, "ts": at(minutes=minute)}

    stream.run(
        form_posts=[post(0, -3), post(1, -2)],
        logins=[login(10, at(minutes=1), post_id=2)],
    )
    stream.run(
        form_posts=[post(1, -2), post(2, 1), post(3, 9)],
        logins=[
            login(11, at(minutes=2), post_id=0, succeeded=False),
            login(12, at(minutes=3, microseconds=1), post_id=1),
            login(13, at(minutes=2), post_id=2),
            login(14, at(minutes=2), post_id=None),
        ],
    )
    stream.end("form_posts", "logins")
    assert stream.stored("post_outcomes") == [
        (0, 11, "failed", 300_000_000),
        (1, None, "unanswered", None),
        (2, 10, "succeeded", 0),
        (2, 13, "succeeded", 60_000_000),
        (3, None, "unanswered", None),
    ]


def test_late_update_does_not_restore_deleted_account(stream_of, odd_site):
    stream = stream_of(commands.stream_accounts, tables=odd_site)

    def edit(edit_id, account_id, minute, op):
        fields = {
            "edited_at": at(minutes=minute),
            "op": op,
            "username": f"name{edit_id}",
        }
        return {"edit_id": edit_id, "account_id": account_id, **fields}

    first_batch = [edit(1, 1, 10, "delete"), edit(2, 2, 10, "change")]
    stream.run(account_edits=first_batch)
    with stopping_before_commit("users"):
        stream.run(account_edits=[edit(3, 1, 5, "change"), edit(4, 2, 10, "change")])
    stream.run(account_edits=first_batch)
    users = stream.stored("users", "account_id", "last_edit_id", "deleted", "username")
    assert users[:2] == [(1, 1, True, None), (2, 4, False, "name4")]
    assert {(edit_id, deleted) for _, edit_id, deleted, _ in users[2:]} == {
        (None, False)
    }
