from datetime import timedelta

import pytest

from footfall.cli import duration, main
from footfall.plans.traffic import ROUTE_HEALTH_SQL
from footfall.sources import load_table
from footfall.sources.landing import write_json_lines
from tests.support import NOON, assert_matches_sql, write_inbox_file


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_report_defaults_to_route_traffic(run, odd_site, capsys):
    run("report", odd_site)
    assert "n_clients" in capsys.readouterr().out


def test_as_of_is_accepted_only_by_queries_with_a_cutoff(run, odd_site, capsys):
    run("report", odd_site, "traffic_forecast", "--as-of", "2030-01-07")
    assert "2030-01-" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no cut-off"):
        run("report", odd_site, "route_health", "--as-of", "2030-01-07")


def test_report_writes_to_output_directory(spark, run, odd_site, tmp_path):
    run("report", odd_site, "route_health", "--output", tmp_path)
    assert_matches_sql(
        load_table(spark, tmp_path, "route_health"), ROUTE_HEALTH_SQL, odd_site
    )


def test_report_reads_load_requests_output(spark, run, odd_site, tmp_path, capsys):
    write_json_lines(load_table(spark, odd_site, "requests"), str(tmp_path / "landed"))
    run("load-requests", tmp_path / "landed", tmp_path)
    run("report", tmp_path, "top_paths_daily")
    assert "/login" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "extra", "written"),
    [
        ("load-access-log", [], "access_requests"),
        ("dispatch", ["--login-lifetime", "12h"], "dispatched_requests"),
        ("update-session-table", ["monday", "--gap", "10m"], "sessions"),
        ("refresh-route-report", ["monday"], "route_traffic"),
        ("update-client-sketches", [], "client_sketches"),
        ("take-in-forms", [], "accepted_posts"),
        ("audit-passwords", [], "password_flags"),
        ("extend-deny-list", [], "deny_list_filter"),
        ("merge-accounts", [], "users"),
        ("register-accounts", [], "users"),
        ("update-last-login", [], "users"),
        ("build-account-history", [], "account_history"),
        ("store-logins", ["2025-11-09"], "login_sessions"),
        ("check-assets", [], "asset_problems"),
        ("train-bots", [], "bot_scores"),
        ("recommend", ["2025-11-03"], "page_recommendations"),
        ("link-persons", [], "account_persons"),
        ("update-audiences", [], "audience_sketches"),
        ("erase", [], "erasure_record"),
        ("audit", [], "table_audit"),
    ],
)
def test_job_writes_output_table(
    spark, run, odd_site, tmp_path, command, extra, written
):
    run(command, odd_site, tmp_path, *extra)
    assert not load_table(spark, tmp_path, written).isEmpty()


def test_stream_terminates_after_processing_available_data(spark, run, tmp_path):
    write_inbox_file(tmp_path, "form_posts", [{"post_id": 1, "ts": NOON, "body": ""}])
    run("stream-forms", tmp_path, tmp_path / "output")
    assert load_table(spark, tmp_path / "output", "post_quarantine").count() == 1


def test_duration_requires_unit():
    assert duration("1.5h") == timedelta(minutes=90)
    with pytest.raises(ValueError):
        duration("14")
