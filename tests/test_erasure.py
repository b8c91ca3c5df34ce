"""Test account erasure against hand-computed results. All names and form posts are synthetic."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from footfall.jobs.erasure import erase_accounts
from footfall.sources import load_table
from tests.support import NOON, at, rows, stopping_before_commit, read_stored_text

EXPECTED_ERASURE_LOG = [
    ("account_edits", 1, 1, 2),
    ("accounts", 1, 1, 1),
    ("form_posts", 20, 1, 2),
    ("logins", 10, 1, 1),
    ("logins", 11, 9, 1),
    ("logins", 13, 9, 1),
    ("requests", 30, 1, 1),
    ("requests", 31, 1, 2),
    ("requests", 34, 9, 1),
]


@pytest.fixture
def tables(make):
    """Build source tables in which accounts 1 and 9 are deleted.

    Account 2 is restored by an edit with the same timestamp as its deletion.
    """
    return {
        "accounts": make("accounts", "username", ("GONE",), ("LATER",), ("stays",)),
        "account_edits": make(
            "account_edits",
            "edit_id account_id edited_at op username",
            *[(1, 1, NOON, "change", "GONE")] * 2,
            *[(0, 1, at(days=1), "delete", None), (5, 9, NOON, "delete", None)],
            *[(3, 2, NOON, "delete", None), (4, 2, NOON, "add", "LATER")],
        ),
        "logins": make(
            "logins",
            "login_id ts client_id account_id succeeded post_id",
            *[(10, NOON, 7, 1, True, 20), (11, None, None, 9, False, 20)],
            *[(12, at(hours=1), 7, 2, True, 21), (13, NOON, 8, 9, True, 404)],
            (14, NOON, 6, None, True, None),
        ),
        "form_posts": make(
            "form_posts",
            "post_id request_id body",
            *[(20, 30, "email=GONE")] * 2,
            *[(21, None, "email=LATER"), (22, 33, "email=stays")],
        ),
        "requests": make(
            "requests",
            "request_id client_id ts path",
            (30, None, None, "/GONE"),
            *[(31, 7, NOON, "/GONE")] * 2,
            (32, 7, at(hours=1), "/LATER"),
            *[(33, 7, at(microseconds=-1), "/stays")] * 2,
            *[
                (34, 8, at(days=14, microseconds=-1), "/GONE"),
                (35, 8, at(days=14), "/stays"),
            ],
        ),
    }


def assert_tables_match_erasure_log(spark, output_dir, tables, erasure_log) -> None:
    erased_keys = {(name, row_id) for name, row_id, _, _ in erasure_log}
    for name, df in tables.items():
        retained_rows = [row for row in rows(df) if (name, row[0]) not in erased_keys]
        assert rows(load_table(spark, output_dir, name)) == retained_rows


def test_retry_after_failed_commit_leaves_no_erased_rows_on_disk(
    spark, tables, tmp_path
):
    with stopping_before_commit("form_posts"):
        erase_accounts(tables, tmp_path)
    assert rows(load_table(spark, tmp_path, "erasure_record")) == EXPECTED_ERASURE_LOG
    assert rows(erase_accounts(tables, tmp_path)) == EXPECTED_ERASURE_LOG
    assert_tables_match_erasure_log(spark, tmp_path, tables, EXPECTED_ERASURE_LOG)
    assert "GONE" not in read_stored_text(tmp_path)
    assert load_table(spark, tmp_path, "erasure_leftovers").isEmpty()


def test_later_deletion_removes_rows_and_lists_files_to_purge(
    spark, make, tables, tmp_path
):
    erase_accounts(tables, tmp_path)
    deletion = make(
        "account_edits", "edit_id account_id edited_at op", (6, 2, NOON, "delete")
    )
    tables["account_edits"] = tables["account_edits"].union(deletion)
    tables["logins"] = tables["logins"].filter("login_id <> 10")

    newly_erased_ids = {
        "account_edits": 4,
        "accounts": 2,
        "form_posts": 21,
        "logins": 12,
        "requests": 32,
    }
    expected_log = sorted(
        EXPECTED_ERASURE_LOG
        + [(name, row_id, 2, 1) for name, row_id in newly_erased_ids.items()]
    )
    assert rows(erase_accounts(tables, tmp_path)) == expected_log
    assert_tables_match_erasure_log(spark, tmp_path, tables, expected_log)

    purge_list = rows(load_table(spark, tmp_path, "erasure_leftovers"))
    assert [(name, n_rows) for name, _, n_rows in purge_list] == [
        (name, 1) for name in newly_erased_ids
    ]
    purge_paths = {Path(unquote(urlparse(uri).path)) for _, uri, _ in purge_list}
    assert "LATER" in read_stored_text(tmp_path) and "LATER" not in read_stored_text(
        tmp_path, purge_paths
    )


def test_incremental_export_is_evaluated_with_stored_rows(
    spark, make, tables, tmp_path
):
    erase_accounts(tables, tmp_path)
    # Account 2 is deleted, a login for account 1 arrives late, and a new request is
    # attributed to stored login 12.
    increment = {name: make(name, "") for name in tables} | {
        "account_edits": make(
            "account_edits", "edit_id account_id edited_at op", (6, 2, NOON, "delete")
        ),
        "logins": make("logins", "login_id account_id succeeded", (15, 1, False)),
        "requests": make(
            "requests", "request_id client_id ts", *[(36, 7, at(hours=2))] * 2, (37,)
        ),
    }

    stored_ids = {
        "account_edits": 4,
        "accounts": 2,
        "form_posts": 21,
        "logins": 12,
        "requests": 32,
    }
    expected_log = EXPECTED_ERASURE_LOG + [
        (name, row_id, 2, 1) for name, row_id in stored_ids.items()
    ]
    expected_log += [("logins", 15, 1, 1), ("requests", 36, 2, 2)]
    assert rows(erase_accounts(increment, tmp_path)) == sorted(expected_log)
    combined_tables = {name: df.union(increment[name]) for name, df in tables.items()}
    assert_tables_match_erasure_log(spark, tmp_path, combined_tables, expected_log)
