"""Tests for the export, audit and clock skew report. Keys, addresses and passwords are synthetic."""

import hmac
import ipaddress
from datetime import datetime
from random import Random

import pytest

from footfall.cli import main
from footfall.functions.privacy import network_of, pseudonym
from footfall.jobs.table_audit import audit_tables
from footfall.reports.clocks import client_clock_skew
from footfall.sources import load_table
from footfall.sources.schemas import LINKED_TABLE_KEYS
from tests.support import (
    NOON,
    at,
    evaluate,
    rows,
    stopping_before_commit,
    read_stored_text,
    write_site,
)


def reference_network(ip: str | None) -> str | None:
    try:
        address = ipaddress.ip_address(ip)
    except ValueError:
        return None
    if address.version == 4:
        return ip.rpartition(".")[0] + ".0"
    groups = [f"{int(group, 16):x}" for group in address.packed.hex(" ", 2).split()[:3]]
    return None if set(ip) & set(".%") else ":".join(groups) + "::"


def test_ip_masking_matches_standard_library(spark):
    rng = Random(1)
    groups = ["0", "0000", "0A0", "1", "fFfF", "", "12345"]
    octets = "0 7 07 99 199 255 256".split()
    weights = [5] * 6 + [1]
    ips = [
        ":".join(rng.choices(groups, weights, k=rng.randint(3, 9)))
        for _ in range(4_000)
    ]
    ips += [".".join(rng.choices(octets, k=rng.randint(3, 5))) for _ in range(300)]
    ips += [
        None,
        "",
        "::",
        "1.2.3.4\n",
        " 1.2.3.4",
        "::ffff:1.2.3.4",
        "fe80::1%0",
        "1.2.3.٤",
    ]
    assert evaluate(spark, network_of, ips) == [reference_network(ip) for ip in ips]


@pytest.mark.parametrize("key", [b"short", b"long" * 30])
def test_pseudonyms_are_hmacs(spark, key):
    expected = hmac.new(key, b"42", "sha256").hexdigest()[:32]
    assert evaluate(spark, lambda text: pseudonym(text, key), ["42", None]) == [
        expected,
        None,
    ]


def test_export_masks_client_ids_and_ips_and_strips_credentials(spark, tmp_path):
    request = {"request_id": 1, "ts": NOON, "client_id": 987654321, "ip": "192.0.2.177"}
    request["query_string"] = (
        "a=1&&EMail=hidden&password&x=email=1&emails=2&paſſword=3&"
    )
    request["referrer"] = "https://site.test/a#b?password=hidden"
    request_without_ts = {"request_id": 2, "query_string": "Password=hidden"}
    site = write_site(
        tmp_path / "site", requests=[request, request, request_without_ts]
    )
    (tmp_path / "key").write_text("made-up key\n")
    digest = hmac.new(b"made-up key", b"987654321", "sha256").hexdigest()[:32]
    query = "a=1&&x=email=1&emails=2&paſſword=3&"
    for _ in range(2):
        main(["export", site, str(tmp_path / "out"), str(tmp_path / "key")])
        assert rows(load_table(spark, tmp_path / "out", "request_export")) == [
            (
                1,
                NOON,
                digest,
                "192.0.2.0",
                None,
                query,
                None,
                "https://site.test/a",
                NOON.date(),
            ),
            (2, None, None, None, None, "", None, None, None),
        ]
    stored = read_stored_text(tmp_path / "out")
    assert not any(
        secret in stored for secret in ("hidden", "987654321", "2.177", "made-up")
    )


def test_audit_counts_distinct_rows_and_reports_dangling_references(
    spark, make, tmp_path
):
    tables = {name: make(name, "") for name in LINKED_TABLE_KEYS}
    tables["requests"] = make("requests", "request_id", (5,), (5,))
    posts = [
        (1, 5, "private"),
        (2, 6, " \t"),
        (2, 6, " \t"),
        (3, None, "private"),
        (4, 6, None),
    ]
    tables["form_posts"] = make("form_posts", "post_id request_id body", *posts)
    audit = {row[:2]: row[2:] for row in rows(audit_tables(tables, tmp_path))}
    assert audit["form_posts", "body"] == (4, 1, 1, 1, 2, 2, None)
    assert audit["form_posts", "request_id"] == (4, 1, 1, 0, 2, 2, 2)
    assert audit["logins", "post_id"] == (0,) * 7 and len(audit) == 44
    dangling = rows(load_table(spark, tmp_path, "dangling_references"))
    assert dangling == [
        ("form_posts", "request_id", 2),
        ("form_posts", "request_id", 4),
    ]
    assert "private" not in read_stored_text(tmp_path)


def test_audit_distinguishes_duplicate_rows_from_duplicate_ids(spark, make, tmp_path):
    tables = {name: make(name, "") for name in LINKED_TABLE_KEYS}
    # The form bodies are synthetic test data.
    same_id = [(1, NOON, "copied-body")] * 3 + [(1, at(microseconds=1), "copied-body")]
    null_id = [(None, None, None)] * 2 + [(None, None, "")] * 2 + [(None, NOON, " ")]
    tables["form_posts"] = make(
        "form_posts", "post_id ts body", *same_id, *null_id, (0, NOON, "x")
    )
    audit = {row[:2]: row[2:] for row in rows(audit_tables(tables, tmp_path))}
    assert audit["form_posts", "post_id"] == (6, 4, 3, 0, 2, 2, None)
    assert audit["form_posts", "ts"] == (6, 4, 2, 0, 2, 3, None)
    assert audit["form_posts", "body"] == (6, 4, 1, 2, 4, 2, None)
    assert audit["form_posts", "request_id"] == (6, 4, 6, 0, 0, 0, 0)


def test_interrupted_audit_does_not_leak_values_to_scratch(
    spark, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "footfall.sources.scratch.shared_folder", lambda _: tmp_path / "scratch"
    )
    tables = {name: make(name, "") for name in LINKED_TABLE_KEYS}
    # The form body is synthetic test data.
    tables["form_posts"] = make("form_posts", "post_id body", *[(1, "copied-body")] * 2)
    with stopping_before_commit("table_audit"):
        audit_tables(tables, tmp_path)
    assert "copied-body" not in read_stored_text(tmp_path)


def test_client_clock_skew(make, either_size):
    skew_minutes = {1: [6] * 45 + [-9] * 45 + [5] * 10, 2: [6] * 8 + [5], 3: [60] * 2}
    requests = [
        (c, NOON, at(minutes=n), None)
        for c, skews in skew_minutes.items()
        for n in skews
    ]
    requests += [(3, NOON, at(hours=1), zone) for zone in ("", "utc", "+01:00")]
    # This local time occurs twice in New York as DST ends, first at 05:30 UTC.
    ambiguous_ts = datetime(2025, 11, 2, 1, 30)
    requests += [
        (4, ambiguous_ts.replace(hour=6), ambiguous_ts, "America/New_York")
    ] * 3
    requests_df = make("requests", "client_id ts local_ts tz", *requests)
    assert rows(client_clock_skew(requests_df.union(requests_df))) == [
        (1, 100, 90, -540_000_000, 300_000_000, 360_000_000),
        (4, 3, 3, *[-3_600_000_000] * 3),
    ]
