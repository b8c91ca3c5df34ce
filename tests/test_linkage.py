"""Test record linkage using synthetic duplicate accounts."""

import unicodedata
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.functions.names import is_within_one_edit, plain_spelling
from footfall.models.linkage import link_accounts, score_account_pairs
from footfall.models.match_weights import fit_match_weights
from footfall.sources import load_table
from tests.support import evaluate, make_df, rows, table


def make_duplicate_account(original: dict, rng: Random) -> dict:
    """Return a second account for the same person, with a perturbed name, username and email."""
    first_name = original["first_name"]
    last_name = original["last_name"]
    username = original["username"]
    local_part, _, domain = original["email"].strip().partition("@")
    typo_index = rng.randrange(len(last_name) - 1)
    names = [
        (unicodedata.normalize("NFD", first_name).upper(), f" {last_name}"),
        (last_name, first_name),
        (f"{first_name[0]}.", last_name),
        (first_name, last_name[:typo_index] + last_name[typo_index + 1 :]),
        (first_name[1] + first_name[0] + first_name[2:], last_name),
    ]
    usernames = [
        f"{username}_2",
        f"{username[:2]}{username[3:]}",
        f"{first_name}{last_name}".lower(),
        f"u{rng.random()}",
    ]
    emails = [
        f"{local_part}+shop@{domain}",
        f"{local_part}@work.test",
        f"{local_part[1:]}@{domain}",
    ]
    overrides = dict(zip(["first_name", "last_name"], rng.choice(names), strict=True))
    overrides |= {"username": rng.choice(usernames), "email": rng.choice(emails)}
    return original | overrides | {"account_id": original["account_id"] + 10**6}


def test_name_normalisation_and_single_edit_matching(spark):
    names = [
        "Đặng-Vũ",
        unicodedata.normalize("NFD", "dặng VŨ"),
        "Łø 2",
        "李",
        " .",
        None,
    ]
    assert evaluate(spark, plain_spelling, names) == [
        "dangvu",
        "dangvu",
        "lo2",
        "李",
        None,
        None,
    ]
    candidates = ["anna", "ana", "nana", "anxy", "b", None]
    matches = evaluate(
        spark, lambda name: is_within_one_edit(name, F.lit("anna")), candidates
    )
    assert matches == [True, True, True, False, False, None]


def test_match_weights_are_recovered_from_agreement_pattern_counts(spark):
    m = [0.9, 0.8, 0.7]
    u = [0.002, 0.004, 0.001]
    n_matches = 3_000
    n_pairs = 4_000 * 3_999 / 2
    pattern_counts = []
    for levels in product((0, 1), repeat=3):
        m_prob, u_prob = (np.where(levels, p, 1 - np.array(p)).prod() for p in (m, u))
        n_candidates = round(n_matches * m_prob + n_pairs * u_prob) * any(levels)
        pattern_counts += [
            (*levels, False, n_candidates),
            (*levels, True, round(50_000 * u_prob)),
        ]
    pairs = make_df(
        spark, "a int, b int, c int, is_random boolean, n int", pattern_counts
    ).selectExpr(
        "explode(array_repeat(is_random, n)) AS is_random",
        *[
            f"struct({name} AS level, double(NULL) AS rarity) AS {name}"
            for name in "abc"
        ],
    )
    weights = fit_match_weights(pairs, 4_000, dict.fromkeys("abc", [0.5, 0.5]))
    assert [weights.m[name][1] for name in "abc"] == pytest.approx(m, abs=0.03)
    assert [weights.u[name][1] for name in "abc"] == pytest.approx(u, rel=0.05)
    assert weights.match_rate * n_pairs == pytest.approx(n_matches, rel=0.06)


def test_link_accounts_meets_recall_and_precision_thresholds(spark, data_dir, tmp_path):
    rng, accounts = (
        Random(1),
        pq.read_table(data_dir / "sf0.1" / "accounts.parquet").to_pylist(),
    )
    eligible = [
        a
        for a in accounts
        if all(len(a[x] or "") > 3 for x in ("first_name", "last_name"))
    ]
    originals = rng.sample([a for a in eligible if "@" in (a["email"] or "")], 300)
    accounts += [make_duplicate_account(account, rng) for account in originals]
    persons = link_accounts(table(spark, "accounts", accounts), tmp_path)

    person_ids = dict(rows(persons, "account_id", "person_id"))
    assert len(person_ids) == persons.count() == len(accounts)
    true_links = {(a["account_id"], a["account_id"] + 10**6) for a in originals}
    links = set(
        rows(load_table(spark, tmp_path, "account_links"), "account_id", "other_id")
    )
    assert sum(person_ids[a] == person_ids[b] for a, b in true_links) >= 0.9 * len(
        true_links
    )
    assert len(links & true_links) >= 0.85 * len(links)


def test_common_name_and_email_cause_no_false_matches_or_pair_explosion(
    make, as_if_large
):
    rng = Random(2)

    def make_word() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=8))

    people = [
        (make_word(), make_word(), make_word(), f"{make_word()}@{make_word()}.test")
        for _ in range(1_000)
    ]
    guests = [("Guest", "User", make_word(), "nobody@site.test") for _ in range(500)]
    columns = "first_name last_name username email"
    accounts = make(
        "accounts", columns, *people, *guests, people[0], (None, "", "", None)
    )
    scored = rows(
        score_account_pairs(accounts), "account_id", "other_id", "match_probability"
    )
    assert len(scored) < 32 * 1_502
    assert [(a, b) for a, b, probability in scored if probability > 0.5] == [(1, 1_501)]
