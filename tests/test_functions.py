"""Test column functions on hand-picked cases and against Python's standard library.

All addresses and passwords are synthetic test data.
"""

from datetime import datetime, timedelta
from difflib import SequenceMatcher
from urllib.parse import parse_qsl, urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions import emails, markup, passwords, times, urlencoded, urls
from tests.support import evaluate, make_df, rows

# Each example is a whole table, since one Spark job per value would take too long.
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def large_lists(elements):
    return st.lists(elements, min_size=60, max_size=100)


def assert_maps_to_expected(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


def test_field_value(spark):
    cases = {
        "email=a&email=b": "b",
        "email=a&email": "",
        "email=": "",
        "email=a=b": "a=b",
        "x=1&email=a+b%40c%2b&y=%zz": "a b@c+",
        "email=m%E1%BA%ADt": "mật",
        "email=%2541": "%41",
        "email=a%E9b": "a�b",
        "email=a\n": "a\n",
        "email=%zz&email=a": "a",
        "email=a&email=%zz": None,
        "email=%4": None,
        "email=%+1": None,
        "email=%１１": None,
        "xemail=a&emails=b&Email=c&%65mail=d": None,
        "": None,
        None: None,
    }
    assert_maps_to_expected(
        spark, lambda body: urlencoded.field_value(body, "email"), cases
    )


def test_field_names_are_matched_literally(spark):
    cases = {"a.b[]=1": True, "axb[]=1": False, "a.b[]": True, None: None}
    assert_maps_to_expected(
        spark, lambda body: urlencoded.has_field(body, "a.b[]"), cases
    )


@few_examples
@given(
    large_lists(
        st.lists(
            st.sampled_from("&q= & q = + é %41 %26 %ED %A0 %80 %E1 %F0 %9F %C0".split())
        )
    )
)
def test_field_value_matches_parse_qsl(spark, token_lists):
    bodies = ["q=" + "".join(tokens) for tokens in token_lists]
    expected = [
        dict(parse_qsl(body, keep_blank_values=True)).get("q") for body in bodies
    ]
    assert (
        evaluate(spark, lambda body: urlencoded.field_value(body, "q"), bodies)
        == expected
    )


def test_email_validation(spark):
    valid = [
        "a@localhost",
        "a+b@example.com",
        "a@" + "x" * 63,
        "a@" + "ab." * 50_000 + "c",
    ]
    invalid = [
        "a b@x",
        "a@-x.com",
        "a@x-.com",
        "a@x..com",
        "a@@x",
        "đ@x",
        "a@x\n",
        "a@" + "x" * 64,
    ]
    assert evaluate(spark, emails.is_valid_email, valid) == [True] * len(valid)
    assert evaluate(spark, emails.is_valid_email, invalid) == [False] * len(invalid)


def test_domain_requires_exactly_one_at_sign(spark):
    cases = {"a@b": "b", "@b": "b", "a@": None, "a@b@c": None, "ab": None}
    assert_maps_to_expected(spark, emails.domain_of, cases)


@few_examples
@given(
    large_lists(
        st.tuples(
            st.text("aab1-ậ🔑\n\0", max_size=12), st.text("aab1-ậ🔑\n\0", min_size=1)
        )
    )
)
def test_both_similarity_measures_match_difflib(spark, pairs):
    df = make_df(spark, "a string, b string", pairs)
    profiles = map(passwords.character_profile, (df.a, df.b))
    result = df.select(
        "a",
        "b",
        passwords.is_similar(df.a, df.b, 70),
        passwords.are_profiles_similar(*profiles, 70),
    )
    for a, b, direct, by_profile in result.collect():
        assert (
            direct == by_profile == (SequenceMatcher(None, a, b).quick_ratio() >= 0.7)
        )


def test_normalise_host(spark):
    cases = {
        "App.LOCALHOST.": "app.localhost",
        "a.test.:443": "a.test",
        "a.test..": "a.test.",
        "a.test:80.": "a.test:80",
        "a.test:http": "a.test:http",
        "a.test:80\n": "a.test:80\n",
        "[::1]:8000": "[::1]",
        "[::1]": "[::1]",
        None: None,
    }
    assert_maps_to_expected(spark, urls.normalise_host, cases)


@pytest.mark.parametrize(
    "url", ["http://h/a", "https://h:8/a/b?x=/y", "http://h", "http://h?q"]
)
def test_resolve_ref_matches_urljoin(spark, url):
    refs = [
        "c",
        "c/d?e",
        "/c",
        "//cdn/x",
        "?p=1",
        "",
        "https://other/x",
        "mailto:a@b",
        "a b",
    ]
    resolved = evaluate(
        spark, lambda ref: urls.resolve_ref(urls.parse_base_url(F.lit(url)), ref), refs
    )
    assert resolved == [urljoin(url, ref) for ref in refs]


def test_attribute_returns_first_match_outside_quotes(spark):
    cases = {
        '<input NAME="a" name="b">': "a",
        '<input data-name="a" title=" name=" name="b">': "b",
        '<input name name="b">': None,
        "<input name='a'>": None,
        '<input name="">': "",
    }
    assert_maps_to_expected(
        spark,
        lambda tag: markup.extract_quoted_value(markup.attribute(tag, "name")),
        cases,
    )


def test_markup_regexes_handle_large_malformed_pages(spark):
    pages = [
        "<form>" * 200_000,
        "<form " * 200_000 + "</form>",
        "<form>" + "<input " * 200_000,
    ]
    assert evaluate(spark, lambda html: F.size(markup.extract_forms(html)), pages) == [
        0,
        0,
        0,
    ]
    assert evaluate(
        spark, lambda form: F.size(markup.extract_input_tags(form)), pages[2:]
    ) == [0]


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2025, 10, 5, 2, 15, 0, 123456)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    df = make_df(spark, "ts timestamp_ntz", [(before_epoch,), (in_dst_gap,)])
    result = df.select(
        times.from_instant(times.to_instant(df.ts)),
        times.epoch_micros(df.ts),
        times.hour_start(df.ts),
        times.week_start_date(df.ts),
    )
    assert rows(result) == [
        (
            ts,
            (ts - datetime(1970, 1, 1)) // times.MICROSECOND,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(days=ts.weekday()),
        )
        for ts in (before_epoch, in_dst_gap)
    ]
