"""Test the built-in queries against their reference SQL and on empty tables."""

import re

import pytest

from footfall.llm import queries
from tests.llm.support import assert_leading_columns_match_sql
from tests.support import physical_plan

SQL_BY_QUERY = {
    queries.source_mix: queries.SOURCE_TARGETS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.url_verdicts: queries.URL_RULES_SQL,
    queries.exact_copies: queries.EXACT_COPIES_SQL,
    queries.secret_spans: queries.SECRET_COUNTS_SQL,
}
MODEL_QUERIES = [
    queries.page_texts,
    queries.quality_scores,
    queries.languages,
    queries.likelihoods,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, corpus, query):
    corpus_dir = request.getfixturevalue(corpus)
    result = query(spark, corpus_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin", physical_plan(result))
    assert_leading_columns_match_sql(result, SQL_BY_QUERY[query], corpus_dir)


@pytest.mark.parametrize(
    "query",
    [*SQL_BY_QUERY, *MODEL_QUERIES, queries.unrepeated_texts, queries.near_copies],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
