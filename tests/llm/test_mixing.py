from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.frames import hash_uniform
from footfall.llm.mixing import (
    balance_draws,
    count_copies,
    assign_cyclic_weights,
    mix_sources,
    compute_repetition_rates,
    compute_source_sizes,
    count_words,
)
from footfall.llm.queries import source_mix
from tests.llm.support import with_extra_columns
from tests.support import make_df, rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SOURCES_SCHEMA = "source string, source_size bigint, weight int"


def test_computes_source_sizes_and_assigns_weights_in_code_point_order_nulls_last(
    spark,
):
    texts = {
        None: "a\x0bb\xa0c",
        "🔑": None,
        "\uffff": "",
        "a": "x " * 200_000,
        "B": " one ",
    }
    docs = make_df(
        spark, DOCS_SCHEMA, [(None, source, text) for source, text in texts.items()] * 2
    )
    weighted_df = assign_cyclic_weights(
        compute_source_sizes(docs, count_words(F.col("text"))), [3, 1, 2]
    )
    expected = [
        (None, 4, 1),
        ("B", 2, 3),
        ("a", 400_000, 1),
        ("\uffff", 0, 2),
        ("🔑", 0, 3),
    ]
    assert rows(weighted_df) == expected


@pytest.mark.parametrize(
    ("scale", "expected"),
    [(1, [20, 600, 890, 0, 0]), (9, [20, 600, 2000, 0, 0]), (0, [0] * 5)],
)
def test_redistributes_excess_until_no_source_exceeds_max_rate(spark, scale, expected):
    sources = [
        ("a", 10, 2),
        ("b", 300, 1),
        ("c", 1000, 1),
        ("d", 0, 5),
        ("e", 200, None),
    ]
    rates = compute_repetition_rates(
        make_df(spark, SOURCES_SCHEMA, sources), scale, max_rate=2
    )
    assert [target for _, target in rows(rates, "source", "target")] == pytest.approx(
        expected
    )


def test_copy_count_is_stochastically_rounded_rate(spark):
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(n, [None, "thinned", "unlisted"][n % 3], "") for n in range(6_000)],
    )
    rates = spark.sql("VALUES (NULL, 2.25D), ('thinned', 0.5D) AS rates(source, rate)")
    copy_counts = rows(count_copies(docs, rates), "doc_id", "source", "n_copies")
    proportions = {
        key: n / 2_000 for key, n in Counter(row[1:] for row in copy_counts).items()
    }
    expected = {
        (None, 2): 0.75,
        (None, 3): 0.25,
        ("thinned", 0): 0.5,
        ("thinned", 1): 0.5,
    }
    assert proportions == pytest.approx(expected | {("unlisted", 0): 1}, abs=0.04)

    copies = [
        (n, copy + 1) for n, _, n_copies in copy_counts for copy in range(n_copies)
    ]
    assert rows(mix_sources(docs.repartition(7), rates), "doc_id", "copy") == copies
    assert rows(mix_sources(docs, rates, seed=1), "doc_id", "copy") != copies


def test_mix_preserves_duplicate_rows_null_ids_and_colliding_columns(spark):
    docs = with_extra_columns(
        make_df(spark, DOCS_SCHEMA, [(None, "s", None)] * 2), "rate n_copies row copy"
    )
    mixed_df = mix_sources(docs, spark.sql("SELECT 's' AS source, 2D AS rate"))
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "text",
        "rate",
        "n_copies",
        "row",
        "a.b c",
        "copy",
    ]
    assert rows(mixed_df, "rate", "copy") == [("clutter", 1)] * 2 + [("clutter", 2)] * 2


def test_extra_copy_probability_is_independent_of_document_length(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "string(id div 10) AS source",
        "if(id % 10 = 3, 5000, 10) AS words",
    )
    rates = docs.selectExpr("source", "1.25D AS rate").distinct()
    copy_counts = count_copies(docs, balance_draws(docs, F.col("words"), rates))
    means = dict(rows(copy_counts.groupBy("words").avg("n_copies")))
    assert means == pytest.approx({10: 1.25, 5000: 1.25}, abs=0.03)


def test_balance_draws_handles_ties_nulls_and_empty_sources(spark):
    doc_sizes = [
        (None, "whole", 5),
        (None, "whole", 5),
        (1, "blank", None),
        (2, "unlisted", 3),
    ]
    doc_sizes += [(n, None, 4) for n in range(10, 20)] * 2
    docs = with_extra_columns(
        make_df(spark, "doc_id bigint, source string, n bigint", doc_sizes),
        "draws rate",
    )
    values_sql = "('whole', 2D), ('blank', 0.5D), ('absent', 1D), (NULL, 0.5D)"
    rates = spark.sql(f"VALUES {values_sql} AS t(source, rate)")
    copy_counts = count_copies(docs, balance_draws(docs, F.col("n"), rates)).filter(
        "n > 0"
    )
    totals = rows(copy_counts.groupBy("source").sum("n_copies"))
    assert totals == [(None, 10), ("unlisted", 0), ("whole", 4)]
    assert (
        rows(balance_draws(docs.limit(0), F.col("n"), rates), "draws") == [(None,)] * 4
    )


def test_sampled_word_counts_match_reference_and_approximate_targets(
    spark, sample_corpus
):
    hash_columns = {
        "own": hash_uniform(F.col("doc_id")),
        "start": hash_uniform(F.col("source")),
    }
    docs_by_source = defaultdict(list)
    for doc in source_mix(spark, sample_corpus).withColumns(hash_columns).collect():
        docs_by_source[doc.source].append(doc)
    for docs in docs_by_source.values():
        docs.sort(key=lambda doc: (-doc.size, doc.doc_id))
        rate = docs[0].target / docs[0].source_size
        for rank, doc in enumerate(docs, 1):
            is_large = 1_000 * doc.size >= doc.source_size
            draw = (doc.start + rank * rate) % 1 if is_large else doc.own
            assert doc.taken == doc.size * (int(rate) + (draw < rate % 1))
        assert abs(sum(doc.taken for doc in docs) - docs[0].target) < docs[0].size
