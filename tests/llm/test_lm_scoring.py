import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.lm_scoring import score_documents
from footfall.llm.token_index import build_token_index
from tests.llm.support import documents, read_rows, with_extra_columns, tokenize
from tests.support import rows

UNIQUE_INT64_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1), unique=True)


def bit_events(text: str | None, depth: int):
    """Yield (tree key, context, bit) for each bit of a text. Contexts list the latest byte first."""
    data = b"\xff" * depth + " ".join(tokenize(text)).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], bits[n]) for n in range(8)
        )


def reference_weighted_probability(
    events: list[tuple[bytes, str]], depth: int
) -> Fraction:
    """Compute a node's context tree weighting (CTW) probability from the recursive definition."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for n, (_, bit) in enumerate(events):
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * n + 2)
        bit_counts[bit] += 1
    if depth == 0:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return (
        kt_estimate
        + math.prod(
            reference_weighted_probability(child, depth - 1)
            for child in children.values()
        )
    ) / 2


def reference_base_scores(texts: list, train_texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*tokenize(text), None]] for text in texts
    ]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(math.log10((c + 1) / total) for c in token_counts),
        )
        for token_counts in counts_per_text
    ]


@pytest.mark.parametrize(("depth", "n_frequent"), [(2, 10**6), (4, 10**6), (4, 3)])
def test_scores_match_reference_across_depths_and_frequency_cutoffs(
    spark, depth, n_frequent
):
    train_texts = ["abab abAB é", "baba  abab\n", "", "abab " * 16]
    texts = [*train_texts[:3], None, "abab", "É zz\0 ba"]
    trees = defaultdict(list)
    for tree, *event in (
        bit_event for text in train_texts for bit_event in bit_events(text, depth)
    ):
        trees[tree].append(event)

    def reference_score(text: str | None) -> float:
        return sum(
            math.log10(
                reference_weighted_probability([*trees[tree], event], depth)
                / reference_weighted_probability(trees[tree], depth)
            )
            for tree, *event in bit_events(text, depth)
        )

    docs = documents(spark, [*texts, *[(None, text) for text in train_texts]])
    docs = with_extra_columns(docs, "training row score token")
    scored_df = score_documents(docs, F.isnull("doc_id"), depth, n_frequent).dropna(
        subset="doc_id"
    )
    actual = rows(
        scored_df,
        "doc_id",
        "score",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    expected = zip(
        range(len(texts)),
        map(reference_score, texts),
        reference_base_scores(texts, train_texts),
    )
    assert actual == [
        pytest.approx((n, score, *base), rel=1e-9) for n, score, base in expected
    ]


def test_untrained_model_scores_entire_long_text_at_eight_bits_per_byte(spark):
    scored_df = score_documents(
        documents(spark, [(1, "ab " * 500_000)] * 2), F.lit(None).cast("boolean")
    )
    expected = pytest.approx((1, 500_001, 0, 0, -1_500_000 * math.log10(256), 8))
    columns = ("doc_id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte")
    assert rows(scored_df, *columns) == [expected] * 2


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, sample_corpus):
    texts = [
        doc["text"]
        for doc in read_rows(sample_corpus, "documents")
        if doc["n_chars"] > 200
    ]
    shuffled = ["".join(Random(1).sample(text, len(text))) for text in texts[:30]]
    scored_df = score_documents(
        documents(spark, shuffled + texts[:300]), F.col("doc_id") >= 60
    )
    bits_per_byte = np.array(rows(scored_df, "doc_id", "bits_per_byte"))[:, 1]
    assert (bits_per_byte[30:60] < bits_per_byte[:30] - 1).all() and np.median(
        bits_per_byte[30:60]
    ) < 3


def test_likelihoods_query_counts_tokens_from_training_fold(spark, odd_corpus):
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"]) for doc in read_rows(odd_corpus, "documents")
        )
    )
    held_out = {n: zlib.crc32(b"%d" % n) % 7 == 2 for n in texts}
    base_scores = reference_base_scores(
        list(texts.values()), [text for n, text in texts.items() if not held_out[n]]
    )
    expected = [
        pytest.approx((n, held_out[n], *base), rel=1e-9)
        for n, base in zip(texts, base_scores)
    ]
    assert [row[:6] for row in rows(queries.likelihoods(spark, odd_corpus))] == expected


@settings(deadline=None)
@given(
    UNIQUE_INT64_LISTS, UNIQUE_INT64_LISTS, st.sampled_from([pa.int64(), pa.string()])
)
def test_token_index_maps_known_and_out_of_vocabulary_tokens(
    vocab, other_tokens, dtype
):
    tokens = [*other_tokens, *vocab, *other_tokens]
    lookup_indices = build_token_index(pa.array(vocab, pa.int64()).cast(dtype))
    expected = [
        vocab.index(token) if token in vocab else len(vocab) for token in tokens
    ]
    assert lookup_indices(pa.array(tokens, pa.int64()).cast(dtype)).tolist() == expected
