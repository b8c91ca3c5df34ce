import zlib

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.boosted_trees import BoostingParams
from footfall.llm.quality import fit_quality_model, score_quality
from footfall.llm.text_statistics import STATISTIC_COLUMNS, compute_text_statistics
from tests.llm.support import (
    documents,
    random_text,
    read_rows,
    with_extra_columns,
    write_corpus,
)
from tests.support import make_df, rows


def test_text_statistics_match_hand_computed_values():
    empty_stats, example_stats = compute_text_statistics(
        pa.array(["", "Go go go #1\n\nend.\nend."])
    )
    expected = {
        "n_bytes": 22,
        "upper_share": 1 / 22,
        "symbol_share": 1 / 22,
        "n_words": 6,
        "mean_word_length": 16 / 6,
        "distinct_word_share": 3 / 6,
        "top_word_share": 3 / 6,
        "stutter_share": 3 / 5,
        "top_pair_share": 2 / 5,
        "n_lines": 3,
        "distinct_line_share": 2 / 3,
        "closed_line_share": 2 / 3,
    }
    assert {
        name: example_stats[STATISTIC_COLUMNS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any()


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = ((samples[:, 0] > 0.5) != (samples[:, 1] > -0.5)).astype(int)
    model = BoostingParams(n_trees=30).fit(samples[:2_000], labels[:2_000])
    assert (
        (model.probabilities(samples[2_000:]) >= 0.5) == labels[2_000:]
    ).mean() >= 0.97

    def traverse_tree(sample: np.ndarray, root: int, node: int = 0) -> float:
        for _ in range(model.depth):
            goes_right = (
                sample[model.features[root + node]] > model.thresholds[root + node]
            )
            node = 2 * node + (2 if goes_right else 1)
        return model.values[root + node]

    leaf_sums = [
        sum(traverse_tree(sample, 31 * tree) for tree in range(30))
        for sample in samples[:20]
    ]
    expected = 1 / (1 + np.exp(-model.bias - np.array(leaf_sums)))
    assert model.probabilities(samples[:20]) == pytest.approx(expected)


def test_predicts_holdout_labels_without_leakage(spark, sample_corpus, tmp_path):
    scored = rows(queries.quality_scores(spark, sample_corpus))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_holdout, _, _ in scored
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored
    )
    predictions = {
        doc_id: predicted for doc_id, is_holdout, _, predicted in scored if is_holdout
    }
    labels = read_rows(sample_corpus, "labels")
    holdout_labels = [label for label in labels if label["doc_id"] in predictions]
    for value in (0, 1):
        correct = [
            predictions[row["doc_id"]] == value
            for row in holdout_labels
            if row["quality"] == value
        ]
        assert np.mean(correct) >= 0.9

    for label in holdout_labels:
        label["quality"] = 1 - label["quality"]
    docs = [
        doc | {"lang": None, "source": None}
        for doc in read_rows(sample_corpus, "documents")
    ]
    modified_corpus = write_corpus(
        tmp_path, sample_corpus, documents=docs[::-1], labels=labels
    )
    assert rows(queries.quality_scores(spark, modified_corpus)) == scored


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    # The low-quality texts are intentionally corrupted.
    texts = [random_text(n, 20 + n) if n % 2 else "$$$ " * (20 + n) for n in range(60)]
    docs = with_extra_columns(
        documents(spark, [*texts, (1, texts[1]), (None, "x")]), "id label Score n_words"
    )
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (None, 1),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        docs, make_df(spark, "doc_id bigint, quality int", labels), 40
    )
    assert score_quality(docs, model).columns[-4:] == [
        "n_words",
        "a.b c",
        "score",
        "predicted",
    ]

    unseen_docs = documents(
        spark, [None, "", random_text(99, 250_000), "$$$ " * 400_000]
    )
    null, empty, good, junk = rows(
        score_quality(unseen_docs, model), "doc_id", "score", "predicted"
    )
    assert null[1:] == empty[1:] and (good[2], junk[2]) == (1, 0)


@pytest.mark.parametrize(("marks", "expected"), [([], 1), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_fits_model_with_zero_or_one_label(spark, marks, expected):
    docs = documents(spark, ["some text", "other text"])
    model = fit_quality_model(docs, make_df(spark, "doc_id bigint, quality int", marks))
    assert rows(score_quality(docs, model), "predicted") == [(expected,)] * 2


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 8, (400, 3)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] - features[:, 2] + rng.normal(0, 6, 400) > 8
    ).astype(float)
    log_odds = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))

    def compute_leaf_weight(mask: np.ndarray) -> float:
        return (labels - probs)[mask].sum() / ((probs * (1 - probs))[mask].sum() + 1)

    def score_split(split: list[np.ndarray]) -> float:
        return sum(
            compute_leaf_weight(mask) * (labels - probs)[mask].sum() for mask in split
        )

    def find_best_split(mask: np.ndarray) -> list[np.ndarray]:
        splits = [
            [mask & (column <= n), mask & (column > n)]
            for column in features.T
            for n in range(7)
        ]
        return max(
            [[mask], *(split for split in splits if min(map(sum, split)) >= 2)],
            key=score_split,
        )

    for _ in range(5):
        probs, leaves = 1 / (1 + np.exp(-log_odds)), [np.full(400, True)]
        for _ in range(3):
            leaves = [child for mask in leaves for child in find_best_split(mask)]
        log_odds = log_odds + sum(
            0.15 * compute_leaf_weight(mask) * mask for mask in leaves
        )
    model = BoostingParams(n_trees=5, depth=3).fit(features, labels)
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))
