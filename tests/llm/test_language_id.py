import re
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import language_id, queries
from footfall.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from footfall.llm.string_kernel import Spectra
from footfall.sources import load_table
from tests.llm.support import (
    documents,
    random_text,
    read_rows,
    with_extra_columns,
    write_corpus,
)
from tests.support import make_df, rows

ALPHABETS = {"aa": "abcdeiou", "bb": "rstvweiou", "el": "αβγδεζηθ"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"aa": 600, "bb": 30, "el": 10}
    examples = [
        (lang, random_text(n, 40, ALPHABETS[lang]))
        for lang in sizes
        for n in range(sizes[lang])
    ]
    examples += [(None, "abc"), ("aa", None), ("xx", "123"), examples[0]]
    return fit_language_model(
        with_extra_columns(make_df(spark, LABELLED_SCHEMA, examples), "draw"), 60, 30
    )


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text: str) -> set[bytes]:
        padded = " ".join(
            ["", *re.findall(r"[a-z\x80-\U0010ffff]+", text.lower()), ""]
        ).encode()
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["the the the the", "The, THE!", "Éa\0b 🔑", "", "a", random_text(1, 300)]
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected = np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets]
            for a in ngram_sets
        ]
    )
    spectra = Spectra.of(pa.array(texts))
    assert spectra.kernel(spectra, columns_at_once=100) == pytest.approx(
        expected, abs=1e-5
    )

    weights = np.random.default_rng(1).normal(size=(len(texts), 2))
    vocabulary, sums = spectra.weighted_sums(weights)
    assert spectra.unit_rows(vocabulary) @ sums == pytest.approx(
        expected @ weights, abs=1e-4
    )


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    baseline = rows(queries.languages(spark, sample_corpus))
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 4 == 2) and 0 <= score <= 1
        for n, held_out, _, score in baseline
    )
    predictions = {n: prediction for n, held_out, prediction, _ in baseline if held_out}
    docs = read_rows(sample_corpus, "documents")
    held_out_docs = [doc for doc in docs if doc["doc_id"] in predictions]
    assert (
        np.mean([predictions[doc["doc_id"]] == doc["lang"] for doc in held_out_docs])
        >= 0.98
    )

    for doc in held_out_docs:
        doc["lang"] = "xx"
    relabelled_result = queries.languages(
        spark, write_corpus(tmp_path, sample_corpus, documents=docs)
    )
    assert rows(relabelled_result) == [pytest.approx(row, abs=1e-3) for row in baseline]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    mixed_language_text = f"{'abc ' * 300_000} {random_text(7, 500, ALPHABETS['el'])}"
    texts = [
        None,
        "",
        "12 + 3 🔑",
        "ΑΒΓΔ",
        "ΑΒΓΔ",
        "strew rest vest",
        mixed_language_text,
    ]
    docs = with_extra_columns(documents(spark, texts), "Score lang_pred doc")
    predictions_df = identify_languages(docs, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "doc",
        "a.b c",
        "lang_pred",
        "score",
    ]
    _, predictions, scores = zip(*rows(predictions_df, "doc_id", "lang_pred", "score"))
    assert predictions == ("und", "und", "und", "el", "el", "bb", "el")
    assert scores[:3] == (0, 0, 0) and scores[3] == scores[4]

    filtered_df = filter_by_language(docs, model, ["el"])
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (3,),
        (4,),
        (6,),
    ]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([(None, "same"), ("aa", "")], ("und", 0)),
        ([("bb", "same"), ("aa", "same")], ("aa", 0.5)),
    ],
)
def test_handles_unusable_training_data_and_tied_scores(spark, examples, expected):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, examples))
    predictions_df = identify_languages(documents(spark, ["same"]), model)
    assert rows(predictions_df, "lang_pred", "score") == [expected]


@pytest.mark.parametrize("max_weights", [0, 10**7])
def test_fit_matches_dense_ridge_regression_when_all_texts_are_landmarks(
    spark, max_weights
):
    examples = [
        (lang, random_text(n, 150, letters))
        for lang, letters in ALPHABETS.items()
        for n in range(8)
    ]
    with patch.object(language_id, "_MAX_WEIGHTS", max_weights):
        model = fit_language_model(make_df(spark, LABELLED_SCHEMA, examples))
    training = Spectra.of(pa.array([text for _, text in examples]))
    targets = np.array(
        [[lang == label for label in ALPHABETS] for lang, _ in examples], float
    )
    dual_coefs = np.linalg.solve(
        training.kernel(training) + 0.1 * np.eye(len(examples)), targets
    )
    texts = pa.array([random_text(99, 30, letters) for letters in ALPHABETS.values()])
    expected = Spectra.of(texts).kernel(training) @ dual_coefs
    assert model.outputs(texts) == pytest.approx(expected, abs=1e-3)


def test_classifies_three_hundred_languages(spark):
    scripts = {
        f"l{n}": "".join(chr(0x4E00 + 5 * n + i) for i in range(5)) for n in range(300)
    }
    examples = [
        (lang, random_text(n, 9, letters))
        for lang, letters in scripts.items()
        for n in (0, 1)
    ]
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, examples), n_landmarks=600
    )
    predictions, _ = model.predict(
        pa.array([random_text(2, 9, letters) for letters in scripts.values()])
    )
    assert predictions.tolist() == list(scripts)


def test_filter_rejects_unseen_scripts_and_retains_sample_corpus(spark, sample_corpus):
    sample = load_table(spark, sample_corpus, "documents")
    model = fit_language_model(sample)
    scripts = ["ابتثجحخدرسشعفقكلمنهوي", "абвгдежзиклмнопрстуя", "的一是不了人我在有他"]
    unseen_texts = [
        random_text(0, n_words, letters) for letters in scripts for n_words in (5, 300)
    ]
    assert filter_by_language(documents(spark, unseen_texts), model).collect() == []
    assert filter_by_language(sample, model).count() >= 0.995 * sample.count()
