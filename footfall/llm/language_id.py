"""Language identification by kernel ridge regression on a string kernel.

The kernel is approximated with a fixed number of landmark texts (the Nyström method). Tasks
accumulate the normal equations over the training rows, and solving one small linear system gives a
one-vs-rest regressor per language. Documents are scored in batches by matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import iter_text_chunks, with_computed_columns
from footfall.llm.frames import (
    broadcast_if_small,
    quoted_col,
    bottom_k_sample,
    hash_uniform,
)
from footfall.llm.string_kernel import Spectra
from footfall.sources.scratch import materialize

UNDETERMINED = "und"

_ROWS_AT_ONCE = 256

# Labels below this share of the rows get fewer samples, so noisy labels can't dominate the sample.
_STRAY_SHARE = 0.001

# Above this many n-gram weights, the model is stored in dual form. Predictions are unaffected.
_MAX_WEIGHTS = 8_000_000

# Regressor outputs sum to about 1 for in-distribution text and about 0 for out-of-distribution text.
# Any shortfall from this minimum sum counts as a vote for an unknown language.
_LEAST_VOTES = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier.

    ``duals`` holds the dual coefficients, with a row per landmark and a column per language.
    ``by_gram`` is the equivalent primal form (per-n-gram weights), which is faster to apply.
    """

    languages: list[str]
    landmarks: Spectra | None = None
    duals: np.ndarray | None = None
    by_gram: tuple[np.ndarray, np.ndarray] | None = None

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the raw regressor outputs, with a row per text and a column per language."""
        spectra = Spectra.of(texts)
        if self.by_gram is None:
            return spectra.kernel(self.landmarks) @ self.duals
        return spectra.times(*self.by_gram)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its normalized confidence score."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        predictions, confidences = [], []
        for batch in iter_text_chunks(texts, max_rows=_ROWS_AT_ONCE):
            raw_scores = self.outputs(batch).astype(float).clip(min=1e-9)
            predictions.append(
                np.array(self.languages, object)[raw_scores.argmax(axis=1)]
            )
            confidences.append(
                raw_scores.max(axis=1) / raw_scores.sum(axis=1).clip(min=_LEAST_VOTES)
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.concatenate(confidences).round(4) * has_letter
        return np.where(has_letter, np.concatenate(predictions), UNDETERMINED), scores


def fit_language_model(
    labelled: DataFrame,
    max_training_rows: int = 8_000,
    n_landmarks: int = 512,
    ridge: float = 0.1,
    landmark_bytes: int = 2_000,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Train on the full texts of up to ``max_training_rows`` rows, in any number of languages.

    Rows are sampled by content hash, so training is deterministic and duplicate rows count once.
    Rows with a null label or no letters are skipped; if none remain, the model has no languages.
    Landmarks are untruncated training texts of up to ``landmark_bytes``. If there are too few, the
    next shortest texts are added, within a total budget of ``n_landmarks * landmark_bytes`` bytes.
    """
    language = quoted_col(language_col).cast("string").alias("language")
    examples = labelled.select(language, quoted_col(text_col).alias("text")).dropna(
        subset="language"
    )
    counts = broadcast_if_small(materialize(examples.groupBy("language").count()))
    examples = examples.filter(F.col("text").rlike(r"\p{L}")).join(counts, "language")

    # Scale the sample key by language frequency so that the classes are roughly balanced.
    min_count = _STRAY_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)
    sample_key = hash_uniform("language", "text") * F.greatest(
        "count", F.lit(min_count)
    )
    sample = materialize(
        bottom_k_sample(examples, sample_key, max_training_rows).withColumn(
            "draw", sample_key
        )
    )
    languages = sorted(
        row.language for row in sample.select("language").distinct().collect()
    )
    if not languages:
        return LanguageModel([])

    landmarks = Spectra.of(_select_landmark_texts(sample, n_landmarks, landmark_bytes))
    normal_equations = _build_normal_equations(sample, landmarks, languages)
    gram_matrix, targets = np.split(normal_equations, [landmarks.n_texts], axis=1)
    duals = np.linalg.lstsq(
        gram_matrix + ridge * landmarks.kernel(landmarks), targets, rcond=1e-10
    )[0]
    if len(pc.unique(landmarks.grams)) * len(languages) > _MAX_WEIGHTS:
        return LanguageModel(languages, landmarks, duals)
    return LanguageModel(languages, by_gram=landmarks.weighted_sums(duals))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and a confidence ``score`` in [0, 1].

    Texts are never truncated. Null texts and texts without letters get ``und`` and a score of 0, as
    do all texts if the model has no languages. Texts in an unseen script score near 0. Ties go to
    the language that sorts first. All rows are preserved, including duplicates, and empty input
    gives empty output. The new columns overwrite existing columns of the same name.
    """
    return with_computed_columns(
        docs, quoted_col(text_col), model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    wrapped_docs = docs.select(
        F.struct("*").alias("doc"), quoted_col(text_col).alias("text")
    )
    is_target_language = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    is_confident = (F.col("score") > 0) & (F.col("score") >= min_score)
    return (
        identify_languages(wrapped_docs, model)
        .filter(is_target_language & is_confident)
        .select("doc.*")
    )


def _select_landmark_texts(
    sample: DataFrame, n_landmarks: int, n_bytes: int
) -> pa.Array:
    size = F.octet_length("text").alias("size")
    candidates = sample.select("draw", size).orderBy(
        F.greatest("size", F.lit(n_bytes)), "draw"
    )
    sample_keys, lengths = zip(*candidates.take(n_landmarks), strict=True)
    n_within_budget = max(
        1, np.searchsorted(np.cumsum(lengths), n_landmarks * n_bytes, "right")
    )
    selected = sample.filter(F.col("draw").isin(*sample_keys[:n_within_budget])).select(
        "draw", "text"
    )
    return pa.array([text for _, text in sorted(selected.collect())])


def _build_normal_equations(
    sample: DataFrame, landmarks: Spectra, languages: list[str]
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the sample-to-landmark kernel ``K`` and one-hot labels ``Y``."""

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((landmarks.n_texts, landmarks.n_texts + len(languages)))
        for batch in batches:
            labels = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
            for texts in iter_text_chunks(batch["text"], max_rows=_ROWS_AT_ONCE):
                kernel = Spectra.of(texts).kernel(landmarks)
                chunk_labels, labels = np.split(labels, [len(texts)])
                sums += kernel.T @ np.hstack(
                    [kernel, chunk_labels[:, None] == np.arange(len(languages))]
                )
        if sums.any():
            yield pa.record_batch({"row": np.arange(len(sums)), "cells": list(sums)})

    partial_sums = sample.select("language", "text").mapInArrow(
        accumulate_partition, "row long, cells array<double>"
    )
    cells = partial_sums.select("row", F.posexplode("cells").alias("place", "cell"))
    totals = cells.groupBy("row", "place").agg(F.sum("cell").alias("cell")).toArrow()
    sorted_totals = totals.sort_by([("row", "ascending"), ("place", "ascending")])
    return sorted_totals["cell"].to_numpy().reshape(landmarks.n_texts, -1)
