"""Document quality classifier using gradient-boosted trees over full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.batches import with_computed_columns
from footfall.llm.boosted_trees import BoostingParams, Forest
from footfall.llm.frames import (
    broadcast_if_small,
    quoted_col,
    bottom_k_sample,
    hash_uniform,
)
from footfall.llm.text_statistics import (
    STATISTIC_COLUMNS,
    compute_text_statistics,
    with_statistics,
)
from footfall.sources.scratch import materialize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train a binary classifier on the texts of the ``docs`` that have a 0 or 1 in ``labels``.

    Training uses the text statistics of at most ``max_training_rows`` labelled documents, sampled
    by id hash so the model is deterministic. Null ids, other label values and labels without a
    matching document are ignored, and duplicate rows count once. If there is no training data,
    every text scores 0.5.
    """
    texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    int_labels = labels.select(
        quoted_col(id_col).alias("id"), quoted_col(label_col).cast("int").alias("label")
    )
    valid_labels = int_labels.filter("label IN (0, 1)").join(texts, "id", "left_semi")
    sampled_labels = materialize(
        bottom_k_sample(valid_labels, hash_uniform("id", "label"), max_training_rows)
    )

    features = (
        with_statistics(texts.join(broadcast_if_small(sampled_labels), "id"))
        .drop("text")
        .distinct()
    )
    sort_keys = [hash_uniform("id", "label"), *STATISTIC_COLUMNS]
    examples = features.orderBy(*sort_keys).limit(max_training_rows).toArrow()
    feature_matrix = np.stack(
        [examples[name].to_numpy() for name in STATISTIC_COLUMNS], axis=1
    )
    return boosting.fit(feature_matrix, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: Forest, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Null texts are treated as empty, long texts are not truncated, and identical texts get the same
    score. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.probabilities(compute_text_statistics(texts))
        return scores, (scores >= 0.5).astype(np.int32)

    return with_computed_columns(
        docs, quoted_col(text_col), score_batch, "score double, predicted int"
    )
