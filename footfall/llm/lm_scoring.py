"""Score documents with language models trained on the corpus itself.

The main model is a byte-level context tree. A word unigram model provides a baseline score.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.context_tree import (
    MAX_DEPTH,
    SPLIT_DEPTH,
    extract_byte_ngrams,
    compute_ngram_log_probs,
)
from footfall.llm.frames import quoted_col
from footfall.llm.token_tables import TokenTable, count_tokens, sum_token_values
from footfall.llm.words import split_words
from footfall.sources.scratch import materialize


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    n_frequent: int = 300_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Both models split text on ASCII whitespace, lowercase A-Z and append an end-of-text token. To
    score one corpus against another, pass their union. Returns one row per input row with:

    - ``doc_id`` and ``training``;
    - ``score``: the log10 probability of the space-joined words under context-tree weighting with
      contexts of up to ``depth`` bytes, also expressed as a code length in ``bits_per_byte``;
    - ``base_score``: the unigram log10 probability of the tokens, with add-one smoothing;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (the training total).

    Null is treated as an empty text, which has only the end-of-text token. Long texts are not
    truncated. Identical texts get the same score, duplicate rows all count, ids may be null, extra
    columns are ignored and empty input returns an empty result. Without training data, each byte
    costs eight bits and the base score is 0. ``n_frequent`` limits how much of each model tasks
    hold in memory; the rest is joined, so it doesn't affect the result.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SPLIT_DEPTH} to {MAX_DEPTH}")
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"),
        training.eqNullSafe(True).alias("training"),
        quoted_col(text_col).alias("text"),
    )
    word_counts = materialize(count_tokens(texts, _words, "string"))
    n_end_tokens = texts.filter("training").count()
    n_words, vocab_size = word_counts.agg(
        F.sum("n_training"), F.count_if(F.col("n_training") > 0)
    ).first()
    n_train_tokens = (n_words or 0) + n_end_tokens
    smoothed_total = n_train_tokens + vocab_size + (n_end_tokens > 0) + 1

    tables = [
        _build_unigram_table(word_counts, smoothed_total),
        _build_context_table(texts, depth),
    ]
    return sum_token_values(texts, tables, n_frequent).select(
        "doc_id",
        "training",
        (F.col("n_words") + 1).cast("long").alias("n_tokens"),
        (F.col("n_known") + int(n_end_tokens > 0)).cast("long").alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_end_tokens + 1) / smoothed_total)).alias(
            "base_score"
        ),
        "score",
        (-math.log2(10) * F.col("score") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _build_unigram_table(word_counts: DataFrame, smoothed_total: int) -> TokenTable:
    value_cols = {
        "n_words": F.lit(1.0),
        "n_known": (F.col("n_training") > 0).cast("double"),
        "base_score": F.log10((F.col("n_training") + 1) / smoothed_total),
    }
    return TokenTable(_words, word_counts.withColumns(value_cols), list(value_cols))


def _build_context_table(texts: DataFrame, depth: int) -> TokenTable:
    tokenize = partial(_tokenize_byte_ngrams, depth=depth)
    ngrams = materialize(
        compute_ngram_log_probs(
            materialize(count_tokens(texts, tokenize, "long")), depth
        )
    )
    value_cols = {"n_bytes": F.lit(1.0), "score": F.col("log10_p")}
    return TokenTable(tokenize, ngrams.withColumns(value_cols), list(value_cols))


def _words(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    return pa.ListArray.from_arrays(words.offsets.astype(np.int32), words.values)


def _tokenize_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    normalized = pc.binary_join(_words(texts), " ")
    return extract_byte_ngrams(normalized.cast(pa.binary()).to_pylist(), depth)
