"""Main text extraction from HTML by maximum subsequence segmentation.

Words score positively and tags negatively, using weights learned from labelled pages. A linear scan
then finds the highest-scoring contiguous region (Pasternack and Roth, "Extracting article text from
the web with maximum subsequence segmentation", 2009).

A token's weight depends on its kind and its block. It is scaled by a learned factor for each
boilerplate marker on its ancestors, such as ``footer``, normalized against the page's dominant
text. Markers only down-weight text, so an article inside a misleading element is still found.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import iter_text_chunks, with_computed_columns
from footfall.llm.frames import quoted_col, bottom_k_sample, hash_uniform
from footfall.llm.html_marks import ARTICLE, MAIN, Scope
from footfall.llm.html_tokens import INLINE, TEXT_BLOCKS, Page, Token, parse_page

BLOCK_SEPARATOR = "\n\n"

# Prior probability that a token is in the main text, keyed by the first word of its feature.
_PRIOR_SHARES = {
    **{f"<{name}>": 0.9 for name in INLINE},
    **{f"<{name}>": 0.8 for name in TEXT_BLOCKS},
    "<a>": 0.5,
    "article": 0.99,
    "long": 0.8,
    "short": 0.8,
    "link": 0.1,
    "topic": 0.7,
    "enclosing": 0.1,
    "outlying": 0.02,
    "marked": 0.001,
}
_OTHER_PRIOR_SHARE = 0.05
_PRIOR_TOKENS = 20
_MIN_TAG_SHARE = 0.002

_LONG_BLOCK_WORDS = 25
_SECTION_TAGS = ("<article>", "<main>", "<section>", "<other>")

# Within the best region, text with a normalized factor below the first value is dropped as an insert.
# A page whose dominant text has a factor below the second value is mostly boilerplate.
_INSERT_FACTOR = 0.25
_MIN_STRONGEST_FACTOR = 0.02

# If an article or main element exceeds this share of the weighted words, other text is down-weighted.
_CENTRAL_SHARE = 0.25


@dataclass(frozen=True)
class TokenWeights:
    """Token counts per feature, in total (``seen``) and within the main text (``inside``)."""

    seen: dict[str, int] = field(default_factory=dict)
    inside: dict[str, int] = field(default_factory=dict)

    def of(self, feature: str) -> float:
        """Return the smoothed main-text probability for a word feature, or its log for a tag."""
        prior_count = _PRIOR_TOKENS * _PRIOR_SHARES.get(
            feature.split()[0], _OTHER_PRIOR_SHARE
        )
        n_inside = self.inside.get(feature, 0)
        n_seen = self.seen.get(feature, 0)
        prob = (n_inside + prior_count) / (n_seen + _PRIOR_TOKENS)
        if feature.startswith(("long", "short")):
            # Apply a floor: training pages cover few layouts, and plain text can appear in any block.
            return max(prob, _INSERT_FACTOR)
        return prob if feature.endswith("word") else math.log(max(prob, _MIN_TAG_SHARE))


def label_by_markup(
    pages: DataFrame, max_pages: int = 5_000, html_col: str = "html"
) -> DataFrame:
    """Return ``html`` and ``main_text`` for up to ``max_pages`` pages that use ``<article>``.

    These weak labels can replace hand labels when training weights for all other pages. Pages are
    sampled by a hash of their HTML, so the sample is deterministic and has no duplicates.
    """

    def extract_labels(html_batch: pa.Array) -> list[list[str]]:
        return [
            [
                _extract_declared_text(parse_page(html))
                for html in html_batch.to_pylist()
            ]
        ]

    article_pages = pages.select(quoted_col(html_col).alias("html")).filter(
        "html RLIKE '(?i)<article'"
    )
    sample = bottom_k_sample(article_pages, hash_uniform("html"), max_pages)
    labelled = with_computed_columns(
        sample, F.col("html"), extract_labels, "main_text string"
    )
    return labelled.filter("main_text <> ''")


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Fit weights by counting each ``html`` page's tokens inside and outside its ``main_text``.

    Each page is also counted with its markers masked, so the weights generalize to pages without
    any. Blocks in ``main_text`` must be separated by a blank line. Rows with no matching block or a
    null in either column are skipped, and duplicate rows all count. Only the totals for a few
    hundred features are collected to the driver. With no pages, the weights equal the priors.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, inside = Counter(), Counter()
        for batch in batches:
            pages = (
                html
                for chunk in iter_text_chunks(batch["html"])
                for html in chunk.to_pylist()
            )
            for html, label in zip(pages, batch["main_text"], strict=True):
                for feature, size, is_inside in _iter_labelled_features(
                    parse_page(html), label.as_py()
                ):
                    seen[feature] += size
                    inside[feature] += size * is_inside
        if seen:
            columns = [
                list(seen),
                list(seen.values()),
                [inside[feature] for feature in seen],
            ]
            yield pa.record_batch(columns, names=["feature", "seen", "inside"])

    examples = labelled.select("html", "main_text").dropna()
    counts = examples.mapInArrow(
        count_features, "feature string, seen long, inside long"
    )
    totals = counts.groupBy("feature").sum("seen", "inside").collect()
    return TokenWeights(
        {f: seen for f, seen, _ in totals}, {f: inside for f, _, inside in totals}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_col: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    The highest-scoring region is expanded to block boundaries, and low-weight content, such as an
    advert between paragraphs, is dropped. Whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Ties go to the first region. Null, empty and
    navigation-only pages yield an empty string. Pages are never truncated.

    All rows are preserved, including duplicates, and empty input gives empty output. The new
    columns overwrite existing columns of the same name.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = [main_text(html, weights) for html in html_batch.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_computed_columns(
        pages, quoted_col(html_col), extract_batch, "text string, n_chars long"
    )


def main_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    page = parse_page(html)
    get_weight = cache(weights.of)
    factors, _ = _compute_scope_factors(page, weights)
    features = zip(page.tokens, _base_features(page), strict=True)
    scores = [
        get_weight(_token_feature(t, base)) * t.size * factors[t.scope]
        for t, base in features
    ]
    start, end = max_sum_subarray(scores)
    blocks = {token.block for token in page.tokens[start:end]}
    region = (token for token in page.tokens if token.block in blocks)
    return _render_text(
        token for token in region if factors[token.scope] >= _INSERT_FACTOR
    )


def max_sum_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the half-open range of the first maximum-sum subarray, empty if no sum is positive."""
    best_range, best_sum = (0, 0), 0.0
    start, running_sum = 0, 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = (start, position + 1)
            best_sum = running_sum
    return best_range


def _compute_scope_factors(
    page: Page, weights: TokenWeights
) -> tuple[dict[Scope, float], str | None]:
    """Return each scope's scaling factor in [0, 1] and the page's primary content zone, if any."""
    factors: dict[Scope, float] = {}
    for scope in page.scopes:
        scope_weight = weights.of(scope.feature) if scope.feature else 1
        factors[scope] = factors.get(scope.parent, 1) * scope_weight

    weighted_words = Counter(
        {scope: factors[scope] * scope.n_own_words for scope in page.scopes}
    )
    for scope in reversed(page.scopes):
        weighted_words[scope.parent] += weighted_words[scope]
    large_scopes = [
        scope
        for scope in page.scopes
        if weighted_words[scope] > _CENTRAL_SHARE * weighted_words[None]
    ]
    primary_zone = next(
        (z for z in (ARTICLE, MAIN) if any(scope.zone == z for scope in large_scopes)),
        None,
    )
    for scope in page.scopes:
        if primary_zone and scope.zone not in (ARTICLE, primary_zone):
            factors[scope] *= weights.of("outlying word")

    def score_scope(scope: Scope) -> float:
        return factors[scope] * min(scope.n_own_words, 2 * _LONG_BLOCK_WORDS)

    normalizer = max(factors[max(page.scopes, key=score_scope)], _MIN_STRONGEST_FACTOR)
    return {
        scope: min(factor / normalizer, 1) for scope, factor in factors.items()
    }, primary_zone


def _base_features(page: Page) -> list[str]:
    """Return each token's marker-independent feature, based on its kind and block length."""
    block_lengths = Counter()
    for token in page.tokens:
        block_lengths[token.block] += token.size * bool(token.text)

    def get_feature(token: Token) -> str:
        if token.text and token.kind != "link word":
            length_bucket = (
                "long" if block_lengths[token.block] >= _LONG_BLOCK_WORDS else "short"
            )
            return f"{length_bucket} {token.kind}"
        return "<div>" if token.kind in _SECTION_TAGS else token.kind

    return [get_feature(token) for token in page.tokens]


def _token_feature(token: Token, base_feature: str) -> str:
    """Return the feature used to score a token.

    Tags within an article, or between the sections of a main element, should not split the text.
    """
    if token.scope.zone == ARTICLE or (token.scope.zone == MAIN and token.is_marked):
        return "article word" if token.text else "article tag"
    return base_feature


def _extract_declared_text(page: Page) -> str:
    factors, primary_zone = _compute_scope_factors(page, TokenWeights())
    article_tokens = (
        token for token in page.tokens if token.scope.zone == primary_zone == ARTICLE
    )
    return _render_text(
        token for token in article_tokens if factors[token.scope] >= _INSERT_FACTOR
    )


def _iter_labelled_features(
    page: Page, label_text: str
) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(feature, size, is_inside)`` for each token feature, labelled by ``label_text``."""
    tokens = page.tokens
    label_blocks = {
        " ".join(block.split()) for block in label_text.split(BLOCK_SEPARATOR)
    }
    block_ids = {
        block_id for block_id, text in _iter_text_blocks(tokens) if text in label_blocks
    }
    match_positions = [
        i
        for i, token in enumerate(tokens)
        if token.block in block_ids and token.text.strip()
    ]
    if not match_positions:
        return
    boundaries, (_, primary_zone) = (
        min(block_ids),
        max(block_ids) + 1,
    ), _compute_scope_factors(page, TokenWeights())
    for position, (token, base_feature) in enumerate(
        zip(tokens, _base_features(page), strict=True)
    ):
        is_inside = (
            token.block in block_ids
            if token.text
            else match_positions[0] <= position <= match_positions[-1]
        )
        if token.block in boundaries and not (token.text or is_inside):
            continue  # Tags that enclose the main text count as neither inside nor outside.
        features = {base_feature, _token_feature(token, base_feature)}
        if token.text and token.scope.feature:
            features = {base_feature, token.scope.feature}
        elif (
            token.text
            and primary_zone
            and token.scope.zone not in (ARTICLE, primary_zone)
        ):
            features.add("outlying word")
        yield from ((feature, token.size, is_inside) for feature in features)


def _iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, str]]:
    for block_id, block_tokens in groupby(tokens, attrgetter("block")):
        if words := "".join(token.text for token in block_tokens).split():
            yield block_id, " ".join(words)


def _render_text(tokens: Iterable[Token]) -> str:
    return BLOCK_SEPARATOR.join(text for _, text in _iter_text_blocks(tokens))
