from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import frames, near_dedup, queries
from footfall.llm.batches import with_computed_columns
from footfall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from footfall.llm.near_links import SHINGLE_SET_SCHEMA, SimilarityRule
from footfall.llm.set_sketch import (
    Banding,
    estimate_similarity,
    merge_sketches,
    build_shingle_sets,
    sketch_sets,
)
from tests.llm.support import (
    documents,
    random_text,
    read_rows,
    with_extra_columns,
    tokenize,
)
from tests.support import rows


def brute_force_clusters(texts: dict[int, str | None], percent: int) -> list[tuple]:
    """Cluster texts using the exact Jaccard similarity of every pair that shares a shingle."""
    sets, inverted_index, component = {}, defaultdict(list), {n: n for n in texts}
    for n, text in texts.items():
        words = tokenize(text)
        sets[n] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for other_id, overlap in Counter(
            m for shingle in sets[n] for m in inverted_index[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(sets[n]) + len(sets[other_id]) - overlap
            ):
                low, high = sorted([component[n], component[other_id]])
                component = {
                    m: low if label == high else label for m, label in component.items()
                }
        for shingle in sets[n]:
            inverted_index[shingle].append(n)
    return [(n, len(sets[n]), component[n], n == component[n]) for n in sorted(texts)]


def make_template_pages(n_pages: int) -> dict[int, str]:
    """Generate 400-word pages that differ only at 20 positions, each with four possible values."""
    rng = Random(4)
    template = random_text(0, 400).split()
    return {
        n: " ".join(
            f"{w}{rng.randrange(4)}" if i % 20 == 10 else w
            for i, w in enumerate(template)
        )
        for n in range(n_pages)
    }


def random_hashes(seed: int, size: int) -> np.ndarray:
    return np.random.PCG64(seed).random_raw(size)


def test_merged_sketches_equal_sketch_of_union():
    hashes = random_hashes(1, 200_000)
    sets = [hashes[:150_000], hashes[:0], hashes[90_000:], hashes]
    first, empty, second, union = sketch_sets(sets, 64)
    assert (merge_sketches(first, second) == union).all() and not empty.any()


@pytest.mark.parametrize(
    ("size", "other_size", "shared"), [(90, 90, 80), (400, 100, 100), (50, 70, 0)]
)
def test_similarity_estimates_and_band_collision_rates_match_theory(
    size, other_size, shared
):
    union_size = size + other_size - shared
    similarity = shared / union_size
    banding = Banding.tuned(0.8, 1e-6)
    pools = [random_hashes(seed, union_size) for seed in range(400)]
    left_sketches = sketch_sets([pool[:size] for pool in pools], banding.n_registers)
    right_sketches = sketch_sets(
        [pool[-other_size:] for pool in pools], banding.n_registers
    )
    estimates = estimate_similarity(left_sketches, right_sketches, size, other_size)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 0.005 + np.sqrt(
        similarity * (1 - similarity) / banding.n_registers
    )
    collision_rate = (
        banding.keys(left_sketches) == banding.keys(right_sketches)
    ).mean()
    assert collision_rate == pytest.approx(similarity**banding.band_size, abs=0.015)


@pytest.mark.parametrize(("block_size", "max_broadcast"), [(512, 10**6), (12, 0)])
def test_skewed_clusters_match_brute_force_across_block_sizes(
    spark, block_size, max_broadcast
):
    rng = Random(3)
    variants = [random_text(0, 150).split()]
    for n in range(250):
        words = list(rng.choice([variants[0], rng.choice(variants)]))
        for position in rng.sample(range(150), rng.randint(0, 5)):
            words[position] = f"edit{n}"
        variants.append(words)
    texts = [" ".join(words[rng.choice([0, 0, 0, 9, 29]) :]) for words in variants]
    texts += [random_text(n, 30) for n in range(1, 50)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    with patch.object(frames, "MAX_BROADCAST_ROWS", max_broadcast):
        clusters_df = find_near_duplicates(
            documents(spark, list(texts.items())), block_size=block_size
        )
    assert rows(clusters_df) == brute_force_clusters(texts, 80)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark):
    texts = [f"{random_text(0, 100)} {random_text(n, 18)}" for n in range(1, 600)]
    texts.append(f"{texts[300]} and more")
    with patch.object(near_dedup, "_links", wraps=near_dedup._links) as links_spy:
        clusters_df = find_near_duplicates(documents(spark, texts), block_size=16)
    assert rows(clusters_df.filter("NOT kept"), "doc_id", "component_id") == [
        (599, 300)
    ]
    last_tiles = links_spy.call_args.args[0]
    assert links_spy.call_count == 2 and last_tiles.count() < 10


def test_low_variation_template_pages_match_brute_force(spark):
    texts = make_template_pages(400)
    expected = brute_force_clusters(texts, 80)
    assert (
        rows(find_near_duplicates(documents(spark, list(texts.items())), block_size=64))
        == expected
    )
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 390


def test_prefilter_prunes_most_template_candidates_without_false_negatives(spark):
    texts = make_template_pages(700)
    with (
        patch.object(
            near_dedup, "_screened", wraps=near_dedup._screened
        ) as screened_spy,
        patch.object(near_dedup, "_links", wraps=near_dedup._links) as links_spy,
    ):
        clusters_df = find_near_duplicates(
            documents(spark, list(texts.items())), percent=85, block_size=32
        )
    expected = brute_force_clusters(texts, 85)
    assert rows(clusters_df) == expected and not all(
        is_kept for *_, is_kept in expected
    )
    assert (
        0
        < 50 * links_spy.call_args.args[0].count()
        < screened_spy.call_args.args[0].count()
    )


@pytest.mark.parametrize("n_texts", [0, 3])
def test_shingle_counts_keep_only_most_frequent_shingles_of_long_texts(spark, n_texts):
    template = random_text(0, 54)
    sample = documents(
        spark, [f"{template} {random_text(n + 1, 20_000)}" for n in range(n_texts)]
    )
    rule = SimilarityRule(80, 5, Banding.tuned(0.8, 1e-6))
    shingle_sets = with_computed_columns(
        sample, sample.text, rule.describe, SHINGLE_SET_SCHEMA
    )
    with patch.object(near_dedup, "_SAMPLED_SHINGLES", 50):
        shingles, counts = near_dedup._count_frequent_shingles(shingle_sets)
    template_shingles = (
        build_shingle_sets(pa.array([template]), 5)[0].tolist() if n_texts else []
    )
    assert shingles.tolist() == [*template_shingles, 2**64 - 1]
    assert counts.tolist() == [n_texts] * len(template_shingles) + [0]


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
def test_near_copies_query_matches_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(corpus_dir, "documents")}
    assert rows(queries.near_copies(spark, corpus_dir)) == brute_force_clusters(
        texts, 85
    )


def test_handles_threshold_boundary_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(1, 200_000)
    at_threshold, below_threshold = (
        [" ".join(random_text(s, 104).split()[:n]) for n in (104, m)]
        for s, m in [(2, 84), (3, 83)]
    )
    texts = [
        None,
        "",
        " ",
        "a b",
        "A\tB",
        "é",
        "É",
        *at_threshold,
        *below_threshold,
        long_text,
        f"start {long_text}",
    ]
    records = [*enumerate(texts), (3, "a b"), (4, "a b"), (8, None), (None, "a b")]
    docs = with_extra_columns(documents(spark, records), "kept digest row root")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [n for (n,) in rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        9,
        10,
        11,
    ]
