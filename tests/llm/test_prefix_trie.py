"""Test the burst trie against a reference dictionary of all prefixes. All turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random
from unittest.mock import patch

import pytest

from footfall.llm import prefix_trie
from footfall.llm.id_digests import digest_ids
from footfall.llm.prefix_trie import build_trie, with_turns
from footfall.llm.queries import build_shared_prefix_trie
from tests.llm.support import random_text, with_extra_columns, tokenize
from tests.support import make_df, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> tuple[list, list]:
    """Compute the expected ``nodes`` and ``ends`` rows by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    words_saved = defaultdict(int)
    n_words = {
        prefix: len(tokenize(prefix[-1][1])) if prefix else 0
        for prefix in ids_by_prefix
    }
    for prefix in filter(None, ids_by_prefix):
        n_children[prefix[:-1]] += 1
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            words_saved[prefix[:depth]] += (len(ids) - 1) * n_words[prefix]
    nodes = [
        (min(ids), len(p), min(ids_by_prefix[p[:-1]]) if p else None, len(ids))
        + (n_children[p], n_leaves[p], words_saved[p], n_words[p])
        for p, ids in ids_by_prefix.items()
    ]
    ends = [
        (c, min(ids_by_prefix[tuple(turns)]), len(turns))
        for c, turns in conversations.items()
    ]
    return sorted(nodes), sorted(ends)


def make_conversation_tables(spark, conversations: dict[int, list[tuple[str, str]]]):
    turns = [
        (c, 3 * n, *turn)
        for c, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    Random(0).shuffle(turns)
    return make_df(spark, TURNS_SCHEMA, turns), make_df(
        spark, "conv_id bigint", [(c,) for c in conversations]
    )


def build_trie_rows(spark, conversations, **options) -> tuple[list, list]:
    return tuple(
        map(
            rows, build_trie(*make_conversation_tables(spark, conversations), **options)
        )
    )


def test_builds_expected_nodes_and_ends(spark):
    greeting = ("user", "hello there")
    reply = ("assistant", "how can I help")
    conversations = {
        5: [greeting, reply],
        7: [greeting, reply, ("user", "bye")],
        3: [greeting],
        9: [],
    }
    nodes, ends = build_trie_rows(spark, conversations)
    assert nodes == [
        (3, 0, None, 4, 1, 1, 8, 0),
        (3, 1, 3, 3, 1, 1, 8, 2),
        (5, 2, 3, 2, 1, 1, 4, 4),
        (7, 3, 5, 1, 0, 1, 0, 1),
    ]
    assert ends == [(3, 3, 1), (5, 5, 2), (7, 7, 3), (9, 3, 0)]


@pytest.mark.parametrize("container_turns", [12, 150, 10_000])
def test_trie_matches_reference_across_container_sizes(
    spark, as_if_large, container_turns
):
    rng = Random(container_turns)
    choices = [("user", "a"), ("user", "b c"), ("assistant", "b c")]
    conversations = {
        conv_id: rng.choices(choices, [6, 1, 1], k=rng.randrange(7))
        for conv_id in rng.sample(range(-500, 500), 90)
    }
    result = build_trie_rows(spark, conversations, container_turns=container_turns)
    assert result == reference_trie(conversations)


def test_pass_count_is_bounded_for_deep_branches_duplicates_and_long_conversations(
    spark,
):
    base_turns = [("user", f"step {n}") for n in range(600)]
    conversations = {
        1000 - n: [*base_turns[: 5 * n], ("user", "stop")] for n in range(100)
    }
    conversations |= {2000 + n: base_turns[:40] for n in range(60)} | {
        1: base_turns,
        3000: base_turns,
    }
    with patch.object(prefix_trie, "_exits", wraps=prefix_trie._exits) as exits_spy:
        assert build_trie_rows(
            spark, conversations, container_turns=400
        ) == reference_trie(conversations)
    assert 1 < exits_spy.call_count <= 8


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    turns = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", long_text + " more")],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "lost")],
        *[(5, 0, "user", "again")] * 2,
    ]
    turns_df = with_extra_columns(
        make_df(spark, TURNS_SCHEMA, turns), "depth turn_id container under _slice"
    )
    conversations = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text + " more")],
        3: [("ab", "c")],
        4: [("a", "bc")],
        5: [("user", "again")] * 2,
    }
    assert tuple(map(rows, build_trie(turns_df, container_turns=2))) == reference_trie(
        conversations
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    tied_turns = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 4, "user", "y"),
        (2, 4, "user", "x"),
    ]
    assert rows(build_trie(make_df(spark, TURNS_SCHEMA, tied_turns)).ends) == [
        (1, 1, 2),
        (2, 1, 2),
    ]


def test_conversations_round_trip_through_trie(spark, as_if_large):
    rng = Random(5)
    choices = [("user", "a"), ("assistant", "b c"), ("", "")]
    conversations = {
        c: rng.choices(choices, [5, 1, 1], k=rng.randrange(6)) for c in range(60)
    }
    turns, ids = make_conversation_tables(spark, conversations)
    long_text = random_text(3, 100_000)
    edge_cases = [
        (70, None, None, None),
        (70, 1, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    edge_cases += [(71, 0, "user", text) for text in "xyx"]
    turns = with_extra_columns(
        turns.union(make_df(spark, TURNS_SCHEMA, edge_cases)), "depth turn_id n_convs"
    )
    trie = build_trie(turns, ids)
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_turns(trie.nodes, turns).collect()
    }

    def reconstruct_turns(conv_id: int, depth: int) -> list[tuple[str, str]]:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    restored = {
        conv_id: reconstruct_turns(*node_key)
        for conv_id, *node_key in trie.ends.collect()
    }
    assert sorted(text for _, text in restored.pop(71)) == ["x", "x", "y"]
    assert restored == conversations | {70: [("", ""), ("user", long_text)]}
    assert nodes[0, 0].text is None and len(nodes) < turns.count()
    assert with_turns(trie.nodes.limit(0), turns.limit(0)).collect() == []


def test_empty_input_produces_no_nodes(spark):
    assert build_shared_prefix_trie(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_ids_are_hashed_in_numeric_order_across_chunks(spark):
    groups = {1: [*range(-9_000, 30_000, 7), 2**62], 2: [10, 9]}
    ids = make_df(
        spark,
        "node int, id bigint",
        [(n, i) for n, group_ids in groups.items() for i in group_ids],
    )
    assert rows(digest_ids(ids.repartition(5), ["node"], "id", "digest")) == [
        (
            node,
            hashlib.sha256(",".join(map(str, sorted(group_ids))).encode()).hexdigest(),
        )
        for node, group_ids in groups.items()
    ]
