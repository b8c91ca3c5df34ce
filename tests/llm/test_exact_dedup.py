import hashlib
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.llm import exact_dedup
from footfall.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from footfall.sources.scratch import materialize
from tests.llm.support import documents, lower, random_text, with_extra_columns
from tests.support import physical_plan, rows

LONG_TEXT = random_text(1, 200_000)
TEXTS = [
    None,
    "",
    " ",
    "École",
    "éCOLE",
    "école",
    "K",
    "\u212a",
    LONG_TEXT,
    LONG_TEXT.upper(),
    f"{LONG_TEXT}!",
]
TEXTS += ["Hot text", "hot TEXT", "another hot text"] * 300 + [
    f"text {n % 90}" for n in range(200)
]


def expected_duplicate_groups(texts: list) -> list[list[int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[lower(text)].append(doc_id)
    return [ids_by_text[lower(text)] for text in texts]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_match_reference_when_hot_keys_are_split(spark, keep, choose):
    expected = [
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(lower(text).encode()).hexdigest(),
        )
        for doc_id, (text, ids) in enumerate(
            zip(TEXTS, expected_duplicate_groups(TEXTS))
        )
    ]
    with patch.object(exact_dedup, "materialize", wraps=materialize) as materialize_spy:
        assert rows(find_exact_duplicates(documents(spark, TEXTS), keep)) == expected

    (partial_groups,) = materialize_spy.call_args.args
    assert partial_groups.filter("content = CAST('hot text' AS BINARY)").count() > 1
    plan = physical_plan(partial_groups)
    assert (
        plan.count("rangepartitioning") == 1
        and "hashpartitioning(first_bytes" not in plan
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    with patch.object(F, "sha2", lambda *_: F.lit("the same")):
        actual = rows(
            find_exact_duplicates(documents(spark, TEXTS)),
            "doc_id",
            "keep_id",
            "group_size",
        )
    assert actual == [
        (doc_id, min(ids), len(ids))
        for doc_id, ids in enumerate(expected_duplicate_groups(TEXTS))
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
    ]
    docs = with_extra_columns(
        documents(spark, records), "content digest salt kept key row"
    )
    assert rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 4, False),
        (1, 1, 1, True),
        (1, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [(None, "b"), (1, "a"), (1, "c")]
