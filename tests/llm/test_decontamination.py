from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import window_index
from footfall.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import documents, random_text, with_extra_columns, tokenize
from tests.support import make_df, physical_plan, rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        size = min(len(item_words), window_size)
        windows = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("bytes_per_pass", [10**6, 70])
def test_matches_brute_force_in_single_and_multiple_passes(spark, bytes_per_pass):
    rng = Random(4)

    def generate_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i % 12, generate_text(3, 9)) for i in range(14)] + [
        (None, "b 7"),
        (20, None),
        (21, "?!"),
    ]
    texts = [None, "", *[generate_text(0, 80) for _ in range(150)]]
    result = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items * 2),
        4,
        bytes_per_pass=bytes_per_pass,
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_matches():
    def colliding_hash(codes, starts, lengths, seed):
        return np.array(
            [codes[start : start + n].sum() for start, n in zip(starts, lengths)],
            np.uint64,
        )

    with patch.object(window_index, "_hash_windows", colliding_hash):
        index = window_index.build_window_index(pa.array([1]), pa.array(["a b c"]), 3)
        _, _, item_ids = window_index.scan_texts(index, pa.array(["c b a", "a b c"]))
    assert item_ids.to_pylist() == [[], [1]]


def test_drops_documents_with_at_least_five_percent_overlap_without_shuffle(spark):
    item_text = random_text(1, 13)
    texts = [f"{random_text(2, n)} {item_text}" for n in (247, 248, 300_000)] + [
        (None, None),
        (None, None),
    ]
    docs = with_extra_columns(documents(spark, texts), "contaminated row doc pieces")
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, item_text)])
    assert rows(find_contamination(docs, benchmark), "n_hit") == [
        (0,),
        (0,),
        (13,),
        (13,),
        (13,),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and "Exchange" not in physical_plan(
        clean_docs
    )
    assert rows(clean_docs, "doc_id") == [(None,), (None,), (1,), (2,)]


def test_removes_spans_by_character_offset(spark):
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(1, "two three"), (2, "three four"), (3, "six")]
    )
    cases = {
        "🔑é One TWO, three-four; five (six)": "🔑é One ; five ()",
        "six six": "",
        "sixty two": "sixty two",
        "": "",
        None: None,
    }
    result = remove_contaminated_spans(
        with_extra_columns(documents(spark, list(cases)), "spans"), benchmark
    )
    assert rows(result, "doc_id", "text") == list(enumerate(cases.values()))
