from itertools import pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.line_dedup import remove_repeated_blocks
from footfall.llm.patience_diff import align, find_common_blocks
from footfall.llm.queries import unrepeated_texts
from tests.llm.support import documents, random_text, with_extra_columns, write_corpus
from tests.support import rows

A, B, C, D, E = (random_text(seed, 20) for seed in range(5))


def cut(spark, docs: list[list[str]], **options) -> list[list[str]]:
    result = remove_repeated_blocks(
        documents(spark, ["\n".join(doc) for doc in docs]), **options
    )
    return [text.splitlines() for _, text in rows(result, "doc_id", "text")]


@settings(deadline=None)
@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_matches_equal_lines_in_order(old, new):
    matches = align(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))
    assert len(align(old, old)) == len(old)


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert find_common_blocks("xxxxAB", "ABxxxx") == [range(0, 2)]
    assert find_common_blocks("1AxxB2C", "CAxxB3") == [range(1, 5)]


def test_removes_blocks_seen_in_earlier_documents(spark):
    cases = [
        ([A, "Yes.", B, "No.", C], [A, "Yes.", B, "No.", C]),
        ([A, "Yes.", B, "No.", C], []),
        (["Yes.", D, "No.", D], ["Yes.", D, "No.", D]),
        ([E, "", f" {A}\r", "", "Yes.", "", "new"], [E, "", "", "new"]),
        ([C, "own", A, "more", A, "Yes."], ["own", "more"]),
        ([D, B, f"{C} changed", A.upper()], [f"{C} changed", A.upper()]),
    ]
    assert cut(spark, [doc for doc, _ in cases]) == [expected for _, expected in cases]


def test_block_removal_matches_brute_force(spark):
    rng = Random(9)
    lines = [random_text(n, rng.choice([1, 1, 2, 3, 9])) for n in range(150)]
    docs = [rng.choices(lines, k=12)]
    for _ in range(120):
        source, start = rng.choice(docs), rng.randrange(8)
        excerpt = source[start : start + rng.randint(1, 30)]
        docs.append(
            rng.choices(lines, k=2)
            + excerpt * rng.randint(1, 2)
            + rng.choices(lines, k=2)
        )

    seen, expected = set(), []
    for doc in docs:
        spans = [
            range(i, j) for j in range(len(doc) + 1) for i in range(max(0, j - 16), j)
        ]
        blocks = {span: tuple(doc[span.start : span.stop]) for span in spans}
        blocks = {
            span: block
            for span, block in blocks.items()
            if len(" ".join(block).split()) >= 8
        }
        removed_indices = {
            n for span, block in blocks.items() if block in seen for n in span
        }
        expected.append(
            [line for n, line in enumerate(doc) if n not in removed_indices]
        )
        seen |= set(blocks.values())
    assert cut(spark, docs) == expected


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = [random_text(n, 2) for n in range(30)]
    docs = [[f"own {n}", *passage] for n in range(2_000)] + [[A], [A]]
    assert cut(spark, docs) == [docs[0], *[doc[:1] for doc in docs[1:-1]], []]
    assert cut(spark, docs[-50:], max_occurrences=10, min_passage_words=61) == [
        *docs[-50:-1],
        [],
    ]


def test_frequent_and_short_lines_are_removed_only_by_alignment(
    spark, sample_corpus, tmp_path
):
    """``A`` appears in 150 distinct texts. ``E`` appears as often, but only in exact duplicates."""
    cases = [([f"own {n}", A], [f"own {n}", A]) for n in range(150)]
    cases += [([E], [E]), *[([E], [])] * 150]
    cases += [
        ([A, B, "one", "Yes.", "two", C], [A, B, "one", "Yes.", "two", C]),
        (["new", A, B], ["new"]),
        ([B, "three", "Yes.", "four", "five", C], ["three", "four", "five"]),
        ([A, "six", C], [A, "six"]),
    ]
    records = [
        {"doc_id": n, "text": "\n".join(doc)} for n, (doc, _) in enumerate(cases)
    ]
    result = unrepeated_texts(
        spark, write_corpus(tmp_path, sample_corpus, documents=records)
    )
    texts = [text.splitlines() for _, text in rows(result, "doc_id", "text")]
    assert texts == [expected for _, expected in cases]


def test_long_document_is_not_replicated_to_documents_sharing_its_header_and_footer(
    spark,
):
    long_doc = [A, *(f"line {n}" for n in range(16_000)), B]
    docs = [long_doc, *([A, f"own {n}", B] for n in range(16_000))]
    assert cut(spark, docs, max_occurrences=10**6) == [
        long_doc,
        *(doc[1:2] for doc in docs[1:]),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_doc = [random_text(n, 8) for n in range(100, 20_100)]
    reversed_text = "\n".join([*long_doc[::-1], "end"])
    records = [
        (1, A),
        (1, A),
        (1, B),
        (2, A),
        (2, A),
        (None, A),
        (3, None),
        (4, ""),
        (5, "\n \n"),
    ]
    docs = documents(spark, [*records, (6, "\n".join(long_doc)), (7, reversed_text)])
    result = remove_repeated_blocks(
        with_extra_columns(docs, "doc row lines removed n_removed_lines")
    )
    assert result.columns[2:] == [
        "doc",
        "row",
        "lines",
        "removed",
        "a.b c",
        "n_removed_lines",
    ]
    assert rows(result, "doc_id", "n_removed_lines", "text") == [
        (None, 0, A),
        *[(1, 0, text) for text in sorted([A, A, B])],
        *[(2, 1, "")] * 2,
        (3, 0, None),
        (4, 0, ""),
        (5, 0, "\n \n"),
        (6, 0, "\n".join(long_doc)),
        (7, 20_000, "end"),
    ]
