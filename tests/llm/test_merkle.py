"""Test the Merkle manifest against an in-memory reference tree built level by level."""

import hashlib
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.sql import functions as F

from footfall.llm.merkle import (
    audit_copy,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    verify_copy,
)
from tests.llm.support import random_text, with_extra_columns
from tests.support import make_df, physical_plan, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
LEAVES_SCHEMA = "lang string, doc_id bigint, leaf string"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(fields) -> str:
    return sha256(
        *["-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields]
    )


def reference_tree(level: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof (its left and right siblings at each level)."""
    proofs, width = [[] for _ in level], 1
    while len(level) > 1:
        groups = list(batched(level, fan_out))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // width, fan_out)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        level, width = [sha256(*group) for group in groups], width * fan_out
    return level[0], proofs


def reference_manifest(leaves: list[tuple], fan_out: int = 2) -> list[tuple]:
    """Return each (``lang``, ``doc_id``, ``leaf``) row with its subroot, root and proof appended."""
    groups = defaultdict(list)
    for row in sorted(
        leaves, key=lambda row: [(value is not None, value) for value in row]
    ):
        groups[row[0]].append(row)
    trees = [
        reference_tree([leaf or "" for *_, leaf in group], fan_out)
        for group in groups.values()
    ]
    root, upper_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (*row, subroot, root, lower_proof + upper_proof)
        for group, (subroot, lower_proofs), upper_proof in zip(
            groups.values(), trees, upper_proofs
        )
        for row, lower_proof in zip(group, lower_proofs)
    ]


def serialize_manifest(manifest) -> list[str]:
    return sorted(
        str((*row[:-1], [tuple(step) for step in row[-1]])) for row in manifest
    )


@pytest.mark.parametrize(("fan_out", "block_levels"), [(2, 8), (2, 2), (3, 2)])
def test_manifest_matches_reference_tree(spark, as_if_large, fan_out, block_levels):
    sizes = {None: 5, "": 1, "de": 2, "en": 130, "fr": 16, "zz": 17, "￿": 3, "🔑": 9}
    leaves = [
        (lang, 7 * n - 50, f"{lang}-{n}") for lang in sizes for n in range(sizes[lang])
    ]
    manifest = build_manifest(
        make_df(spark, LEAVES_SCHEMA, leaves).repartition(3),
        fan_out=fan_out,
        block_levels=block_levels,
    )
    assert "Join" not in physical_plan(manifest)
    assert serialize_manifest(manifest.collect()) == serialize_manifest(
        reference_manifest(leaves, fan_out)
    )
    assert manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


def test_single_leaf_is_root(spark):
    manifest = build_manifest(make_df(spark, LEAVES_SCHEMA, [("en", 1, "abc")]))
    assert rows(manifest) == [("en", 1, "abc", "abc", "abc", [])]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    leaves = [
        ("en", None, "b"),
        ("en", 1, "z"),
        ("en", 1, "a"),
        ("en", 1, "a"),
        (None, 2, None),
    ]
    manifest = build_manifest(
        with_extra_columns(
            make_df(spark, LEAVES_SCHEMA, leaves), "root rank node tree n"
        )
    )
    assert manifest.columns[3:-3] == ["rank", "node", "tree", "n", "a.b c"]
    result = manifest.select(
        "lang", "doc_id", "leaf", "subroot", "root", "proof"
    ).collect()
    assert serialize_manifest(result) == serialize_manifest(reference_manifest(leaves))


def test_leaf_digest_length_prefixes_fields_and_marks_nulls(spark):
    long_text = random_text(1, 200_000)
    docs = [
        (1, None, "", 0, "é🔑"),
        (1, "", None, 0, "é🔑"),
        (-2, "-", "1:", None, long_text),
    ]
    digests = make_df(spark, DOCUMENTS_SCHEMA, docs).select(leaf_digest())
    assert rows(digests) == sorted((reference_leaf_hash(doc),) for doc in docs)
    assert reference_leaf_hash(docs[0]) == sha256("1:1", "-", "0:", "1:0", "6:é🔑")


def test_audit_detects_changed_and_missing_rows(spark):
    docs = [(n, "web", "en", 4, f"text {n}") for n in range(5)] + [
        (4, "web", None, 1, "twin")
    ]
    # Deliberately modify document 1 and omit document 2.
    copy_rows = [
        docs[0],
        (1, "web", "en", 4, "text 1!"),
        *docs[3:],
        docs[3],
        (9, "web", "en", 0, ""),
    ]
    original_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, docs), "leaf id group shown"
    )
    audit_df = audit_copy(original_df, make_df(spark, DOCUMENTS_SCHEMA, copy_rows))
    assert rows(audit_df, "doc_id", "verified", F.isnull("folded_root")) == [
        (0, True, False),
        (1, False, False),
        (2, False, True),
        (3, True, False),
        (4, True, False),
        (4, True, False),
    ]


def build_manifest_from_docs(spark, docs: list[tuple]):
    leaves = make_df(spark, DOCUMENTS_SCHEMA, docs).select(
        "lang", "doc_id", leaf_digest().alias("leaf")
    )
    return build_manifest(leaves)


def test_verifies_copy_using_only_stored_manifest(spark, tmp_path):
    docs = [(n, "web", "en", 4, f"text {n}") for n in (0, 1, 2, 3, 4, 4)]
    docs += [(None, None, None, None, None), (5, "", "de", 0, random_text(2, 100_000))]
    build_manifest_from_docs(spark, docs).write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    # Deliberately modify document 1, omit 2, duplicate 3 and add 9.
    copy_docs = [
        docs[0],
        (1, "web", "en", 4, "text 1!"),
        *docs[3:],
        docs[3],
        (9, "web", "en", 0, ""),
    ]
    copy_docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, copy_docs), "id leaf place is_row status"
    )
    assert rows(
        verify_copy(copy_docs, manifest.union(manifest), manifest.first().root)
    ) == [
        (None, 1, 1, 1, "intact"),
        (0, 1, 1, 1, "intact"),
        (1, 1, 1, 0, "changed"),
        (2, 1, 0, 0, "missing"),
        (3, 1, 2, 1, "unlisted"),
        (4, 2, 2, 2, "intact"),
        (5, 1, 1, 1, "intact"),
        (9, 0, 1, 0, "unlisted"),
    ]
    assert set(rows(verify_copy(copy_docs, manifest, sha256("other")), "status")) == {
        ("unlisted",)
    }
    assert (
        verify_copy(copy_docs.limit(0), manifest.limit(0), sha256("")).collect() == []
    )


def test_rejects_forged_manifest_entries(spark):
    # Two synthetic forgeries: one reuses a valid proof, the other uses a hash embedded in a text.
    injected_doc = (7, "web", "en", 0, "never listed")
    doc_with_hash = (1, "web", "en", 0, reference_leaf_hash(injected_doc))
    manifest = build_manifest_from_docs(spark, [doc_with_hash])
    root = manifest.first().root
    reused_proof_df = manifest.withColumns(
        {"doc_id": F.lit(7), "leaf": F.lit(reference_leaf_hash(injected_doc))}
    )
    forged_step = F.struct(
        F.lit("1:13:web2:en1:064:").alias("before"), F.lit("").alias("after")
    )
    forged_proof_df = reused_proof_df.withColumn("proof", F.array(forged_step))
    assert rows(
        forged_proof_df, compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ) == [(root,)]

    copy_df = make_df(spark, DOCUMENTS_SCHEMA, [doc_with_hash, injected_doc])
    result = verify_copy(
        copy_df, manifest.union(reused_proof_df).union(forged_proof_df), root
    )
    assert rows(result, "doc_id", "status") == [(1, "intact"), (7, "unlisted")]


def test_audit_of_empty_table_is_empty(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert audit_copy(empty_df, empty_df).collect() == []
