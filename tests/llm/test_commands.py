"""Tests for the corpus release commands. All credentials and conversations are synthetic."""

import pytest

from footfall.llm.commands import main
from footfall.sources import load_table, save_table
from tests.llm.test_merkle import (
    DOCUMENTS_SCHEMA,
    reference_leaf_hash,
    reference_manifest,
)
from tests.llm.test_prefix_trie import TURNS_SCHEMA
from tests.support import make_df, rows, read_stored_text

DOCS = [
    (1, "web", "en", 13, "token=hunter2"),
    (2, "web", "de", 9, "Hallo"),
    (3, *[None] * 4),
]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def corpus(spark, tmp_path):
    save_table(make_df(spark, DOCUMENTS_SCHEMA, DOCS), tmp_path / "corpus", "documents")
    return tmp_path / "corpus"


def test_output_contains_no_credentials(spark, run, corpus, tmp_path):
    output_dir = tmp_path / "output"
    key_file = tmp_path / "key"
    key_file.write_text("made-up key\n")
    run("list-secrets", corpus, output_dir, key_file)
    run("mask-secrets", corpus, output_dir)
    inventory = load_table(spark, output_dir, "secret_inventory")
    assert rows(inventory, "kind", "first_doc_id") == [("assign", 1)]
    masked = rows(
        load_table(spark, output_dir, "documents"), "doc_id", "text", "n_chars"
    )
    assert masked == [(1, "token=<secret>", 14), (2, "Hallo", 9), (3, None, None)]
    assert "hunter2" not in read_stored_text(output_dir)


def test_verify_accepts_only_complete_unmodified_corpus(
    spark, run, corpus, tmp_path, capsys
):
    run("publish-manifest", corpus, corpus)
    root_hash = capsys.readouterr().out.strip()
    assert (
        root_hash
        == reference_manifest(
            [(doc[2], doc[0], reference_leaf_hash(doc)) for doc in DOCS]
        )[0][4]
    )
    run("verify", corpus, corpus, root_hash, tmp_path)

    tampered_dir = tmp_path / "copy"
    for name in ("documents", "manifest"):
        save_table(
            load_table(spark, corpus, name).filter("doc_id <> 2"), tampered_dir, name
        )
    with pytest.raises(SystemExit, match="differ"):
        run("verify", tampered_dir, corpus, root_hash, tmp_path)
    mismatches = load_table(spark, tmp_path, "manifest_faults")
    assert rows(mismatches, "doc_id", "status") == [(2, "missing")]
    with pytest.raises(SystemExit, match="both"):
        run("verify", tampered_dir, tampered_dir, root_hash, tmp_path)


def test_store_trie_deduplicates_shared_prefix(spark, run, tmp_path):
    turns = [
        (1, 0, "user", "hello"),
        (2, 0, "user", "hello"),
        (2, 1, "assistant", "hi"),
    ]
    save_table(make_df(spark, TURNS_SCHEMA, turns), tmp_path, "conversations")
    run("store-trie", tmp_path, tmp_path)
    nodes = rows(
        load_table(spark, tmp_path, "trie_nodes"), "conv_id", "depth", "n_convs", "text"
    )
    assert nodes == [(1, 0, 2, None), (1, 1, 2, "hello"), (2, 2, 1, "hi")]
    assert rows(load_table(spark, tmp_path, "trie_ends")) == [(1, 1, 1), (2, 2, 2)]
