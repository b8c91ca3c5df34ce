"""CLI commands for releasing a corpus: ``python -m footfall.llm --help``."""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.cli import add_subcommands, run_command
from footfall.llm import merkle, secret_scan
from footfall.llm.prefix_trie import build_trie, with_turns
from footfall.llm.queries import load_corpus_table
from footfall.sources import load_table, save_table

ARGUMENT_HELP = {
    "tables": "the folder of the corpus tables",
    "output": "the folder in which to save the results",
    "release": "the folder that holds the manifest",
    "root": "the published root, from a source that you trust",
    "key_file": "a file on this machine that holds the secret key of the fingerprints",
}


def list_secrets(spark: SparkSession, tables: str, output: str, key_file: str) -> None:
    """Save the fingerprint and location of each distinct credential in the documents."""
    docs = load_corpus_table(spark, tables, "documents")
    key = Path(key_file).read_bytes().strip()
    _save_and_reload(
        secret_scan.secret_inventory(docs, key), output, "secret_inventory"
    )


def mask_secrets(spark: SparkSession, tables: str, output: str) -> None:
    """Save the documents with their credentials masked."""
    masked = secret_scan.mask_secrets(load_corpus_table(spark, tables, "documents"))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    _save_and_reload(masked.withColumn("n_chars", n_chars), output, "documents")


def publish_manifest(spark: SparkSession, tables: str, release: str) -> None:
    """Save an inclusion proof for each document and print the Merkle root."""
    leaves = _compute_leaf_digests(load_table(spark, tables, "documents"))
    first_row = (
        _save_and_reload(merkle.build_manifest(leaves), release, "manifest")
        .select("root")
        .first()
    )
    if first_row is None:
        raise SystemExit("there are no documents, and so no root")
    print(first_row.root)


def verify(
    spark: SparkSession, tables: str, release: str, root: str, output: str
) -> None:
    """Verify the documents against a published Merkle root; save any mismatches and fail."""
    docs = load_table(spark, tables, "documents")
    verified = merkle.verify_copy(docs, load_table(spark, release, "manifest"), root)
    mismatches = _save_and_reload(
        verified.filter("status <> 'intact'"), output, "manifest_faults"
    )
    if n_mismatches := mismatches.count():
        raise SystemExit(
            f"{n_mismatches} documents differ from the manifest; see manifest_faults"
        )
    if merkle.compute_merkle_root(_compute_leaf_digests(docs)) != root:
        raise SystemExit("documents are missing from both the copy and its manifest")


def store_trie(spark: SparkSession, tables: str, output: str) -> None:
    """Save the conversations as a trie that stores each shared prefix once."""
    turns = load_corpus_table(spark, tables, "conversations")
    nodes, ends = build_trie(turns)
    _save_and_reload(with_turns(nodes, turns), output, "trie_nodes")
    _save_and_reload(ends, output, "trie_ends")


COMMANDS = (list_secrets, mask_secrets, publish_manifest, verify, store_trie)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on a folder of corpus tables."""
    parser = argparse.ArgumentParser(prog="footfall.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_subcommands(subparsers.add_parser, COMMANDS, ARGUMENT_HELP)
    run_command(parser, argv)


def _compute_leaf_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "lang", merkle.leaf_digest().alias("leaf"))


def _save_and_reload(df: DataFrame, folder: str, name: str) -> DataFrame:
    save_table(df, folder, name, mode="overwrite")
    return load_table(df.sparkSession, folder, name)
