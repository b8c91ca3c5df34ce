"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage preserves its input schema except the
last, which adds a ``copy`` column (replacing any existing one). Extra columns are passed through,
and all stages support texts of any length and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import limit_arrow_batches
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.language_id import fit_language_model, filter_by_language
from footfall.llm.line_dedup import remove_repeated_blocks
from footfall.llm.mixing import mix_sources
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.queries import compute_document_sizes, compute_standard_mix_rates
from footfall.session import build_session
from footfall.sources import load_table, save_table
from footfall.sources.scratch import ScratchTable


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language learned from the corpus's ``lang`` labels.

    Drops texts that are null, empty, contain no letters or use a script unseen in any ``lang``.
    A null ``lang`` does not exclude a row, unless all labels are null and no language is learned.
    Classification uses only the text, so duplicate rows get the same result. Documents that tie
    between two languages are kept.
    """
    limit_arrow_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks already seen in an earlier document, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. All other rows, including null texts, are
    unchanged. Rows with the same id are not deduplicated against each other, and duplicate rows
    get the same result.
    """
    limit_arrow_batches(spark)
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    is_modified = F.col("n_removed_lines") > 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_modified, F.length("text")).otherwise(
            F.col("rest.n_chars")
        ),
    }
    return (
        remove_repeated_blocks(packed_df)
        .filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(
            [
                updated_columns.get(name, F.col("rest")[name]).alias(name)
                for name in docs.columns
            ]
        )
    )


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts that share 80% of their five-word shingles.

    Line deduplication removes the very overlap that identifies a near-duplicate, so modified
    documents are also clustered by their original text in ``documents``. Rows with a null id or no
    words are kept, and rows with the same id are kept or dropped together.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, uncut=load_table(spark, sf_dir, "documents"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages.

    Each row is evaluated on its own text. Null and empty texts are kept.
    """
    limit_arrow_batches(spark)
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample sources to the standard mix, numbering row repeats in ``copy``.

    A null source is treated as a separate source, and sources with no words are excluded. Null and
    empty texts are sampled like any other, and rows with the same id get the same number of copies.
    """
    return mix_sources(docs, compute_standard_mix_rates(compute_document_sizes(docs)))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the training mix.

    Each stage's output is materialized in the shared directory and freed once the next completes.
    """
    docs = load_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.free()
    return docs


def main() -> None:
    """Build the training mix from a directory of corpus tables and save it as ``training_mix``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="the folder in which to save the mix")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    save_table(run(spark, args.tables), args.output, "training_mix")


if __name__ == "__main__":
    main()
