from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.sources import load_table
from footfall.sources.scratch import materialize, shared_folder
from tests.llm.support import random_text, read_rows, with_extra_columns, write_corpus
from tests.support import rows


def test_each_stage_affects_only_its_target_rows(spark, sample_corpus, tmp_path):
    clean_texts = {n: random_text(n, 100) for n in range(40)}
    benchmark_text = random_text(50, 20)
    dirty_texts = {
        100: None,
        101: "",
        102: "12345 !!!",
        200: clean_texts[1],
        201: f"{random_text(51, 30)}\n{clean_texts[2]}",
        300: f"{clean_texts[3]} more",
        400: f"{random_text(52, 30)} {benchmark_text.upper()}",
        500: f"{random_text(53, 100_000)} {benchmark_text}",
    }
    records = [
        {
            "doc_id": n,
            "text": text,
            "lang": "aa" if n % 5 else None,
            "source": ["a", "b", None][n % 3],
        }
        for n, text in [*clean_texts.items(), *dirty_texts.items(), (7, clean_texts[7])]
    ] + [{"text": random_text(54, 50)}]
    benchmark = [{"item_id": 1, "text": benchmark_text}]
    corpus_dir = write_corpus(
        tmp_path, sample_corpus, documents=records, benchmark=benchmark
    )
    docs = with_extra_columns(
        load_table(spark, corpus_dir, "documents"),
        "score n_removed_lines rest kept rate",
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{100, 101, 102}, {200}, {300}, {400}], strict=True
    ):
        input_df, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        assert rows(docs, "doc_id") == [
            row for row in rows(input_df, "doc_id") if row[0] not in dropped_ids
        ]
    assert dict(rows(docs.filter("doc_id < 100"), "doc_id", "text")) == clean_texts
    assert rows(docs.filter("doc_id = 201"), "text", "n_chars") == [
        (random_text(51, 30), len(random_text(51, 30)))
    ]

    mixed_df = mix_stage(spark, docs, corpus_dir)
    assert mixed_df.columns == [*docs.columns, "copy"]
    is_small_source = F.col("source").isNotNull()
    assert (
        mixed_df.filter(is_small_source).count()
        == 2 * docs.filter(is_small_source).count()
    )


def test_cli_runs_pipeline_end_to_end(spark, data_dir, tmp_path, monkeypatch):
    corpus_dir = str(data_dir / "sf0.001")
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", corpus_dir, str(tmp_path)])
    corpus_pipeline.main()
    mixed_rows = load_table(spark, tmp_path, "training_mix").collect()
    texts = {row.doc_id: row.text for row in mixed_rows}
    assert (
        len(set(texts.values()))
        == len(texts)
        > 0.7 * len(read_rows(corpus_dir, "documents"))
    )
    assert {row.copy for row in mixed_rows} == {1, 2}


def test_empty_corpus_returns_empty_mix_and_cleans_up_intermediate_stages(
    spark, empty_corpus
):
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(scratch_dir.glob("stage-*"))
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert len(set(scratch_dir.glob("stage-*")) ^ existing_paths) == 1


def test_drops_near_duplicate_even_after_shared_lines_are_removed(
    spark, sample_corpus, tmp_path
):
    lines = [random_text(n, 30) for n in range(6)]
    texts = [lines, [*lines[:5], f"{lines[5]} edited"], [lines[0], random_text(9, 60)]]
    records = [{"doc_id": n, "text": "\n".join(text)} for n, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, sample_corpus, documents=records)
    line_dedup_df = corpus_pipeline.deduplicate_lines(
        spark, load_table(spark, corpus_dir, "documents"), corpus_dir
    )
    near_dedup_df = corpus_pipeline.deduplicate_near_copies(
        spark, materialize(line_dedup_df), corpus_dir
    )
    assert rows(near_dedup_df, "doc_id", "text") == [
        (0, records[0]["text"]),
        (2, random_text(9, 60)),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_edge_case_rows(
    spark, sample_corpus, tmp_path, name, stage
):
    texts = {1: None, 2: "", 3: " \n", None: random_text(1, 30), 4: random_text(2, 30)}
    records = [{"doc_id": n, "text": text} for n, text in texts.items()] * 2
    corpus_dir = write_corpus(tmp_path, sample_corpus, documents=records)
    docs = load_table(spark, corpus_dir, "documents")
    result = stage(spark, docs, corpus_dir)
    first_copy_df = (
        result.filter("copy = 1").drop("copy") if name == "source_mixing" else result
    )
    assert rows(first_copy_df) == rows(docs)
