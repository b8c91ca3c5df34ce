from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from footfall.sources import VersionedTable, load_table, save_table
from footfall.sources.pruning import build_key_range_filter
from footfall.sources.scratch import new_scratch_path, shared_folder
from footfall.sources.versioned import NULL_PARTITION
from tests.support import at, make_df, rows, stopping_before_commit

DAY_1 = date(2025, 10, 1)
DAY_2 = date(2025, 10, 2)


@pytest.fixture
def sample(spark):
    return make_df(spark, "code string, n bigint", [("007", 1), ("007", 1), (None, 2)])


def test_round_trip_preserves_column_order_types_and_duplicates(
    spark, sample, tmp_path
):
    save_table(sample, tmp_path, "sample", partition_by=["code"])
    loaded = load_table(spark, tmp_path, "sample")
    assert (tmp_path / "sample.parquet" / "code=007").is_dir()
    assert (loaded.dtypes, rows(loaded)) == (sample.dtypes, rows(sample))


def test_saving_to_existing_table_requires_append_or_overwrite_mode(
    spark, sample, tmp_path
):
    save_table(sample, tmp_path, "sample", ["code"])
    with pytest.raises(AnalysisException, match="already exists"):
        save_table(sample.limit(1), tmp_path, "sample", ["code"])
    with pytest.raises(ValueError, match="partitioned by"):
        save_table(sample, tmp_path, "sample", ["n"], mode="append")
    assert load_table(spark, tmp_path, "sample").count() == 3

    save_table(sample, tmp_path, "sample", ["code"], mode="append")
    assert load_table(spark, tmp_path, "sample").count() == 6
    save_table(sample.limit(0), tmp_path, "sample", ["n"], mode="overwrite")
    assert load_table(spark, tmp_path, "sample").dtypes == sample.dtypes
    assert load_table(spark, tmp_path, "sample").count() == 0


def test_table_can_be_overwritten_with_subset_of_itself(spark, sample, tmp_path):
    save_table(sample, tmp_path, "sample", ["code"], mode="overwrite")
    subset = load_table(spark, tmp_path, "sample").filter("n = 2")
    save_table(subset, tmp_path, "sample", mode="overwrite")
    assert rows(load_table(spark, tmp_path, "sample")) == [(None, 2)]


def test_failed_overwrite_preserves_existing_table(spark, sample, tmp_path):
    save_table(sample, tmp_path, "sample")
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('stopped midway'), id) AS n"
    )
    with pytest.raises(Exception, match="stopped midway"):
        save_table(failing_df, tmp_path, "sample", mode="overwrite")
    assert rows(load_table(spark, tmp_path, "sample")) == rows(sample)


def test_key_range_filter_matches_all_batch_keys_with_few_false_positives(spark):
    keys = [
        None,
        -(2**63),
        2**63 - 1,
        7,
        *range(5_000, 5_300),
        *range(90_000, 90_300, 3),
    ]
    batch = make_df(spark, "id bigint", [(key,) for key in keys])
    range_filter = build_key_range_filter(batch, "id")
    assert batch.filter(range_filter).count() == len(keys)
    assert spark.range(100_000).filter(range_filter).count() <= 601


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="requests"):
        load_table(spark, tmp_path, "requests")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestVersionedTable:
    @pytest.fixture
    def dated(self, spark):
        def make_dated_df(*records):
            data = [
                (key, value, at(days=day - 1) if day else None)
                for key, value, day in records
            ]
            df = make_df(spark, "key int, value string, ts timestamp_ntz", data)
            return df.selectExpr("key", "value", "date(ts) AS day")

        return make_dated_df

    @pytest.fixture
    def reopen(self, spark, tmp_path, dated):
        def open_table():
            return VersionedTable(spark, tmp_path / "t", "day")

        open_table().append(
            dated((1, "a", 1), (2, "b", 2), (3, "c", None)), {"batch": 1}
        )
        return open_table

    def test_upsert_rewrites_only_affected_partitions(self, reopen, dated):
        unaffected_files = reopen().read(["2025-10-02"]).inputFiles()
        reopen().upsert(dated((1, "new", 1), (4, "d", None)), ["key"])
        assert rows(reopen().read()) == [
            (1, "new", DAY_1),
            (2, "b", DAY_2),
            (3, "c", None),
            (4, "d", None),
        ]
        assert reopen().read(["2025-10-02"]).inputFiles() == unaffected_files
        assert reopen().notes == {"batch": 1}
        replaced = [folder.rpartition("/")[2] for folder in reopen().unused_folders()]
        assert replaced == ["day=2025-10-01", f"day={NULL_PARTITION}"]

    def test_append_new_skips_commit_when_all_keys_exist(self, reopen, dated):
        for _ in range(2):
            reopen().append_new(
                dated((1, "again", 1), (3, "again", None), (5, "e", 1)), ["key"]
            )
        assert rows(reopen().read(), "value") == [("a",), ("b",), ("c",), ("e",)]
        assert reopen().version == 2

    def test_failure_before_commit_preserves_rows_and_metadata(self, reopen, dated):
        before = rows(reopen().read())
        with stopping_before_commit("t"):
            reopen().replace(dated((9, "z", 1)), {"batch": 2})
        assert (rows(reopen().read()), reopen().notes) == (before, {"batch": 1})
        assert len(reopen().unused_folders()) == 1

    def test_rejects_commit_from_stale_writer(self, reopen, dated):
        stale_writer = reopen()
        reopen().append(dated((4, "d", 1)))
        with pytest.raises(FileExistsError):
            stale_writer.replace(dated((9, "z", 1)))
        assert reopen().read().count() == 4

    def test_append_rejects_schema_mismatch(self, reopen, dated):
        with pytest.raises(ValueError, match="columns"):
            reopen().append(dated((4, "d", 1)).drop("value"))

    def test_rejects_string_partition_column(self, spark, dated, tmp_path):
        with pytest.raises(TypeError, match="date or an integer"):
            VersionedTable(spark, tmp_path, "value").append(dated((1, "a/b", 1)))

    def test_compaction_preserves_rows_and_reduces_file_count(self, reopen, dated):
        reopen().append(dated((4, "d", 1)))
        before = reopen().read()
        reopen().compact()
        assert rows(reopen().read()) == rows(before)
        assert len(reopen().read().inputFiles()) == len(before.inputFiles()) - 1

    def test_replace_with_empty_df_preserves_schema(
        self, spark, reopen, dated, tmp_path
    ):
        reopen().replace(dated())
        assert load_table(spark, tmp_path, "t").dtypes == dated().dtypes
        assert load_table(spark, tmp_path, "t").count() == 0
