"""Tests for stored tables, table loading and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starshelf.sources import files, layers, outputs, reports
from starshelf.sources.outputs import StoredTable
from starshelf.sources.scratch import (
    materialize,
    persisted,
    release,
    get_checkpoint_dir,
    replace_stage,
    temporary_tables,
)
from starshelf.sources.tables import load_validated, create_local_df
from tests.compare import assert_rows


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


def counts(spark, *rows):
    return create_local_df(spark, rows, "key string, n bigint")


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_replace_preserves_existing_readers_and_unrelated_files(spark, stored):
    original_df = stored.replace(counts(spark, ("a", 1)))
    unrelated_file = Path(stored.location) / "notes.txt"
    unrelated_file.write_text("keep me")
    stored.replace(counts(spark, ("b", 2)))
    assert_rows(stored.read(), [("b", 2)])
    assert_rows(spark.read.parquet(*stored.current_folders()), [("b", 2)])
    assert_rows(original_df, [("a", 1)])
    assert unrelated_file.read_text() == "keep me"


def test_failed_write_leaves_table_unchanged(spark, stored):
    failing_df = spark.range(8).select(
        lit("a").alias("key"), (8 % (col("id") - 7)).alias("n")
    )
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(counts(spark, ("a", 1)))
    for write in (stored.replace, lambda rows: stored.upsert(rows, ["key"], 0)):
        with pytest.raises(Exception, match="BY_ZERO"):
            write(failing_df)
    assert_rows(stored.read(), [("a", 1)])
    assert not stored.includes(0)


@pytest.mark.parametrize(
    "batches", [[0, 0, 1, 0, 1], ["tue", "tue", "mon", "tue", "mon"]]
)
def test_append_is_idempotent_per_batch_id(spark, stored, batches):
    for batch_id in batches:
        stored.append(counts(spark, ("a", 1)), batch_id)
    assert_rows(stored.read(), [("a", 1)] * 2)


def test_appended_batches_are_compacted(spark, stored, monkeypatch):
    monkeypatch.setattr(outputs, "WRITES_PER_CONSOLIDATION", 2)
    for batch_id in range(5):
        stored.append(counts(spark, ("a", batch_id)), batch_id)
    assert_rows(stored.read(), [("a", batch_id) for batch_id in range(5)])
    assert len(stored.current_folders()) == 2


def test_conflicting_upsert_fails_without_overwriting_concurrent_commit(spark, stored):
    def combine_with_concurrent_write(rows):
        stored.upsert(counts(spark, ("b", 1)), ["key"], "other")
        return summed(rows)

    stored.replace(counts(spark, ("a", 1)))
    with pytest.raises(Exception, match="already exists"):
        stored.upsert(
            counts(spark, ("a", 1)), ["key"], "mine", combine_with_concurrent_write
        )
    assert_rows(stored.read(), [("a", 1), ("b", 1)])


def test_upsert_keeps_latest_row_per_key(spark, stored):
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), (None, 2), ("c", 2)],
        [],
        [("a", 3)],
    ]
    for batch_id, rows in enumerate(batches):
        stored.upsert(counts(spark, *rows), ["key"], batch_id)
    assert_rows(stored.read(), [("a", 3), ("b", 1), ("c", 2), (None, 2)])


def test_aggregating_upsert_writes_only_changed_rows_and_survives_compaction(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(outputs, "WRITES_PER_CONSOLIDATION", 3)
    stored.replace(counts(spark, ("untouched", 7), ("a", 10)))
    for batch_id in (0, 1, 1, 2, 2, 3):
        stored.upsert(counts(spark, ("a", 1), (None, 2)), ["key"], batch_id, summed)
    assert_rows(stored.read(), [("untouched", 7), ("a", 14), (None, 8)])
    _, delta_dir = stored.current_folders()
    assert_rows(
        spark.read.parquet(delta_dir).select("key", "n"), [("a", 14), (None, 8)]
    )


def make_large_counts_df(spark):
    return spark.range(200_000).select(
        col("id").cast("string").alias("key"), col("id").alias("n")
    )


def test_small_batches_are_compacted_without_rewriting_base(spark, stored):
    stored.replace(make_large_counts_df(spark), ["key"])
    (base_dir,) = stored.current_folders()
    for batch_id in range(outputs.WRITES_PER_CONSOLIDATION):
        stored.upsert(
            counts(spark, ("7", batch_id), (f"new {batch_id}", 1)), ["key"], batch_id
        )
    assert stored.current_folders()[:-1] == [base_dir]
    assert stored.read().count() == 200_016
    assert_rows(stored.read().filter("key = '7'"), [("7", 15)])


@pytest.mark.parametrize("written_by", [["key"], []])
def test_lookup_pushes_down_bucket_filter(spark, stored, monkeypatch, written_by):
    monkeypatch.setattr(layers, "SMALL_TABLE_BYTES", 0)
    stored.replace(make_large_counts_df(spark), written_by)
    stored.upsert(counts(spark, ("7", 1), (None, 2)), ["key"], 0, summed)
    matched_df = stored.lookup(
        counts(spark, *[(key, 0) for key in [None, "absent", *map(str, range(40))]]),
        ["key"],
    )
    assert_rows(matched_df, [(None, 2), *[(str(n), n + (n == 7)) for n in range(40)]])
    assert (
        "PushedFilters: [Or(IsNull(_bucket),In(_bucket"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert stored.lookup(counts(spark), ["key"]).isEmpty()


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_every_row_is_either_stored_or_rejected(spark, stored, limit):
    rejected_df = stored.replace_sifted(
        spark.range(4).withColumn("note", lit("x")), col("id") < limit, ["id"]
    )
    assert_rows(stored.read(), [(n,) for n in range(limit)])
    assert_rows(rejected_df, [(n, "x") for n in range(limit, 4)])


def test_load_validated_converts_vectors_and_rejects_schema_mismatch(spark, stored):
    df = create_local_df(
        spark, [(1, [0.5, 2.0], 4)], "row_id int, features array<double>, overall int"
    )
    stored.replace(df.withColumn("features", array_to_vector("features")))
    assert_rows(
        load_validated(spark, stored.location, "ml_features_train"),
        [(1, [0.5, 2.0], 4.0)],
    )
    with pytest.raises(ValueError, match="lacks asin"):
        load_validated(spark, stored.location, "products")


def test_summary_over_row_limit_raises_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_SUMMARY_ROWS", 2)
    assert reports.save_result(spark.range(2), tmp_path, "job").count() == 2
    with pytest.raises(ValueError, match="belongs in a table"):
        reports.save_result(spark.range(3), tmp_path, "job")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_only_superseded_stages_are_deleted(spark, stored):
    table_df = stored.replace(spark.range(3))
    stage_df = materialize(spark.range(3))
    paths = stage_df.inputFiles()
    next_stage_df = replace_stage(stage_df, stage_df.filter("id > 0"))
    release(table_df, next_stage_df.select("id"))
    assert not any(files.exists(spark, path) for path in paths)
    assert (table_df.count(), next_stage_df.count()) == (3, 2)


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as store:
        paths = store(spark.range(3)).inputFiles()
        assert paths and all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_persisted_does_not_unpersist_already_cached_df(spark):
    df = spark.range(3)
    with persisted(df):
        with persisted(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
