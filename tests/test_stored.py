"""Tests for persisted tables, file helpers and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fillrate.errors import MissingInputError
from fillrate.sources.stored import (
    BatchTable,
    MonthlyTable,
    UpsertTable,
    keep_latest_by,
)
from fillrate.toolkit import files
from fillrate.toolkit.scratch import materialize, get_checkpoint_dir
from tests.builders import FEB, JAN, MAR, column

KEY_VALUE_SCHEMA = "key STRING, n BIGINT"


def test_monthly_partitions_are_overwritten_independently_even_with_no_rows(
    spark, build, tmp_path
):
    schema = "n INT, batch_month DATE"
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(build.table(schema))
    assert table.read().collect() == []
    table.replace(build.table(schema, (1, JAN), (2, FEB), (3, MAR)))
    table.replace(build.table(schema, (20, FEB)), [FEB, MAR])
    assert sorted(table.read().collect()) == [(1, JAN), (20, FEB)]


def test_batch_retry_overwrites_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.write(spark.range(5), 0)
    table.write(spark.range(2), 0)
    spark.range(7).write.parquet(str(tmp_path / "batch=1"))
    assert sorted(column("id", table.read())) == [0, 1]


def test_upsert_keeps_latest_record_per_key(spark, build, tmp_path):
    table = UpsertTable(spark, str(tmp_path), keep_latest_by("key"), snapshot_every=2)
    for batch_id, rows in enumerate(
        [[("a", 9), ("b", 1)], [("a", 2)], [], [("b", 0), ("c", 3)]]
    ):
        table.upsert(build.table(KEY_VALUE_SCHEMA, *rows), batch_id)
    assert sorted(table.read().collect()) == [("a", 2), ("b", 0), ("c", 3)]
    assert sorted(table.read(through=1).collect()) == [("a", 2), ("b", 1)]
    assert table.read(keys=build.table("key STRING", ("b",))).collect() == [("b", 0)]


def test_sums_count_each_batch_once_across_snapshots_and_retries(
    spark, build, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, str(tmp_path), sum_by_key, snapshot_every=2)
    for batch_id in range(5):
        table.upsert(build.table(KEY_VALUE_SCHEMA, ("a", 777)), batch_id)
        table.upsert(build.table(KEY_VALUE_SCHEMA, ("a", 10**batch_id)), batch_id)
    assert table.read().collect() == [("a", 11111)]
    assert files.list_subfolders(spark, str(tmp_path / "snapshots")) == [
        "batch=1",
        "batch=3",
    ]


def test_writer_expires_only_its_own_superseded_changes_and_snapshots(
    spark, build, tmp_path
):
    def upsert_with_new_writer(batch_ids):
        table = UpsertTable(
            spark, str(tmp_path), keep_latest_by("key"), snapshot_every=2
        )
        for batch_id in batch_ids:
            table.upsert(
                build.table(
                    KEY_VALUE_SCHEMA, ("a", batch_id), (f"only {batch_id}", batch_id)
                ),
                batch_id,
            )
        return table

    upsert_with_new_writer([0])
    table = upsert_with_new_writer(range(1, 8))
    assert dict(table.read().collect()) == {"a": 7} | {f"only {n}": n for n in range(8)}
    subdirs = ("changes", "snapshots")
    retained_batches = {
        name: BatchTable(spark, str(tmp_path / name)).batches() for name in subdirs
    }
    assert retained_batches == {"changes": [0, 4, 5, 6, 7], "snapshots": [3, 5]}


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), keep_latest_by("id"), snapshot_every=2)
    for batch_id, num_rows in enumerate([50_000, 1, 1, 1, 1]):
        table.upsert(spark.range(num_rows), batch_id)
    assert files.list_subfolders(spark, str(tmp_path / "snapshots")) == ["batch=1"]


def test_write_json_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "deep" / "report.json")
    files.write_json(spark, path, {"long": "x" * 100})
    files.write_json(
        spark, path, {"name": "\N{PILL}", "month": JAN, "nested": [{"a": None}]}
    )
    assert files.read_json(spark, path) == {
        "name": "\N{PILL}",
        "month": "2025-01-01",
        "nested": [{"a": None}],
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_dir(spark) in path for path in materialized_df.inputFiles()
    )


def make_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession, since a real session's master and checkpoint config are fixed."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_comes_from_config_and_is_optional_only_in_local_mode():
    assert (
        get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", None))
