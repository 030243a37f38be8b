"""Tests for output tables and shared storage."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import make_dataframe
from tests.compare import to_row_multiset
from topicweir.sinks import tables
from topicweir.sinks.tables import AppendTable, StagingTable, MergeTable, SnapshotTable
from topicweir.storage import (
    CHECKPOINT_DIR_KEY,
    Folder,
    ScratchSpace,
    resolve_output_folder,
    get_shared_folder,
)

TOTALS_SCHEMA = "k string, n bigint"


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def make_failing_df(spark):
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("lost halfway"))
    )
    return spark.range(100).select(lit("a").alias("k"), failing_col.alias("n"))


def test_append_is_idempotent_per_batch_id(spark, output):
    table = AppendTable(output, TOTALS_SCHEMA)
    assert table.read().count() == 0
    table.append(0, make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA))
    table.append(0, make_dataframe(spark, [("retry", 1)], TOTALS_SCHEMA))
    table.append(1, make_dataframe(spark, [("b", 2)], TOTALS_SCHEMA))
    assert to_row_multiset(AppendTable(output).read()) == Counter([("a", 1), ("b", 2)])


def test_failed_append_is_not_visible_to_table_or_parquet_readers(spark, output):
    table = AppendTable(output, TOTALS_SCHEMA)
    table.append(0, make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA))
    with pytest.raises(PySparkException, match="lost halfway"):
        table.append(1, make_failing_df(spark))
    assert not table.has(1)
    assert to_row_multiset(spark.read.parquet(output.path)) == Counter([("a", 1, 0)])


def test_append_if_any_skips_empty_batches(spark, output):
    table = AppendTable(output, TOTALS_SCHEMA)
    table.append_if_any(0, make_dataframe(spark, [], TOTALS_SCHEMA))
    table.append_if_any(1, make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA))
    assert table.numbers() == [1]


def test_staging_table_releases_only_its_own_batches(spark, output):
    df = make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA)
    StagingTable(output, TOTALS_SCHEMA).append(0, df)
    table = StagingTable(output, TOTALS_SCHEMA)
    table.append(1, df)
    assert table.numbers() == [0, 1]
    table.release()
    assert table.numbers() == [0]


def test_revised_batch_is_visible_to_parquet_readers(spark, output):
    table = AppendTable(output, TOTALS_SCHEMA)
    table.append(0, make_dataframe(spark, [("a", 1), ("b", 2)], TOTALS_SCHEMA))
    table.append(1, make_dataframe(spark, [("c", 3)], TOTALS_SCHEMA))
    table.revise(0, table.read([0]).filter("n > 1"))
    expected = Counter([("b", 2, 0), ("c", 3, 1)])
    assert (
        to_row_multiset(spark.read.parquet(output.path))
        == to_row_multiset(table.read_numbered([0, 1]))
        == expected
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        (file_path,) = scratch.table(spark.range(0, 3, 1, 1)).inputFiles()
        raise ZeroDivisionError
    assert not Folder(spark, file_path).exists()


def test_snapshot_table_reads_latest_version(spark, output):
    table = SnapshotTable(output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_dataframe(spark, [("old", 1)], TOTALS_SCHEMA), version=9)
    table.replace(make_dataframe(spark, [("new", 1)], TOTALS_SCHEMA))
    assert to_row_multiset(table.read()) == Counter([("new", 1)])
    assert to_row_multiset(table.read(before=10)) == Counter([("old", 1)])


def test_retention_expires_only_versions_from_current_run(spark, output):
    df = make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA)
    SnapshotTable(output).replace(df)
    table = SnapshotTable(output, retention=timedelta(0))
    for _ in range(4):
        table.replace(df)
    assert table.numbers() == [0, 3, 4]


def test_merges_accumulate_across_compactions(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    for batch_id in [0, 1, 1, 2, 0, 3, 4]:
        changes_df = make_dataframe(
            spark, [("all", 1), (f"only {batch_id}", 1)], TOTALS_SCHEMA
        )
        MergeTable(output, TOTALS_SCHEMA, add_up).merge(batch_id, changes_df)
    table = MergeTable(output, TOTALS_SCHEMA, add_up)
    expected = Counter(
        [("all", 5), *((f"only {batch_id}", 1) for batch_id in range(5))]
    )
    assert to_row_multiset(table.read()) == expected
    assert to_row_multiset(table.compact()) == expected
    assert to_row_multiset(SnapshotTable(output / "compacted").read()) == expected


def test_long_run_deletes_its_own_compacted_change_sets(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    changes_df = make_dataframe(spark, [("all", 1)], TOTALS_SCHEMA)
    MergeTable(output, TOTALS_SCHEMA, add_up).merge(0, changes_df)
    table = MergeTable(output, TOTALS_SCHEMA, add_up, retention=timedelta(0))
    for batch_id in [*range(1, 8), 2]:
        table.merge(batch_id, changes_df)
    assert AppendTable(output / "changes").numbers() == [0, 4, 5, 6, 7]
    assert to_row_multiset(table.read()) == Counter([("all", 8)])


def test_failed_or_out_of_order_merge_leaves_table_unchanged(spark, output):
    table = MergeTable(output, TOTALS_SCHEMA, add_up)
    table.merge(5, make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA))
    with pytest.raises(PySparkException, match="lost halfway"):
        table.merge(6, make_failing_df(spark))
    with pytest.raises(ValueError, match="after batch 5"):
        table.merge(4, make_dataframe(spark, [("a", 1)], TOTALS_SCHEMA))
    assert to_row_multiset(table.read()) == Counter([("a", 1)])


def test_folder_numbers_are_parsed_from_direct_children_only(spark, tmp_path):
    table_dir = tmp_path / "batch=7" / "with space"
    for name in (
        "batch=10",
        "batch=-1",
        "batch=9",
        "version=3",
        "_staging-4",
        "batch=x",
    ):
        (table_dir / name).mkdir(parents=True)
    assert Folder(spark, str(table_dir)).numbers("batch") == [-1, 9, 10]


def test_outputs_default_to_new_folders_in_shared_storage(spark):
    first_folder = resolve_output_folder(spark, None)
    second_folder = resolve_output_folder(spark, None)
    assert first_folder != second_folder
    assert first_folder.path.startswith(get_shared_folder(spark).path)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session).path == "hdfs:///shared"


def test_local_session_reuses_one_temporary_folder():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session).path
        == get_shared_folder(session).path
        == checkpoint_dirs[1]
    )
