"""Test the properties that keep jobs fast on a large log skewed toward one source."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from tests.compare import to_row_multiset
from topicweir.functions.measures import total
from topicweir.jobs import JOBS
from topicweir.operators.copies import FILTER_SLOTS, deduplicate_records
from topicweir.operators.counting import build_offset_bitmaps
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.plans.audit.consumers import compute_lag_at_commits

N_ROWS = 600_000


@pytest.fixture
def one_source(spark) -> Iterator[DataFrame]:
    """Yield a single-source log with AQE shuffle partition coalescing disabled."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield spark.range(0, N_ROWS, 1, 8).selectExpr(
        "concat('topic ', id div 1000000) AS topic",
        "0 AS partition_no",
        "id AS record_offset",
    )
    spark.conf.unset(config_key)


def get_max_partition_size(df: DataFrame, computed_col: str) -> int:
    sizes_df = df.groupBy(spark_partition_id()).agg(count_if(col(computed_col) >= 0))
    return max(size for _, size in sizes_df.collect())


def test_running_total_distributes_single_source_across_tasks(one_source):
    ranked_df = with_running_aggregates(
        one_source, ["topic"], ["record_offset"], place=total(lit(1))
    )
    assert ranked_df.filter("place <> record_offset + 1").isEmpty()
    assert get_max_partition_size(ranked_df, "place") < N_ROWS / 3


def test_commits_with_same_group_and_timestamp_are_distributed_across_tasks(one_source):
    records_df = one_source.withColumn(
        "appended_at", expr("timestamp_seconds(length(topic))")
    )
    commits_df = records_df.selectExpr(
        "record_offset AS commit_id",
        "topic AS group_name",
        "topic",
        "partition_no",
        "record_offset % 10 AS committed_offset",
        "appended_at AS committed_at",
    )
    lag_df = compute_lag_at_commits(commits_df, records_df.filter("record_offset < 10"))
    assert lag_df.filter(
        "rewound_by <> if(commit_id % 10 = 0 AND commit_id > 0, 9, 0)"
    ).isEmpty()
    assert get_max_partition_size(lag_df, "rewound_by") < N_ROWS / 3


def test_lookup_join_distributes_hot_key_across_tasks(spark, one_source, either_size):
    lookup_df = spark.range(1000).selectExpr(
        "concat('topic ', id) AS topic", "id AS number"
    )
    assert (
        get_max_partition_size(lookup_join(one_source, lookup_df, ["topic"]), "number")
        == N_ROWS / 8
    )


def test_bitmaps_compress_dense_and_duplicate_offsets(one_source):
    assert build_offset_bitmaps(one_source.union(one_source)).count() == N_ROWS / 64


@pytest.mark.parametrize("n_slots", [FILTER_SLOTS, 3])
def test_deduplicates_regardless_of_duplicate_count_and_filter_saturation(
    spark, n_slots
):
    records_df = spark.range(20_000).selectExpr(
        "'a' AS topic", "0 AS partition_no", "id AS record_offset"
    )
    repeat_count_sql = (
        "CASE WHEN record_offset % 500 = 0 THEN record_offset div 500 + 2 ELSE 1 END"
    )
    duplicated_df = records_df.withColumn(
        "copy_no", expr(f"explode(sequence(1, {repeat_count_sql}))")
    )
    assert to_row_multiset(
        deduplicate_records(duplicated_df, n_slots).drop("copy_no")
    ) == to_row_multiset(records_df)


@pytest.fixture
def explain_job(spark, sample_dir, monkeypatch, capsys):
    """Return a job runner that captures plans for checkpointed, written and returned DataFrames."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def print_plan(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return df

    def run_job(name: str) -> str:
        print_plan(JOBS[name](spark, sample_dir))
        return capsys.readouterr().out

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(print_plan(df)))
    )
    return run_job


@pytest.mark.parametrize(
    "name", ["windowed_source_counts", "offset_gaps", "watermark_timeline"]
)
def test_counting_prunes_payload_columns(explain_job, name):
    read_schemas = "".join(re.findall(r"ReadSchema: .*", explain_job(name)))
    assert "record_ts" in read_schemas or "record_offset" in read_schemas
    assert not re.search("record_key|record_value|headers", read_schemas)


def test_counting_scans_the_log_twice_and_grouping_reads_payloads_once(explain_job):
    assert (
        len(
            re.findall(
                r"Location: .*topic_records", explain_job("windowed_source_counts")
            )
        )
        == 2
    )
    assert (
        len(re.findall(r"ReadSchema: .*record_value", explain_job("group_records")))
        == 1
    )


def test_stream_provider_groups_scans_batch_twice(explain_job):
    plans = explain_job("stream_provider_groups")
    assert len(re.findall(r"Scan ExistingRDD.*\nOutput .*txn_state", plans)) == 2


def test_approx_hot_keys_scans_log_once(explain_job):
    assert (
        len(re.findall(r"Location: .*topic_records", explain_job("approx_hot_keys")))
        == 1
    )


def test_payload_load_parses_casts_and_hashes_in_one_pass(explain_job):
    _, parse_plan, *downstream_plans = explain_job("stream_payload_load").split(
        "== Physical Plan =="
    )
    assert len(re.findall(r"\b_members\(", parse_plan)) == 1
    assert downstream_plans and not re.findall(
        r"EvalPython|sha2|to_json|try_cast|lambda", "".join(downstream_plans)
    )


def test_payload_load_detects_duplicates_once_for_all_tables(explain_job):
    _, _, *downstream_plans = explain_job("stream_payload_load").split(
        "== Physical Plan =="
    )
    scan_locations = re.findall(r"Location: .*", "".join(downstream_plans))
    # The parsed batch is scanned for offsets, JSON shapes, duplicates, and each of two outputs.
    assert scan_locations.count(scan_locations[0]) == 5


@pytest.mark.parametrize("name", ["decode_records", "dynamic_read", "bounded_replay"])
def test_payloads_are_never_shuffle_keys(explain_job, name):
    shuffle_keys = "".join(re.findall(r"hashpartitioning\(.*", explain_job(name)))
    assert "record_offset" in shuffle_keys and not re.search(
        "record_key|record_value|_text", shuffle_keys
    )


@pytest.mark.parametrize(
    "name",
    [
        "custom_topic_provider",
        "registry_name_suggestions",
        "discovery_poll",
        "owner_usage",
    ],
)
def test_range_and_pattern_lookups_are_equi_joins(explain_job, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", explain_job(name))


@pytest.mark.parametrize("name", ["source_record_sample", "top_sources_per_minute"])
def test_top_n_limit_is_applied_before_shuffle(explain_job, name):
    assert re.search(r"row_number\(\), \d+, Partial", explain_job(name))
