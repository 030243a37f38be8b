"""Tests that validate sketches and models against exact results and held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from tests.builders import timestamp_at
from tests.compare import (
    assert_tables_equal,
    to_row_multiset,
    run_sql_with_shared_steps,
)
from topicweir.jobs import JOBS
from topicweir.plans.traffic.clusters import cluster_sources
from topicweir.plans.traffic.keys import estimate_distinct_keys
from topicweir.plans.traffic.rates import FORECAST_FROM, forecast_rates
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    exact_counts = run_sql_with_shared_steps(
        folder,
        """SELECT topic, coalesce(strftime(date_trunc('hour', appended_at), '%Y-%m-%d %H'), 'all'),
                  count(DISTINCT record_key)
           FROM committed WHERE record_key IS NOT NULL
           GROUP BY topic, ROLLUP (date_trunc('hour', appended_at))""",
    )
    expected = {row[:2]: row[2] for row in to_row_multiset(exact_counts)}
    estimates = {
        row[:2]: row[2]
        for row in to_row_multiset(JOBS["approx_distinct_keys"](spark, folder))
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=0)


def test_distinct_key_estimates_are_accurate_at_high_cardinality(spark):
    records_df = spark.range(600_000).selectExpr(
        "'a' AS topic",
        "timestamp_seconds(id div 100) AS appended_at",
        "binary(string(id % 400000)) AS record_key",
    )
    estimates = {
        row.period: row.n_keys for row in estimate_distinct_keys(records_df).collect()
    }
    expected = {"1970-01-01 00": 360_000, "1970-01-01 01": 240_000, "all": 400_000}
    assert estimates == pytest.approx(expected, rel=0.03)


def test_hot_key_counts_are_within_one_percent_error_bound(spark, folder):
    exact_counts = run_sql_with_shared_steps(
        folder,
        """SELECT topic, hex(record_key), sum(count(*)) OVER (PARTITION BY topic)::BIGINT, count(*)
           FROM committed WHERE record_key IS NOT NULL GROUP BY topic, record_key""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_row_multiset(JOBS["approx_hot_keys"](spark, folder))
    }
    for topic, key, n_topic, n_key in to_row_multiset(exact_counts):
        if (topic, key) in estimates:
            n_reported, n_estimate = estimates.pop((topic, key))
            assert n_reported == n_topic and 100 * n_key >= 4 * n_topic
            assert 0 <= 100 * (n_key - n_estimate) <= n_topic
        else:
            assert 100 * n_key < 5 * n_topic
    assert not estimates


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_delays = run_sql_with_shared_steps(
        folder, "SELECT topic, list(delay_ms) AS delays FROM countable GROUP BY ALL"
    )
    delays = {row["topic"]: np.array(row["delays"]) for row in exact_delays.to_pylist()}
    estimates = JOBS["approx_delay_quantiles"](spark, folder).collect()
    assert {row.topic: row.n_records for row in estimates} == {
        t: len(d) for t, d in delays.items()
    }
    for topic, _, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            assert value in delays[topic]
            assert np.mean(delays[topic] <= value) >= quantile - 0.005
            assert np.mean(delays[topic] < value) <= quantile + 0.005


def test_learned_watermark_delays_are_persisted(spark, sample_dir, output):
    result_df = JOBS["learned_watermark_delay"](spark, sample_dir, output.path)
    stored_df = SnapshotTable(output / "allowed_delays").read()
    assert to_row_multiset(stored_df) == to_row_multiset(
        result_df.select("topic", "basis", "delay_ms", "n_train")
    )


def test_forecast_error_is_comparable_to_mean_baseline_on_held_out_buckets(
    spark, folder
):
    baseline = run_sql_with_shared_steps(
        folder,
        """WITH steps AS (
               SELECT topic, floor(epoch(appended_at - TIMESTAMP '2024-03-01 00:30') / 600) AS step
               FROM records)
           SELECT topic, TIMESTAMP '2024-03-01 00:30' + to_minutes(10 * ahead) AS bucket_start,
                  count(*) FILTER (step = ahead) AS n_actual,
                  count(*) FILTER (step < 0) / -min(step) AS n_forecast
           FROM steps, range(3) AS horizon(ahead)
           GROUP BY topic, ahead HAVING min(step) < 0""",
    )
    forecast_df = JOBS["topic_rate_forecast"](spark, folder)
    assert_tables_equal(
        forecast_df.drop("n_forecast"), baseline.drop_columns("n_forecast")
    )

    def sum_squared_errors(table) -> float:
        return sum(
            (row["n_actual"] - row["n_forecast"]) ** 2 for row in table.to_pylist()
        )

    assert forecast_df.filter("n_forecast < 0").isEmpty()
    assert sum_squared_errors(forecast_df.toArrow()) <= 1.2 * sum_squared_errors(
        baseline
    )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    records_df = Archive(spark, sample_dir).records()
    history_df = records_df.filter(records_df.appended_at < FORECAST_FROM)
    history_forecast_df, full_forecast_df = (
        forecast_rates(df, FORECAST_FROM) for df in (history_df, records_df)
    )
    assert to_row_multiset(history_forecast_df.drop("n_actual")) == to_row_multiset(
        full_forecast_df.drop("n_actual")
    )
    with pytest.raises(ValueError, match="start of a bucket"):
        forecast_rates(records_df, timestamp_at(1))


def test_clusters_are_compact_converged_and_deterministic(spark, folder):
    clusters_df = JOBS["source_traffic_clusters"](spark, folder)
    expected_features = run_sql_with_shared_steps(
        folder,
        """SELECT topic, partition_no, ln(count(*)) AS log_records,
                  ln(1 + avg(n_bytes)) AS log_size,
                  ln(count(*) / count(DISTINCT date_trunc('second', appended_at))) AS log_burst
           FROM records GROUP BY ALL""",
    )
    assert_tables_equal(clusters_df.drop("cluster_no"), expected_features)

    matrix = np.array([row[2:] for row in clusters_df.collect()])
    points = (matrix[:, :3] - matrix[:, :3].mean(axis=0)) / matrix[:, :3].std(axis=0)
    cluster_ids, labels = np.unique(matrix[:, 3], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(5))
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert to_row_multiset(
        JOBS["source_traffic_clusters"](spark, folder)
    ) == to_row_multiset(clusters_df)


def test_identical_sources_form_one_cluster(spark):
    sources_df = spark.range(7).selectExpr(
        "'a' AS topic", "int(id) AS partition_no", "ln(3) AS size"
    )
    assert {
        row.cluster_no for row in cluster_sources(sources_df, ["size"]).collect()
    } == {0}
