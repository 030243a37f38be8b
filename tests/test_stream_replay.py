"""Streaming results match batch results regardless of batch boundaries, restarts and retries."""

from __future__ import annotations

from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import generate_edge_case_tables, append_input_files
from tests.compare import assert_matches_sql, to_row_multiset, run_sql
from tests.parallel import run_checks_concurrently
from tests.streams import delete_last_commits
from topicweir.jobs import JOBS
from topicweir.plain_sql import get_job_sql

# These jobs finalize their output at the end of each run, so a later run cannot add out-of-order
# rows to it. They process all three input batches in a single run.
FINAL_AFTER_EACH_RUN = ("stream_group_records", "log_sink", "final_windows")


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three batches, duplicating some rows of the first in the other two."""
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size] + rows[:5],
        rows[2 * batch_size :] + rows[:batch_size:4],
    ]


def run_with_restart(
    spark, base_dir: Path, job_name: str, streamed_tables: str, sort_column: str | None
) -> DataFrame:
    """Run a job on one input batch, simulate a crash, and restart it on two more micro-batches."""
    data_dir = base_dir / "data"
    output_dir = base_dir / "output"
    tables = generate_edge_case_tables(seed=2)
    batches_by_table = {}
    for table in streamed_tables.split():
        rows = tables.pop(table)
        batches_by_table[table] = split_into_three_batches(
            sorted(rows, key=itemgetter(sort_column)) if sort_column else rows
        )
    first_batch, *later_batches = (
        dict(zip(batches_by_table, batch)) for batch in zip(*batches_by_table.values())
    )
    if sort_column == "appended_at":
        # An archive written in time order does not yet contain polls newer than its latest record.
        polls = tables.pop("polls")
        cutoff_ts = first_batch["records"][-1]["appended_at"]
        first_batch["polls"] = [poll for poll in polls if poll["poll_ts"] < cutoff_ts]
        later_batches[0]["polls"] = [
            poll for poll in polls if poll["poll_ts"] >= cutoff_ts
        ]
    append_input_files(data_dir, **tables, **first_batch)
    if job_name not in FINAL_AFTER_EACH_RUN:
        JOBS[job_name](spark, str(data_dir), str(output_dir))
        delete_last_commits(output_dir)
    for batch in later_batches:
        append_input_files(data_dir, **batch)
    return JOBS[job_name](spark, str(data_dir), str(output_dir), files_per_batch=1)


@pytest.fixture(scope="module")
def replays(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("replays")

    def check_replay(name: str, streamed: str, order: str | None) -> Path:
        result_df = run_with_restart(spark, base_dir / name, name, streamed, order)
        assert_matches_sql(result_df, JOBS[name], base_dir / name / "data")
        return base_dir / name

    yield from run_checks_concurrently(request, check_replay)


@pytest.mark.parametrize("name, streamed, order", [("dynamic_read", "records", None)])
def test_stored_records_match_job_result(
    request, spark, replays, name, streamed, order
):
    job_dir = replays[request.node.name].result()
    stored_df = spark.read.parquet(str(job_dir / "output" / "records")).drop("batch")
    assert_matches_sql(stored_df, JOBS[name], job_dir / "data")


def test_each_descriptor_is_emitted_once(spark, data):
    emitted_rows = to_row_multiset(
        run_with_restart(spark, data.parent, "stream_discovery", "feed", None)
    )
    extracted_rows = to_row_multiset(
        run_sql(data, get_job_sql(JOBS["descriptor_extract"]))
    )
    n_distinct = run_sql(
        data, "SELECT count(DISTINCT source_descriptor) FROM descriptor_feed"
    )
    assert set(emitted_rows) <= {
        (*fields, poll_ts) for poll_ts, *fields in extracted_rows
    }
    assert {row[:-1] for row in emitted_rows} == {row[1:] for row in extracted_rows}
    assert Counter([(emitted_rows.total(),)]) == to_row_multiset(n_distinct)
