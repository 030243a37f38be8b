"""Test that jobs with reference SQL match it exactly on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tests.builders import TABLES, append_input_files
from tests.compare import assert_matches_sql
from tests.parallel import run_checks_concurrently
from topicweir.jobs import JOBS
from topicweir.plain_sql import get_job_sql

EXACT_JOBS = [name for name, job in JOBS.items() if get_job_sql(job)]
OTHER_JOBS = [name for name in JOBS if name not in EXACT_JOBS]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    input_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, input_dirs[tables]), JOBS[name], input_dirs[tables]
        )

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_its_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == 0
