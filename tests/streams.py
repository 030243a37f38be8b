"""Helpers for tests that stop, crash or monitor streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable
from pathlib import Path

from topicweir.storage import Folder


def delete_last_commits(output_dir: Path) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_executed_write_plans(folder: Folder) -> list[str]:
    """Return the executed physical plans of the session's recent writes to ``folder``."""
    folder.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        folder.spark._jsparkSession.sharedState().statusStore().executionsList()
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    return [plan for plan in plans if f"Arguments: {folder.uri()}/" in plan]


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not get there in time"
        time.sleep(0.5)
