"""Run a module's test cases concurrently, since each small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each test that uses the calling fixture.

    Yields a dict of futures keyed by test name. Use with ``yield from`` in the fixture.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {item.name: pool.submit(check, **item.callspec.params) for item in test_items}
    pool.shutdown(cancel_futures=True)
