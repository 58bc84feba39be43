"""Run parametrized test cases concurrently, since Spark jobs on small data spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 6


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(name)`` for each selected test that uses the requesting fixture.

    Yields a dict of futures keyed by case name. Call it from a fixture with ``yield from``.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    case_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield {name: pool.submit(run_case, name) for name in case_names}
    pool.shutdown(cancel_futures=True)
