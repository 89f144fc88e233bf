"""Run tests parametrized over all jobs concurrently, since jobs are mostly idle on tiny inputs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_CONCURRENT_JOBS = 5


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `run_case(case)` for each selected `case` value. Use in a module-scoped fixture."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
