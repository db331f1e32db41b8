"""Run parametrized test cases concurrently, since serial execution leaves cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check(**params)`` for each selected test that uses the requesting fixture.

    Yield futures keyed by parameter values, so each test still passes or fails independently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(6)
    try:
        yield {tuple(params.values()): pool.submit(check, **params) for params in cases}
    finally:
        pool.shutdown(cancel_futures=True)
