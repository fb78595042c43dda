"""Run parametrized test cases concurrently, since Spark jobs on small data spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def prefetch_results(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the ``name`` parameter of each selected test that uses the calling module fixture."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [
        item.callspec.params["name"]
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)
