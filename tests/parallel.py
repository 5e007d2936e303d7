"""Run parametrized test cases concurrently, since small Spark jobs spend most of their time waiting."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_for_selected_tests(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case(name)` concurrently for each selected test that uses the calling fixture.

    Return the completed futures, keyed by each test's `name` parameter.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in names}
