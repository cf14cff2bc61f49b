"""Run parametrized test cases concurrently.

A job on small tables uses about one core, and a SparkSession accepts jobs from multiple threads.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest


def make_concurrent_fixture(check_fn: Callable[..., None]):
    """Create a fixture that submits ``check_fn(spark, data_dir, name)`` for each test using it.

    Tests must be parametrized by ``tables`` (e.g. ``"odd"``) and ``name``. The fixture maps
    each ``(tables, name)`` pair to the future for its check.
    """

    @pytest.fixture(scope="module")
    def started(request, spark):
        cases = [
            (item.callspec.params["tables"], item.callspec.params["name"])
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        ]
        data_dirs = {
            dataset: request.getfixturevalue(f"{dataset}_dir") for dataset, _ in cases
        }
        pool = ThreadPoolExecutor(5)
        yield {
            case: pool.submit(check_fn, spark, data_dirs[case[0]], case[1])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)

    return started
