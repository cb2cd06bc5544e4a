"""Attribute job failures to named steps and run independent steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 6


class StepFailedError(RuntimeError):
    """A table or dataset failed to build. ``step`` identifies it, and the cause is chained."""

    def __init__(self, step: str, cause: Exception) -> None:
        self.step = step
        super().__init__(f"{step} failed: {cause}")


@contextmanager
def step(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StepFailedError(name, error) from error


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run steps in a thread pool, so that one Spark job's last tasks overlap with the next job.

    After a failure, steps that have not started are cancelled.
    """

    def run_step(name: str) -> Result:
        with step(name):
            return steps[name]()

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_STEPS)
    try:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
