"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently so straggler tasks don't leave the cluster idle, and return their results in order.

    The steps inherit the caller's job group and scheduler pool. If one fails, the others still finish before
    its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_once(step: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize a step across threads. The first caller runs it, and all callers get its result or exception."""
    future, lock = Future(), Lock()

    def wrapper() -> Any:
        with lock:
            if not future.done():
                try:
                    future.set_result(step())
                except BaseException as error:
                    future.set_exception(error)
        return future.result()

    return wrapper
