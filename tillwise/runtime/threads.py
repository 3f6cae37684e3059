"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def parallel_map(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    parallelism: int = DEFAULT_PARALLELISM,
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool and return the results keyed by item.

    Overlapping jobs keeps the cluster busy while straggler tasks finish. If an action fails,
    pending actions are cancelled, running ones complete, and the exception is re-raised.
    """
    items = list(items)
    with ThreadPoolExecutor(parallelism) as pool:
        return dict(
            zip(items, pool.map(inheritable_thread_target(spark)(action), items))
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    return list(
        parallel_map(spark, actions, lambda action: action(), len(actions)).values()
    )
