"""Submit independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run the action on all items concurrently. An exception is re-raised only after all actions have finished.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}


def together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run the actions concurrently and return their results in argument order."""
    return list(
        run_concurrently(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )
