"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Item, Result](
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    threads: int = 6,
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool, so small jobs use cores large ones leave idle.

    Jobs inherit the caller's job group and tags. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
