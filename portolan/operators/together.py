"""Run independent Spark jobs concurrently, so that small jobs do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], object], max_workers: int = 8
) -> list:
    """Run up to ``max_workers`` jobs at a time and return their results in submission order.

    After a failure, running jobs are allowed to finish and pending jobs are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            for future in futures[max_workers:]:
                future.cancel()
        return [future.result() for future in futures if not future.cancelled()]
