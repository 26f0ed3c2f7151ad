"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Short jobs must be submitted from several threads to keep the cluster utilised. Concurrency is capped because
# each thread may hold cached data while it runs.
MAX_CONCURRENT_JOBS = 10

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Key], Result],
    keys: Iterable[Key],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Key, Result]:
    """Run `action` for each key in a thread pool and return the results by key.

    Worker threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
        try:
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def try_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> tuple[dict[Key, Result], dict[Key, str]]:
    """Like `run_concurrently`, but continue past failures and return both results and error messages by key."""
    errors: dict[Key, str] = {}

    def try_action(key: Key) -> Result | None:
        try:
            return action(key)
        except Exception as exc:
            errors[key] = " ".join(str(exc).splitlines()[:2]) or type(exc).__name__
            return None

    results = run_concurrently(spark, try_action, keys)
    return {key: result for key, result in results.items() if key not in errors}, errors
