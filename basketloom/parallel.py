"""Helpers for choosing task counts and running independent steps concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_ROWS_PER_TASK = 3_000


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a task count that stays within ``rows_per_task`` and uses idle cores if worthwhile.

    Spark sizes tasks by input by default, which under-parallelizes compute-heavy steps.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_rows / rows_per_task)
    if min_tasks > n_cores:
        # Tasks are similar in size, so a partial last wave would take as long as a full one.
        return n_cores * math.ceil(min_tasks / n_cores)
    return max(min_tasks, min(n_cores, 2 + n_rows // MIN_ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish, then raises the first error in submission order, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
