"""Concurrent execution of independent jobs in one Spark session."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, **jobs: Callable[[], object]) -> None:
    """Run all jobs concurrently and wait. A failure doesn't stop other jobs; errors are raised together at the end."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        for name, future in futures.items():
            future.add_done_callback(
                lambda completed, name=name: _log_job_result(
                    name, completed.exception()
                )
            )
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise ExceptionGroup(f"jobs failed: {', '.join(errors)}", list(errors.values()))


def _log_job_result(name: str, error: BaseException | None) -> None:
    if error:
        _log.error("%s failed: %s", name, error)
    else:
        _log.info("%s finished", name)
