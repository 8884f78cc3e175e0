"""Runs a job from the command line, so that a scheduler sees when it failed.

``python -m tallyhouse.run run_data_tests LOGS`` or
``python -m tallyhouse.run daily_refresh PAGES LOGS``, or either under spark-submit.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import SparkSession

from tallyhouse.plans import build, loading


def run_data_tests(spark: SparkSession, logs: str) -> None:
    results = build.run_data_tests(spark, logs, as_of=dt.datetime.now(dt.timezone.utc))
    results.show(truncate=False)
    build.require_passed(results)


def daily_refresh(spark: SparkSession, pages: str, logs: str) -> None:
    steps = loading.daily_refresh(spark, pages, logs)
    steps.show(truncate=False)
    loading.require_done(steps)


JOBS = {"run_data_tests": run_data_tests, "daily_refresh": daily_refresh}


if __name__ == "__main__":
    job, *folders = sys.argv[1:]
    JOBS[job](SparkSession.builder.getOrCreate(), *folders)
