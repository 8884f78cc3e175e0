"""Session settings the warehouse relies on, and the shared folder it writes to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

T = TypeVar("T")

# Spark jobs submitted at once from the driver: small jobs overlap instead of
# each leaving most task slots idle.
CONCURRENT_JOBS = 8

# Settings every job applies at run time. The session zone does not change any
# result (local dates are computed zone-independently), but UTC keeps printed
# timestamps readable as the instants they are.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parties, seats and members fit in this; tables that grow with the votes soon do not, and
    # each join that broadcasts one sends it through the driver.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    # Feed pages are up to ~150 KB of XML each: small Arrow batches keep the parsing
    # helper's memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}

WAREHOUSE_DIR_KEY = "tallyhouse.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the warehouse expects and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only where it is unset (a local session, as
    in tests) does this make a fresh folder of its own and register it, so that
    ``DataFrame.checkpoint`` and written intermediate tables land somewhere every
    executor can read.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        folder = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = folder.get() if folder.isDefined() else None
    if not folder:
        master = spark.sparkContext.master
        if master.startswith("local-cluster") or not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Where published marts, report tables and check results are written.

    ``tallyhouse.warehouse.dir`` if set, else a ``warehouse`` folder under the
    shared checkpoint folder.
    """
    folder = spark.conf.get(WAREHOUSE_DIR_KEY, None)
    if not folder:
        folder = os.path.join(shared_dir(spark), "warehouse")
        spark.conf.set(WAREHOUSE_DIR_KEY, folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's scratch output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and the path as it takes it."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def free_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run got from ``fresh_dir``, once nothing reads it any more."""
    files, path = hadoop_path(spark, folder)
    files.delete(path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fails where ``target`` exists or the file system refuses."""
    files, path = hadoop_path(spark, source)
    _, to = hadoop_path(spark, target)
    if files.exists(to) or not files.rename(path, to):
        raise FileExistsError(f"cannot move {source} to {target}")


def concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent driver-side actions (Spark jobs) at once; results by name."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
