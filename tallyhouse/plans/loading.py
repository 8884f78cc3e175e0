"""Loader jobs: the one-off snapshot bootstrap, the storage ledger report, and the
daily run that chains feed ingestion, the warehouse build, data tests and report.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import session, specs
from tallyhouse.operators.versions import latest_versions
from tallyhouse.plans import build
from tallyhouse.sources import snapshot, tables
from tallyhouse.sources.logs import (
    append_change_log,
    empty_log,
    path_exists,
    read_checkpoints,
    read_log,
    table_path,
)
from tallyhouse.streaming import ingest

log = logging.getLogger(__name__)

PAGES_PER_BATCH = 20


class AlreadyBootstrapped(RuntimeError):
    """A snapshot was requested for entities that already have a checkpoint."""


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


def bootstrap_snapshot(
    spark: SparkSession, pages: DataFrame, log_dir: str, force: bool = False
) -> DataFrame:
    """Land full snapshots, then record the feed position taken before each as its
    entity's checkpoint, so the feed replays the overlap.

    ``pages`` holds the snapshot pages of any number of entities. Refuses entities that
    already have a checkpoint unless ``force``; a forced load only appends, it does not
    remove ids missing from the new snapshot. Returns (entity, rows, checkpoint).
    """
    heads = {
        r["entity"]: r["head"]
        for r in pages.groupBy("entity").agg(F.min("feed_head").alias("head")).collect()
    }
    log_checkpoints = table_path(log_dir, "checkpoints")
    if path_exists(spark, log_checkpoints) and not force:
        already = sorted(set(heads) & set(ingest.read_positions(spark, log_dir)))
        if already:
            raise AlreadyBootstrapped(f"already bootstrapped: {', '.join(already)}")
    stamp = _stamp()
    # Entities land at once, each in its own log; the two shared tables take one append at a time.
    bookkeeping = Lock()

    def land(name: str) -> None:
        entity = specs.BY_NAME[name]
        batch = F.concat_ws(
            "-", F.lit("snapshot"), F.lit(name), F.lit(stamp),
            F.floor(F.col("page_number") / PAGES_PER_BATCH).cast("string"),
        )
        rows = snapshot.land_snapshot_rows(
            pages.filter(F.col("entity") == name), entity, batch, F.lit(dt.datetime.now(dt.timezone.utc))
        )
        written = append_change_log(rows, log_dir, entity)
        now = dt.datetime.now(dt.timezone.utc)
        with bookkeeping:
            spark.createDataFrame(
                [(now, "snapshot", entity.table, written)], specs.LEDGER_SCHEMA
            ).coalesce(1).write.mode("append").parquet(table_path(log_dir, "storage_ledger"))
            spark.createDataFrame(
                [(name, heads[name], "bootstrap", f"snapshot-{name}-{stamp}-0", now)], specs.CHECKPOINT_SCHEMA
            ).coalesce(1).write.mode("append").parquet(log_checkpoints)

    session.concurrently({name: (lambda n=name: land(n)) for name in sorted(heads)})
    landed = [
        read_log(spark, log_dir, specs.BY_NAME[name].table)
        .filter(F.col("batch_id").startswith(f"snapshot-{name}-{stamp}-"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("entity"), "rows", F.lit(head).cast("bigint").alias("checkpoint"))
        for name, head in sorted(heads.items())
    ]
    none = spark.createDataFrame([], "entity string, rows bigint, checkpoint bigint")
    return reduce(DataFrame.unionByName, landed, none)


def initial_load(spark: SparkSession, snapshot_pages: DataFrame, pages_dir: str, log_dir: str) -> DataFrame:
    """Start a warehouse in the empty ``log_dir``: the full snapshot, then the feed after it.

    A load that stopped goes on where it was: entities with a checkpoint keep their
    snapshot. Returns each entity's snapshot rows, feed changes, feed position and number
    of live records.
    """
    started = set()
    if path_exists(spark, table_path(log_dir, "checkpoints")):
        started = set(ingest.read_positions(spark, log_dir))
    bootstrap_snapshot(spark, snapshot_pages.filter(~F.col("entity").isin(*started)), log_dir)
    ingest.ingest_feed_changes(spark, pages_dir, log_dir)
    states = []
    for entity in specs.ENTITIES:
        if path_exists(spark, table_path(log_dir, entity.table)):
            rows = read_log(spark, log_dir, entity.table)
        else:
            rows = empty_log(spark, entity.table)
        landed = rows.agg(
            F.count_if(F.col("origin") == "snapshot").alias("snapshot_rows"),
            F.count_distinct(F.when(F.col("origin") == "feed", F.col("resume_token"))).alias("feed_rows"),
        )
        live = latest_versions(rows).agg(F.count(F.lit(1)).alias("live"))
        states.append(landed.crossJoin(live).select(F.lit(entity.name).alias("entity"), "*"))
    positions = read_checkpoints(spark, log_dir).groupBy("entity").agg(F.max("resume_token").alias("resume_token"))
    return (
        reduce(DataFrame.unionByName, states)
        .join(positions, "entity", "left")
        .select("entity", "snapshot_rows", "feed_rows", "resume_token", "live")
    )


def write_volume_by_step(ledger: DataFrame) -> DataFrame:
    """Jobs and megabytes (one decimal) written per loader step, largest first.

    Each row also carries the total bytes over all steps (0 for an empty ledger is
    the total of no rows) and the step's rank by megabytes.
    """
    per_step = ledger.groupBy("step").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("bytes_written"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    everything = Window.partitionBy()
    return per_step.select(
        F.row_number().over(Window.orderBy(F.col("bytes").desc(), F.col("step"))).cast("int").alias("rank"),
        "step",
        "jobs",
        F.round(F.col("bytes") / F.lit(1e6), 1).alias("mb"),
        "bytes",
        F.sum("bytes").over(everything).cast("bigint").alias("total_bytes"),
    )


def daily_refresh(
    spark: SparkSession,
    pages_dir: str,
    log_dir: str,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """The daily run over one writable log folder: ingest, build, test, report.

    Returns (position, step, status, rows), as written. A step that breaks off or finds
    violations of an error check is ``failed`` and those after it are ``skipped``, so no
    report comes from a failing build; ``require_done`` turns that into an error, as the
    command line does.
    """
    session.configure(spark)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    built = {}
    with ExitStack() as scratch:

        def land() -> DataFrame:
            stamp = ingest.ingest_feed_changes(spark, pages_dir, log_dir)
            return ingest.landed_rows(spark, log_dir, stamp)

        def publish() -> DataFrame:
            models = build.resolved_models(
                spark, log_dir, lambda m: build.whole_warehouse(m) + build.tested_tables(m), as_of=as_of.date()
            )
            built["models"] = scratch.enter_context(models)
            rows, built["marts"] = build.publish_warehouse(spark, built["models"])
            return rows

        def test() -> DataFrame:
            return build.write_test_results(spark, built["models"], read_checkpoints(spark, log_dir), as_of)

        def report() -> DataFrame:
            return build.report_tables(spark, built["marts"])

        steps = {
            "ingest_feed_changes": land,
            "build_warehouse": publish,
            "run_data_tests": test,
            "build_report": report,
        }
        rows = _run_in_order(steps)
    return tables.publish(
        spark,
        spark.createDataFrame(rows, "position int, step string, status string, rows bigint"),
        "runs",
        "daily_refresh",
    )


def _run_in_order(steps: dict[str, Callable[[], DataFrame]]) -> list[tuple[int, str, str, int | None]]:
    """Runs the steps until one fails; the error of a step that broke off goes to the log."""
    done, failed = [], False
    for position, (name, step) in enumerate(steps.items(), 1):
        status, rows = "skipped", None
        if not failed:
            try:
                result = step()
                rows = result.count()
                failed = "status" in result.columns and bool(build.failed_checks(result))
            except Exception:
                log.exception("%s broke off", name)
                failed = True
            status = "failed" if failed else "done"
        done.append((position, name, status, rows))
    return done


class RunFailed(RuntimeError):
    """A step of the daily run failed; its rows were written first."""


def require_done(run: DataFrame) -> None:
    """Raises ``RunFailed`` when a step of the daily run failed."""
    failed = [r["step"] for r in run.filter("status = 'failed'").collect()]
    if failed:
        raise RunFailed(f"failed: {', '.join(failed)}")
