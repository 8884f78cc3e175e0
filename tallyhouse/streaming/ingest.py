"""Incremental landing of the change feed into the append-only change logs.

Fetched Atom pages arrive as files of a Parquet table, which a Structured Streaming
query reads (``availableNow``, bounded by ``maxFilesPerTrigger``):

1. The stream parses the pages on the executors and keeps the entries above the entity's
   checkpoint as it stood when the run started. Its state remembers every (entity, token)
   that it let through, so a change that comes again, in a page fetched twice or in a later
   run, adds nothing, and no log has to be read.
2. Each micro-batch is written once per entity, beside the logs, and then lands in chunks of
   ``pages_per_batch`` fetched pages of an entity and so of at most 5,000 of its changes. A
   chunk's files move into the logs first; one checkpoint row per entity, at the chunk's
   highest token, and one ledger row per log follow before the next chunk begins. These rows
   too are written beforehand, so a chunk costs a few renames and no Spark job.

A stop between rows and checkpoint leaves rows without one: the stream repeats the
micro-batch, lands them again, and version resolution removes the copies. Pages need not
come in the order of their tokens, so the highest checkpoint does not tell what has landed.
A run therefore saves the positions it starts from beside the stream's offsets, and a run
that follows an unfinished one goes on from the same positions. After the query ends, every
entity that landed nothing gets an ``idle`` checkpoint at its unchanged token, so a quiet run
still leaves a heartbeat.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse import session, specs
from tallyhouse.sources import feed
from tallyhouse.sources.logs import StagedRows, StagedTable, path_exists, table_path

# Pages hold at most 250 changes, so a checkpoint follows at most 5,000 changes.
PAGES_PER_BATCH = 20
PAGES_PER_TRIGGER = 20


class NotBootstrapped(RuntimeError):
    """The feed names an entity whose log was never bootstrapped."""


class MissingLog(RuntimeError):
    """An entity has a checkpoint but its change log is gone."""


def read_positions(spark: SparkSession, log_dir: str) -> dict[str, int]:
    """Each entity's checkpoint: its highest token over all checkpoint rows."""
    checkpoints = spark.read.schema(specs.CHECKPOINT_SCHEMA).parquet(
        table_path(log_dir, "checkpoints")
    )
    rows = checkpoints.groupBy("entity").agg(F.max("resume_token").alias("token")).collect()
    return {r["entity"]: int(r["token"]) for r in rows if r["token"] is not None}


def preflight(spark: SparkSession, log_dir: str) -> dict[str, int]:
    """Checkpoints at run start; fails when a checkpointed entity's log is missing."""
    positions = read_positions(spark, log_dir)
    for entity in specs.ENTITIES:
        if entity.name in positions and not path_exists(spark, table_path(log_dir, entity.table)):
            raise MissingLog(f"{entity.table} is missing but {entity.name} has a checkpoint")
    return positions


def new_changes(pages: DataFrame, positions: dict[str, int]) -> DataFrame:
    """The entries of a stream of pages that are above ``positions``, each (entity, token) once.

    An entry of an entity without a position fails the stream instead of landing silently.
    The state holds two short values for each change that ever landed. Pages are dealt to all
    tasks before they are parsed, since one file may hold very many.
    """
    starts = F.create_map(*[F.lit(x) for e in specs.ENTITIES if e.name in positions for x in (e.name.lower(), positions[e.name])])
    names = F.create_map(*[F.lit(x) for e in specs.ENTITIES for x in (e.name.lower(), e.name)])
    parsed = feed.parse_feed_pages(pages.repartition("fetch_id"))
    start = F.try_element_at(starts, F.lower("entity"))
    unknown = F.raise_error(F.concat(F.lit("feed entity never bootstrapped: "), F.col("entity")))
    above = F.when(start.isNull(), unknown.cast("boolean")).otherwise(F.col("resume_token") > start)
    named = parsed.filter(above).withColumn("_entity", F.element_at(names, F.lower("entity")))
    return named.dropDuplicates(["_entity", "resume_token"])


def chunked_pages(changes: DataFrame, pages_per_batch: int) -> DataFrame:
    """Each entity's fetched pages with their highest token, dealt in turn to chunks.

    The pages are counted, as their numbers may lie far apart: a chunk holds
    ``pages_per_batch`` of them, but for an entity's last one.
    """
    pages = changes.groupBy("_entity", "fetch_id").agg(F.max("resume_token").alias("token"))
    place = F.row_number().over(Window.partitionBy("_entity").orderBy("fetch_id")) - 1
    return pages.withColumn("_chunk", F.floor(place / F.lit(pages_per_batch)))


class FeedBatchWriter:
    """The ``foreachBatch`` body: land one micro-batch of new changes, rows before checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        log_dir: str,
        run_stamp: str,
        pages_per_batch: int = PAGES_PER_BATCH,
    ):
        self.spark = spark
        self.log_dir = log_dir
        self.run_stamp = run_stamp
        self.pages_per_batch = pages_per_batch
        self.landed: set[str] = set()

    def __call__(self, changes: DataFrame, micro_batch: int) -> None:
        # Written once to the shared scratch folder, an entity at a time: the pages are
        # parsed once, and a lost executor recomputes from these files.
        scratch = session.fresh_dir(self.spark, f"feed-batch-{self.run_stamp}-{micro_batch}")
        changes.write.partitionBy("_entity").parquet(scratch)
        try:
            self._land(self.spark.read.schema(changes.schema).parquet(scratch), micro_batch)
        finally:
            session.free_dir(self.spark, scratch)

    def _land(self, changes: DataFrame, micro_batch: int) -> None:
        """Writes every entity's rows beside its log, then lands them chunk by chunk."""
        pages = chunked_pages(changes, self.pages_per_batch)
        found = pages.groupBy("_chunk", "_entity").agg(F.max("token").alias("token")).collect()
        if not found:
            return
        loaded_at = F.lit(dt.datetime.now(dt.timezone.utc))

        def stage(name: str) -> StagedRows:
            entity = specs.BY_NAME[name]
            mine = changes.join(pages.drop("token"), ["_entity", "fetch_id"]).filter(F.col("_entity") == name)
            batch_id = F.concat(F.lit(self._batch_id(name, micro_batch, "")), F.col("_chunk").cast("string"))
            rows = feed.land_feed_rows(mine, entity, batch_id, loaded_at)
            return StagedRows(rows, self.log_dir, entity, parts=F.substring_index("batch_id", "-", -1))

        names = {r["_entity"] for r in found}
        staged: dict[str, StagedTable] = session.concurrently({name: (lambda n=name: stage(n)) for name in names})
        try:
            staged.update(self._stage_records(staged, found, micro_batch))
            chunks: dict[int, list[Row]] = {}
            for row in found:
                chunks.setdefault(row["_chunk"], []).append(row)
            for chunk in sorted(chunks):
                self._land_chunk(staged, chunks[chunk])
        finally:
            for rows in staged.values():
                rows.free()

    def _batch_id(self, name: str, micro_batch: int, chunk: int | str) -> str:
        return f"feed-{name}-{self.run_stamp}-{micro_batch}-{chunk}"

    def _stage_records(self, staged: dict[str, StagedTable], found: list[Row], micro_batch: int) -> dict[str, StagedTable]:
        """Every chunk's checkpoints and ledger rows, written at once to land one chunk at a time."""
        now = dt.datetime.now(dt.timezone.utc)
        checkpoints = [
            (r["_entity"], r["token"], "feed", self._batch_id(r["_entity"], micro_batch, r["_chunk"]), now, r["_chunk"])
            for r in found
        ]
        ledger = [
            (now, "feed", specs.BY_NAME[r["_entity"]].table, staged[r["_entity"]].size(r["_chunk"]), r["_chunk"])
            for r in found
        ]
        records = {
            "checkpoints": (checkpoints, specs.CHECKPOINT_SCHEMA),
            "storage_ledger": (ledger, specs.LEDGER_SCHEMA),
        }

        def stage(table: str) -> StagedTable:
            rows, schema = records[table]
            dealt = T.StructType([*schema.fields, T.StructField("_part", T.LongType())])
            return StagedTable(self.spark.createDataFrame(rows, dealt), table_path(self.log_dir, table))

        return session.concurrently({table: (lambda t=table: stage(t)) for table in records})

    def _land_chunk(self, staged: dict[str, StagedTable], tokens: list[Row]) -> None:
        """Moves one chunk's rows into the logs, then its checkpoints and ledger rows."""
        for row in tokens:
            staged[row["_entity"]].land(row["_chunk"])
            self.landed.add(row["_entity"])
        for table in ("checkpoints", "storage_ledger"):
            staged[table].land(tokens[0]["_chunk"])


RUNS_SCHEMA = "stamp string, finished boolean, positions map<string,bigint>"


def start_positions(spark: SparkSession, log_dir: str, current: dict[str, int]) -> dict[str, int]:
    """The positions this run starts from: those of the last run if it never finished."""
    path = os.path.join(log_dir, "_feed_runs")
    if not path_exists(spark, path):
        return current
    runs = spark.read.schema(RUNS_SCHEMA).parquet(path)
    last = runs.orderBy(F.desc("stamp"), F.desc("finished")).first()
    if last is None or last["finished"]:
        return current
    return {**current, **last["positions"]}


def _record_run(spark: SparkSession, log_dir: str, stamp: str, finished: bool, positions: dict[str, int]) -> None:
    spark.createDataFrame([(stamp, finished, positions)], RUNS_SCHEMA).write.mode("append").parquet(
        os.path.join(log_dir, "_feed_runs")
    )


def ingest_feed_changes(
    spark: SparkSession,
    pages_dir: str,
    log_dir: str,
    pages_per_trigger: int = PAGES_PER_TRIGGER,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> str:
    """Land every pending page under ``pages_dir`` into the logs of ``log_dir``.

    Returns the run stamp carried by this run's batch ids. Raises ``MissingLog``
    before reading anything when a checkpointed log is gone; the stream fails when
    an entry lacks a token or names an entity never bootstrapped.
    """
    current = preflight(spark, log_dir)
    positions = start_positions(spark, log_dir, current)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    _record_run(spark, log_dir, stamp, False, positions)
    writer = FeedBatchWriter(spark, log_dir, stamp, pages_per_batch)
    pages = (
        spark.readStream.schema(specs.FEED_PAGE_SCHEMA)
        .option("maxFilesPerTrigger", pages_per_trigger)
        .parquet(pages_dir)
    )
    query = (
        new_changes(pages, positions).writeStream.foreachBatch(writer)
        .option("checkpointLocation", os.path.join(log_dir, "_feed_stream"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    idle = [
        (name, token, "idle", f"idle-{name}-{stamp}", dt.datetime.now(dt.timezone.utc))
        for name, token in current.items()
        if name not in writer.landed
    ]
    if idle:
        spark.createDataFrame(idle, specs.CHECKPOINT_SCHEMA).write.mode("append").parquet(
            table_path(log_dir, "checkpoints")
        )
    _record_run(spark, log_dir, stamp, True, positions)
    return stamp


def landed_rows(spark: SparkSession, log_dir: str, stamp: str) -> DataFrame:
    """The changes one run landed, across all logs."""
    frames = []
    for entity in specs.ENTITIES:
        path = table_path(log_dir, entity.table)
        if not path_exists(spark, path):
            continue
        log = spark.read.schema(entity.schema).parquet(path)
        frames.append(
            log.filter(F.col("batch_id").like(f"feed-{entity.name}-{stamp}-%")).select(
                F.lit(entity.name).alias("entity"),
                "id",
                "deleted",
                "source_updated",
                "api_updated",
                "resume_token",
                "origin",
                "batch_id",
                "loaded_at",
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
