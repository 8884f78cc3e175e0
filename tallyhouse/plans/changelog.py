"""Operations over the raw change logs and the loader's bookkeeping.

Current state of every log (now, or as believed at a past load time), the feed
position of each entity, an entity's recent checkpoints, a status line per log,
the voting scope of current state, and the day slice that seeds a small sample of
the warehouse. Each is a DataFrame job over the logs; only the day slice writes.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse import session, specs
from tallyhouse.functions.dates import local_date
from tallyhouse.operators.versions import latest_versions, loaded_by, state_changes, version_intervals
from tallyhouse.plans.core import SCOPE_START
from tallyhouse.sources.logs import with_log_name

STATUS_AS_OF = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
BELIEF_AS_OF = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
HISTORY_LENGTH = 20
# Seat assignments reaching this instant or later belong to every sample.
SAMPLE_ASSIGNMENTS_FROM = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
# A sample's ids of one log are sent to every task up to this many (some 40 MB).
SENT_IDS = 1_000_000
# JSON-lines text of timestamps keeps every microsecond and the UTC offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST"}
# Every line has every column, also those that are NULL.
JSON_WRITE_OPTIONS = {**JSON_OPTIONS, "ignoreNullFields": "false"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def current_state(logs: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Current state of every log, one row per (log, id), with ``columns`` of the winner."""
    return _union(
        [
            latest_versions(log).select(F.lit(table).alias("log"), *columns)
            for table, log in logs.items()
        ]
    )


def all_latest_versions(logs: dict[str, DataFrame]) -> DataFrame:
    return current_state(
        logs, ["id", "source_updated", "resume_token", "loaded_at", "origin", "batch_id"]
    )


def latest_versions_as_of(logs: dict[str, DataFrame], as_of: dt.datetime = BELIEF_AS_OF) -> DataFrame:
    """Current state as the warehouse believed it at ``as_of``.

    The load-time filter sits below version resolution, so it reaches the Parquet
    scan as a pushed filter and later rows are never read.
    """
    believed = {t: loaded_by(log, F.lit(as_of)) for t, log in logs.items()}
    return current_state(believed, ["id", "source_updated", "resume_token", "loaded_at", "deleted"])


def version_history(logs: dict[str, DataFrame]) -> DataFrame:
    """Full history: each version in all logs, tombstones too, with its valid interval."""
    return _union([with_log_name(version_intervals(log), table) for table, log in logs.items()])


def state_changes_by_day(logs: dict[str, DataFrame]) -> DataFrame:
    """What each UTC day's loads did to the current state of each log."""
    day = local_date("loaded_at", "UTC")
    return _union([with_log_name(state_changes(log, day), table) for table, log in logs.items()])


def checkpoint_positions(checkpoints: DataFrame) -> DataFrame:
    """Per entity: its highest token (not its newest row), rows and latest record time."""
    return checkpoints.groupBy("entity").agg(
        F.max("resume_token").alias("resume_token"),
        F.count(F.lit(1)).alias("rows"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def checkpoint_history(
    checkpoints: DataFrame, entity: str = "Stemming", length: int = HISTORY_LENGTH
) -> DataFrame:
    """An entity's ``length`` newest checkpoint rows, ranked from 1 (newest).

    A top-k: each task keeps its own ``length`` newest rows and only those meet in
    the final sort, so no task ever holds the entity's whole history.
    """
    newest = (
        checkpoints.filter(F.col("entity") == entity)
        .orderBy(F.col("recorded_at").desc(), F.col("resume_token").desc(), F.col("batch_id"))
        .limit(length)
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("recorded_at").desc(), F.col("resume_token").desc(), F.col("batch_id"))
    )
    return newest.select(
        rank.cast("int").alias("rank"), "entity", "resume_token", "mode", "batch_id", "recorded_at"
    )


def change_log_status(
    spark: SparkSession,
    logs: dict[str, DataFrame | None],
    checkpoints: DataFrame,
    as_of: dt.datetime = STATUS_AS_OF,
) -> DataFrame:
    """One line per entity: log rows, feed checkpoint, and the log's age in whole days.

    A missing log (``None``) gives NULL rows and age. Each log contributes one
    partial aggregate; the entity list drives left joins, so every entity appears.
    """
    order = [(i, e.name, e.table) for i, e in enumerate(specs.ENTITIES)]
    entities = spark.createDataFrame(order, "position int, entity string, log string")
    present = [
        log.agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded")).select(
            F.lit(table).alias("log"), "rows", "first_loaded"
        )
        for table, log in logs.items()
        if log is not None
    ]
    positions = checkpoints.groupBy("entity").agg(F.max("resume_token").alias("checkpoint"))
    age = F.floor(
        (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("first_loaded"))) / F.lit(86_400_000_000)
    )
    out = entities
    if present:
        out = out.join(F.broadcast(_union(present)), "log", "left")
    else:
        out = out.select(
            "*",
            F.lit(None).cast("bigint").alias("rows"),
            F.lit(None).cast(T.TimestampType()).alias("first_loaded"),
        )
    return (
        out.join(positions, "entity", "left")
        .select(
            "position",
            "entity",
            F.col("rows").cast("bigint").alias("rows"),
            "checkpoint",
            age.cast("bigint").alias("age_days"),
        )
        .orderBy("position")
        .drop("position")
    )


def scope_snapshot(logs: dict[str, DataFrame], start: dt.date = SCOPE_START) -> DataFrame:
    """The (log, id) pairs of current state inside the voting scope.

    Sittings from ``start``, and agenda items, decisions and votes hanging off them
    through semi joins; cases started in scope or named by a kept decision; their
    actors; and all people, party records, seats and seat assignments.
    """
    cur = {t: latest_versions(log) for t, log in logs.items()}
    sittings = cur["activiteit_changes"].filter(local_date("datum") >= F.lit(start)).select("id")
    items = cur["agendapunt_changes"].join(
        sittings.withColumnRenamed("id", "activiteit_id"), "activiteit_id", "left_semi"
    )
    decisions = cur["besluit_changes"].join(
        items.select(F.col("id").alias("agendapunt_id")), "agendapunt_id", "left_semi"
    )
    votes = cur["stemming_changes"].join(
        decisions.select(F.col("id").alias("besluit_id")), "besluit_id", "left_semi"
    )
    decided = decisions.select(F.explode("zaak_ids").alias("id"))
    started = cur["zaak_changes"].filter(local_date("gestart_op") >= F.lit(start)).select("id")
    case_ids = started.unionByName(decided).distinct()
    cases = cur["zaak_changes"].join(case_ids, "id", "left_semi")
    actors = cur["zaak_actor_changes"].join(
        cases.select(F.col("id").alias("zaak_id")), "zaak_id", "left_semi"
    )
    kept = {
        "activiteit_changes": sittings,
        "agendapunt_changes": items,
        "besluit_changes": decisions,
        "stemming_changes": votes,
        "zaak_changes": cases,
        "zaak_actor_changes": actors,
    }
    frames = []
    for table in specs.LOG_TABLES:
        df = kept.get(table, cur[table])
        frames.append(df.select(F.lit(table).alias("log"), "id"))
    return _union(frames)


def _found(ids: DataFrame) -> DataFrame:
    """Distinct ids, found once: every log they select from would otherwise search for them again.

    Up to ``SENT_IDS`` go to all tasks, so that the logs need no shuffle to meet them.
    """
    session.shared_dir(ids.sparkSession)
    found = ids.filter(F.col("id").isNotNull()).distinct().checkpoint()
    return F.broadcast(found) if found.count() <= SENT_IDS else found


def _of(log: DataFrame, link: str, ids: DataFrame) -> DataFrame:
    """The log's rows whose ``link`` is one of ``ids``."""
    return log.join(ids.withColumnRenamed("id", link), link, "left_semi")


def day_slice_ids(logs: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """Chosen ids per log for the sample around ``day``, over every raw version.

    Selection follows links on any row of an id, deleted or not, so the slice is
    referentially closed whatever version a later build resolves to.
    """
    sit = _found(logs["activiteit_changes"].filter(local_date("datum") == F.lit(day)).select("id"))

    def by_link(table: str, link: str, parents: DataFrame) -> DataFrame:
        return _found(_of(logs[table], link, parents).select("id"))

    items = by_link("agendapunt_changes", "activiteit_id", sit)
    decisions = by_link("besluit_changes", "agendapunt_id", items)
    votes = by_link("stemming_changes", "besluit_id", decisions)
    cases = _found(_of(logs["besluit_changes"], "id", decisions).select(F.explode("zaak_ids").alias("id")))
    actors = by_link("zaak_actor_changes", "zaak_id", cases)
    since = F.lit(SAMPLE_ASSIGNMENTS_FROM)
    assignments = _found(
        logs["fractie_zetel_persoon_changes"]
        .filter((F.col("van") >= since) | (F.col("tot_en_met") >= since) | F.col("tot_en_met").isNull())
        .select("id")
    )

    def people_of(table: str, ids: DataFrame) -> DataFrame:
        return _of(logs[table], "id", ids).select(F.col("persoon_id").alias("id"))

    people = _found(
        people_of("fractie_zetel_persoon_changes", assignments)
        .unionByName(people_of("stemming_changes", votes))
        .unionByName(people_of("zaak_actor_changes", actors))
    )
    return {
        "activiteit_changes": sit,
        "agendapunt_changes": items,
        "besluit_changes": decisions,
        "stemming_changes": votes,
        "zaak_changes": cases,
        "zaak_actor_changes": actors,
        "fractie_zetel_persoon_changes": assignments,
        "persoon_changes": people,
        "fractie_changes": _found(logs["fractie_changes"].select("id")),
        "fractie_zetel_changes": _found(logs["fractie_zetel_changes"].select("id")),
    }


def day_slice_rows(logs: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """Every raw row (all versions, exact repeats kept) of the chosen ids, per log."""
    ids = day_slice_ids(logs, day)
    return {t: _of(logs[t], "id", ids[t]) for t in specs.LOG_TABLES}


def latest_voting_day(logs: dict[str, DataFrame]) -> dt.date | None:
    """The latest day with a sitting on which something was voted on."""
    voted = latest_versions(logs["stemming_changes"]).select(F.col("besluit_id").alias("id")).distinct()
    items = latest_versions(logs["besluit_changes"]).join(voted, "id", "left_semi")
    items = items.select(F.col("agendapunt_id").alias("id")).distinct()
    sittings = latest_versions(logs["agendapunt_changes"]).join(items, "id", "left_semi")
    sittings = sittings.select(F.col("activiteit_id").alias("id")).distinct()
    days = latest_versions(logs["activiteit_changes"]).join(sittings, "id", "left_semi")
    return days.agg(F.max(local_date("datum"))).first()[0]


def extract_day_slice(logs: dict[str, DataFrame], day: dt.date | None, out_dir: str) -> DataFrame:
    """Write one JSON-lines folder per log (rows ordered by id, then source time).

    Without a ``day`` the sample is of the latest one with votes.

    Returns the selected rows' identity columns, read back from what was written.
    """
    rows = day_slice_rows(logs, day or latest_voting_day(logs) or SCOPE_START)
    for table, df in rows.items():
        (
            df.orderBy("id", "source_updated")
            .write.mode("errorifexists")
            .options(**JSON_WRITE_OPTIONS)
            .json(os.path.join(out_dir, table))
        )
    spark = next(iter(logs.values())).sparkSession
    return read_sample_identity(spark, out_dir)


def read_sample(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A log's JSON-lines sample, read with the log's declared schema (never inferred)."""
    return (
        spark.read.schema(specs.BY_TABLE[table].schema)
        .options(**JSON_OPTIONS)
        .json(os.path.join(folder, table))
    )


def read_sample_identity(spark: SparkSession, folder: str) -> DataFrame:
    return _union(
        [
            read_sample(spark, folder, t).select(
                F.lit(t).alias("log"), "id", "source_updated", "resume_token", "loaded_at", "deleted"
            )
            for t in specs.LOG_TABLES
        ]
    )


def load_sample_logs(spark: SparkSession, sample_dir: str, log_dir: str) -> DataFrame:
    """Append each log's JSON-lines sample to a typed change log under ``log_dir``.

    Files are read with the declared schema: absent keys read as NULL, unknown keys
    are dropped and blank lines skipped. Returns (log, rows) per log, counted from
    the rows read.
    """
    counts = []
    for table in specs.LOG_TABLES:
        rows = read_sample(spark, sample_dir, table)
        rows.write.mode("append").parquet(os.path.join(log_dir, f"{table}.parquet"))
        counts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("log"), "rows"))
    return _union(counts)
