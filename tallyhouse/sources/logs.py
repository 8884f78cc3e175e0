"""Typed reads of the change logs and bookkeeping tables.

Every read passes the declared schema, so a column missing from the files reads as
a typed NULL and nothing is ever inferred.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import session, specs


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One entity's change log with its declared columns, in declared order."""
    entity = specs.BY_TABLE[table]
    return spark.read.schema(entity.schema).parquet(table_path(folder, table))


def read_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All ten change logs, keyed by table name."""
    return {t: read_log(spark, folder, t) for t in specs.LOG_TABLES}


def read_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(specs.CHECKPOINT_SCHEMA).parquet(
        table_path(folder, "checkpoints")
    )


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(specs.FEED_PAGE_SCHEMA).parquet(
        table_path(folder, "feed_pages")
    )


def read_snapshot_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(specs.SNAPSHOT_PAGE_SCHEMA).parquet(
        table_path(folder, "snapshot_pages")
    )


def read_storage_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(specs.LEDGER_SCHEMA).parquet(table_path(folder, "storage_ledger"))


def empty_log(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], specs.BY_TABLE[table].schema)


def with_log_name(df: DataFrame, table: str) -> DataFrame:
    """Prefix a ``log`` column holding the table name."""
    return df.select(F.lit(table).alias("log"), *df.columns)


def apply_allowlist(df: DataFrame, entity: specs.Entity) -> DataFrame:
    """Exactly the log's declared columns, in order and typed; nothing else survives.

    A declared column missing from ``df`` becomes a typed NULL; any column not
    declared (a private field, an unknown property) is dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in entity.schema.fields
        ]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    files, name = session.hadoop_path(spark, path)
    return files.exists(name)


class StagedTable:
    """Rows written in full beside a table's own, on their way into it.

    They wait in a folder of their own that readers of the table skip. ``land`` moves their
    files into the table, which it creates if missing; so no reader meets a half-written file,
    a write that stops adds nothing, and an append looks only at its own files however long
    the table has grown. By a column ``_part``, which does not reach the table, rows can land
    in turn; the rows of one part share a file.
    """

    def __init__(self, rows: DataFrame, table: str):
        self.spark = rows.sparkSession
        self.table = table
        self.waiting = os.path.join(table, f"_append-{uuid.uuid4().hex}")
        if "_part" in rows.columns:
            rows.repartition("_part").write.partitionBy("_part").parquet(self.waiting)
        else:
            rows.write.parquet(self.waiting)

    def _files(self, part: str | int | None) -> list[tuple[str, int]]:
        """Paths and bytes of the rows' files, or of those of one part."""
        folder = self.waiting if part is None else os.path.join(self.waiting, f"_part={part}")
        files, path = session.hadoop_path(self.spark, folder)
        found = [(f.getPath().getName(), int(f.getLen())) for f in files.listStatus(path) if f.isFile()]
        return [(os.path.join(folder, name), size) for name, size in found if not name.startswith(("_", "."))]

    def size(self, part: str | int | None = None) -> int:
        """The bytes that the rows, or those of one part, will add to the table."""
        return sum(size for _, size in self._files(part))

    def land(self, part: str | int | None = None) -> int:
        """Moves the rows, or those of one part, into the table; returns the bytes it gained."""
        landed = 0
        for path, size in self._files(part):
            # A task's files of several parts share a name.
            name = os.path.basename(path) if part is None else f"{part}-{os.path.basename(path)}"
            session.move(self.spark, path, os.path.join(self.table, name))
            landed += size
        return landed

    def free(self) -> None:
        """Deletes the folder the rows waited in, with what has not landed."""
        session.free_dir(self.spark, self.waiting)


class StagedRows(StagedTable):
    """An entity's rows, typed and allowlisted, on their way into its log.

    ``parts`` is a column by which the rows can land in turn.
    """

    def __init__(self, rows: DataFrame, folder: str, entity: specs.Entity, parts: Column | None = None):
        typed = apply_allowlist(rows, entity)
        super().__init__(
            typed if parts is None else typed.withColumn("_part", parts), table_path(folder, entity.table)
        )


def append_change_log(rows: DataFrame, folder: str, entity: specs.Entity) -> int:
    """Append typed, allowlisted rows to the entity's log, creating it if missing.

    The log is only ever appended to. Returns the bytes the append added.
    """
    staged = StagedRows(rows, folder, entity)
    written = staged.land()
    staged.free()
    return written
