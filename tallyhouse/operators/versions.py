"""Version resolution over an append-only change log.

A change log holds every landed version of every id: snapshot rows, feed rows,
crash replays, exact repeats and tombstones. Current state is the newest version
of each id, by source time, then feed token, then load time (each descending,
NULL lowest), and an id whose newest version is a tombstone is absent.

Ranking comes before dropping tombstones: dropping first would revive an id from
an older live version. The top-1-per-key window lets Spark run a partial
``WindowGroupLimit`` before the shuffle by id, so each task sends at most one row
per id it saw, and the final pick happens after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER: tuple[str, ...] = ("source_updated", "resume_token", "loaded_at")


def version_rank(
    keys: Sequence[str] = ("id",), order: Sequence[str] = VERSION_ORDER
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return F.row_number().over(window)


def newest_versions(
    log: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """The newest row per key, tombstones included."""
    return (
        log.withColumn("_version_rank", version_rank(keys, order))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_versions(
    log: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = VERSION_ORDER,
    deleted: str = "deleted",
) -> DataFrame:
    """Current state: the newest row per key, unless that row is a tombstone."""
    newest = newest_versions(log, keys, order)
    return newest.filter(~F.coalesce(F.col(deleted), F.lit(False)))


def loaded_by(log: DataFrame, as_of: Column) -> DataFrame:
    """The log as it stood at ``as_of``: only rows loaded by then."""
    return log.filter(F.col("loaded_at") <= as_of)


def version_intervals(log: DataFrame) -> DataFrame:
    """Every version of every id with the interval in which the source held it valid.

    Rows of one id with equal ``source_updated`` are one version, for which the row with
    the highest token, then the latest load, stands. One sort per id finds both: a row
    stands for its version when the next row belongs to another, whose time ends it.
    """
    by_id = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER])
    ordered = log.select("id", "deleted", *VERSION_ORDER).select(
        "*",
        F.lead("source_updated").over(by_id).alias("valid_to"),
        F.lead(F.lit(True)).over(by_id).isNull().alias("_last"),
    )
    stands = F.col("_last") | ~F.col("valid_to").eqNullSafe(F.col("source_updated"))
    return ordered.filter(stands).select(
        "id", F.col("source_updated").alias("valid_from"), "valid_to", "deleted", "resume_token", "loaded_at"
    )


def state_changes(log: DataFrame, day: Column) -> DataFrame:
    """Per load day, how the log's current state differs from the one a day earlier.

    Per id, the running winner up to a day and the one up to the day before are two frames
    over the same sort, so a log is shuffled once however many days it spans.
    """
    winner = F.max(F.struct(*VERSION_ORDER, "deleted"))
    by_day = Window.partitionBy("id").orderBy("_day")
    upto, before = (by_day.rangeBetween(Window.unboundedPreceding, end) for end in (0, -1))
    dated = log.select(
        "id", F.coalesce("deleted", F.lit(False)).alias("deleted"), *VERSION_ORDER, F.unix_date(day).alias("_day")
    )
    # An id's first row of a day speaks for the id; the others only count as landed.
    compared = dated.select(
        "_day",
        (F.coalesce(F.lag("_day").over(by_day) != F.col("_day"), F.lit(True))).alias("_first"),
        winner.over(upto).alias("_now"),
        winner.over(before).alias("_then"),
    )
    live = F.col("_first") & ~F.col("_now.deleted")
    lived = F.col("_first") & F.coalesce(~F.col("_then.deleted"), F.lit(False))
    moved = ~F.col("_now.source_updated").eqNullSafe(F.col("_then.source_updated"))
    return compared.groupBy("_day").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(live & ~lived).alias("added"),
        F.count_if(live & lived & moved).alias("changed"),
        F.count_if(lived & ~live).alias("removed"),
    ).select(F.date_from_unix_date("_day").alias("loaded_on"), "rows_landed", "added", "changed", "removed")
