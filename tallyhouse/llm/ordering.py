"""Numbers the rows of groups of any size, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import cut


def numbered(rows: DataFrame, group: str, order: list[str], kept: list[str] | None = None) -> DataFrame:
    """``rows`` with ``place`` (from 0, in ``order`` within the ``group``), ``size`` of the group, and ``part``.

    Rows are dealt to tasks by ranges of group and order, so a large group spans many; each
    task numbers its own, and the counts of the parts before are added. ``part`` tells which
    task's share a row is in. Nulls come first, and equal rows are told apart by where they
    were read. The rows, or only their ``kept`` columns with the group, are written to the
    shared checkpoint folder once.
    """
    keys = [F.col(name).asc_nulls_first() for name in (group, *order, "row read")]
    dealt = rows.withColumn("row read", F.monotonically_increasing_id()).repartitionByRange(*keys)
    dealt = cut(
        dealt.sortWithinPartitions(*keys)
        .select(*([group, *kept] if kept else rows.columns))
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
    )
    shares = dealt.groupBy(F.col(group).alias("of"), F.col("part").alias("share"))
    shares = shares.agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    before = F.sum("rows").over(whole.orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select(
        "of",
        "share",
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("share"))
    return dealt.join(shares, same).withColumn("place", F.col("at") + F.col("shift")).drop("of", "share", "at", "shift")
