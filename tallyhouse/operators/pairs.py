"""Pairwise co-occurrence counts within groups.

For every group (a decision) and every two members (party keys) ``a < b`` present
in it, count the pairs of rows and the pairs whose labels (votes) agree.

Rows are first reduced to one row per (group, member, label) with a multiplicity,
with map-side partial aggregation, so even a group holding a large share of all
rows reaches the shuffle as at most one row per member and label per task. Each
group's few (member, label, multiplicity) entries are then gathered into one
array, and the pairs ``a < b`` are formed inside the task with higher-order
functions (JVM-side, in generated code); a pair contributes the product of its
multiplicities, so repeated rows still count in full. The work per group is
bounded by its number of distinct members and labels, never by its rows, and the
upstream plan is read once (no self join recomputes it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(
    rows: DataFrame,
    group: str,
    member: str,
    label: str,
    carry: Sequence[str] = (),
    left_name: str = "member_a",
    right_name: str = "member_b",
    pairs_name: str = "pairs",
    same_name: str = "same_label",
) -> DataFrame:
    """Counts per (carry..., member_a, member_b) over all groups.

    ``carry`` columns must be functions of the group (such as a decision's month).
    NULL members never pair.
    """
    counted = (
        rows.filter(F.col(member).isNotNull())
        .groupBy(group, *carry, member, label)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    entries = counted.groupBy(group, *carry).agg(
        F.collect_list(
            F.struct(F.col(member).alias("m"), F.col(label).alias("l"), F.col("_n").alias("n"))
        ).alias("_entries")
    )

    def pairs_with(a):
        later = F.filter("_entries", lambda b: a["m"] < b["m"])
        return F.transform(
            later,
            lambda b: F.struct(
                a["m"].alias(left_name),
                b["m"].alias(right_name),
                (a["n"] * b["n"]).alias("_weight"),
                a["l"].eqNullSafe(b["l"]).alias("_same"),
            ),
        )

    pairs = entries.select(*carry, F.inline(F.flatten(F.transform("_entries", pairs_with))))
    weight = F.col("_weight")
    return pairs.groupBy(*carry, left_name, right_name).agg(
        F.sum(weight).cast("bigint").alias(pairs_name),
        F.sum(F.when(F.col("_same"), weight).otherwise(F.lit(0))).cast("bigint").alias(same_name),
    )
