"""Report tables: the marts reshaped for the published report.

All outputs are DataFrames; ordering the report needs is exposed as a rank column
rather than by collecting sorted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import share4

MIN_SHARED = 20


def party_seat_order(participation: DataFrame) -> DataFrame:
    """Per term, each party's seats in its last month of the term, and its rank."""
    per_party = (
        participation.filter(F.col("term_id").isNotNull())
        .groupBy("term_id", "party")
        .agg(F.max_by("seats", "month_start").alias("seats"))
        .select("term_id", "party", F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"))
    )
    order = Window.partitionBy("term_id").orderBy(F.col("seats").desc(), F.col("party").asc())
    return per_party.withColumn("seat_rank", F.row_number().over(order).cast("int"))


def participation_by_term(participation: DataFrame) -> DataFrame:
    """Votes and seats of each party (one may be NULL) over a whole term."""
    sums = (
        participation.filter(F.col("term_id").isNotNull())
        .groupBy("term_id", "party")
        .agg(
            F.coalesce(F.max_by("seats", "month_start"), F.lit(0)).cast("bigint").alias("seats"),
            F.sum("decisions").cast("bigint").alias("decisions"),
            F.sum("took_part").cast("bigint").alias("took_part"),
            F.sum("not_voted").cast("bigint").alias("not_voted"),
            F.sum("declared_mistakes").cast("bigint").alias("declared_mistakes"),
            F.max("month_start").alias("last_month"),
        )
    )
    order = Window.partitionBy("term_id").orderBy(F.col("seats").desc(), F.col("party").asc())
    return sums.select(
        "term_id",
        "party",
        "seats",
        F.row_number().over(order).cast("int").alias("seat_rank"),
        "decisions",
        "took_part",
        "not_voted",
        "declared_mistakes",
        "last_month",
        share4(F.col("took_part"), F.col("decisions")).alias("share"),
    )


def agreement_matrix(
    agreement: DataFrame, min_shared: int = MIN_SHARED, symmetric: bool = True
) -> DataFrame:
    """Per term and pair: summed counts, and the share blanked below ``min_shared``.

    Months are summed first, then the threshold applies to the term's total. The
    symmetric form emits each pair in both orientations from one pass.
    """
    terms = (
        agreement.filter(F.col("term_id").isNotNull())
        .groupBy("term_id", "party_a", "party_b")
        .agg(
            F.sum("decisions_both_voted").cast("bigint").alias("both_voted"),
            F.sum("decisions_same_vote").cast("bigint").alias("same_vote"),
        )
        .withColumn(
            "share",
            F.when(
                F.col("both_voted") >= min_shared,
                share4(F.col("same_vote"), F.col("both_voted")),
            ).otherwise(F.lit(None).cast("double")),
        )
    )
    if not symmetric:
        return terms.select("term_id", "party_a", "party_b", "both_voted", "same_vote", "share")
    oriented = F.array(
        F.struct(F.col("party_a").alias("a"), F.col("party_b").alias("b")),
        F.struct(F.col("party_b").alias("a"), F.col("party_a").alias("b")),
    )
    return terms.select(
        "term_id", F.explode(oriented).alias("_o"), "both_voted", "same_vote", "share"
    ).select(
        "term_id",
        F.col("_o.a").alias("party_a"),
        F.col("_o.b").alias("party_b"),
        "both_voted",
        "same_vote",
        "share",
    )


def motions_monthly(outcomes_monthly: DataFrame) -> DataFrame:
    """Accepted and rejected motions per month across terms, labelled ``Jun 2026``."""
    return (
        outcomes_monthly.filter(F.col("case_type") == "motion")
        .groupBy("month_start")
        .agg(
            F.sum("accepted").cast("bigint").alias("accepted"),
            F.sum("rejected").cast("bigint").alias("rejected"),
        )
        .select(
            "month_start",
            F.date_format("month_start", "MMM yyyy").alias("label"),
            "accepted",
            "rejected",
        )
    )


def motions_by_party(outcomes_by_submitter: DataFrame, seat_order: DataFrame) -> DataFrame:
    """Motion outcomes of each voting party that submitted motions, in seat order."""
    motions = (
        outcomes_by_submitter.filter(F.col("case_type") == "motion")
        .groupBy("term_id", F.col("submitter_party").alias("party"))
        .agg(
            F.sum("accepted").cast("bigint").alias("accepted"),
            F.sum("rejected").cast("bigint").alias("rejected"),
        )
        .filter(F.col("accepted") + F.col("rejected") > 0)
    )
    return motions.join(seat_order, ["term_id", "party"]).select(
        "term_id",
        "party",
        "seat_rank",
        "accepted",
        "rejected",
        (F.col("accepted") / (F.col("accepted") + F.col("rejected"))).cast("double").alias("share"),
    )
