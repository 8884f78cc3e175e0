"""Report tables: exact share rounding, the agreement matrix, and additivity."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import share4
from tallyhouse.plans import report
from tallyhouse.plans.models import Models


@pytest.mark.parametrize(
    "part, whole, expected",
    [(1, 32, 0.0312), (3, 160, 0.0187), (30, 40, 0.75), (1, 3, 0.3333), (2, 3, 0.6667), (0, 5, 0.0),
     (5, 5, 1.0), (1, 0, None)],
)
def test_share_rounds_like_the_exact_double(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p bigint, w bigint")
    assert df.select(share4(F.col("p"), F.col("w")).alias("s")).first()["s"] == expected


def test_share_matches_python_rounding_on_many_ratios(spark):
    pairs = [(p, w) for w in range(1, 400) for p in range(0, w + 1, 7)]
    df = spark.createDataFrame(pairs, "p bigint, w bigint")
    got = {(r["p"], r["w"]): r["s"] for r in df.select("p", "w", share4(F.col("p"), F.col("w")).alias("s")).collect()}
    assert all(got[(p, w)] == round(p / w, 4) for p, w in pairs)


def test_agreement_matrix_threshold_and_symmetry(spark):
    month = dt.date(2024, 1, 1)
    agreement = spark.createDataFrame(
        [(2023, month, "A", "B", 25, 20), (2023, dt.date(2024, 2, 1), "A", "B", 15, 10),
         (2023, month, "A", "C", 19, 19), (None, month, "A", "B", 99, 99)],
        "term_id bigint, month_start date, party_a string, party_b string, "
        "decisions_both_voted bigint, decisions_same_vote bigint",
    )
    rows = {(r["party_a"], r["party_b"]): r for r in report.agreement_matrix(agreement).collect()}
    assert set(rows) == {("A", "B"), ("B", "A"), ("A", "C"), ("C", "A")}
    assert (rows[("A", "B")]["both_voted"], rows[("A", "B")]["share"]) == (40, 0.75)
    assert rows[("B", "A")]["share"] == 0.75
    assert rows[("A", "C")]["share"] is None and rows[("C", "A")]["same_vote"] == 19
    one_way = report.agreement_matrix(agreement, symmetric=False)
    assert one_way.filter(F.col("party_a") >= F.col("party_b")).count() == 0


def test_months_add_up_to_terms(spark, data_root):
    models = Models.from_folder(spark, os.path.join(data_root, "sf0.01"))
    monthly = models.mart_party_participation.filter(F.col("term_id").isNotNull())
    by_term = report.participation_by_term(monthly)
    summed = monthly.groupBy("term_id", "party").agg(F.sum("decisions").alias("d"))
    joined = by_term.join(summed, ["term_id", "party"])
    assert joined.count() == by_term.count() > 0
    assert joined.filter(F.col("d") != F.col("decisions")).count() == 0
    agreement = models.mart_party_agreement
    assert agreement.filter(F.col("decisions_same_vote") > F.col("decisions_both_voted")).count() == 0
