"""Marts: additive monthly counts, stored as tables so months add up to terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import local_date, month_start
from tallyhouse.operators.pairs import pair_counts
from tallyhouse.plans.core import SCOPE_START, TERMS, Term, in_calendar, term_of

CAST_VOTES = ("for", "against")
NO_PARTY_LABEL = "no party recorded"


def mart_party_agreement(keyed_votes: DataFrame) -> DataFrame:
    """Per term, month and party pair: decisions both voted for or against, and alike.

    Votes are first counted per (decision, party, vote), which bounds the rows of a
    decision by the number of party keys times two however many votes repeat; the
    pair join then multiplies those counts, so repeated records still double count
    as the model requires, without ever emitting one row per pair of vote rows.
    """
    cast = keyed_votes.filter(F.col("vote").isin(*CAST_VOTES))
    return pair_counts(
        cast,
        group="decision_id",
        member="party",
        label="vote",
        carry=("term_id", "month_start"),
        left_name="party_a",
        right_name="party_b",
        pairs_name="decisions_both_voted",
        same_name="decisions_same_vote",
    ).select(
        "term_id",
        "month_start",
        "party_a",
        "party_b",
        "decisions_both_voted",
        "decisions_same_vote",
    )


def mart_party_participation(keyed_votes: DataFrame) -> DataFrame:
    vote = F.col("vote")
    return keyed_votes.groupBy("term_id", "month_start", "party").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(vote.isin(*CAST_VOTES)).alias("took_part"),
        F.count_if(vote == "not_voted").alias("not_voted"),
        F.count_if(F.col("is_mistake")).alias("declared_mistakes"),
        F.max("party_size").alias("seats"),
    )


def _outcome_counts() -> list:
    return [
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    ]


def _decided_links(
    dim_decision_df: DataFrame,
    decision_cases: DataFrame,
    dim_case_df: DataFrame,
    scope_start: dt.date,
    as_of: dt.date | None,
    terms: tuple[Term, ...],
) -> DataFrame:
    """Decision-case links of decisions with an outcome, typed and dated."""
    decided = dim_decision_df.filter(F.col("outcome").isNotNull()).select(
        "decision_id", "decided_on", "outcome"
    )
    d = F.col("decided_on")
    return (
        decided.filter(in_calendar(d, scope_start, as_of))
        .join(decision_cases, "decision_id")
        .join(dim_case_df.select("case_id", "case_type"), "case_id")
        .select(
            "case_id",
            term_of(d, terms).alias("term_id"),
            month_start(d).alias("month_start"),
            "case_type",
            "outcome",
        )
    )


def mart_outcomes_monthly(
    dim_decision_df: DataFrame,
    decision_cases: DataFrame,
    dim_case_df: DataFrame,
    scope_start: dt.date = SCOPE_START,
    as_of: dt.date | None = None,
    terms: tuple[Term, ...] = TERMS,
) -> DataFrame:
    links = _decided_links(dim_decision_df, decision_cases, dim_case_df, scope_start, as_of, terms)
    return links.groupBy("term_id", "month_start", "case_type").agg(*_outcome_counts())


def submitter_parties(case_submitters: DataFrame) -> DataFrame:
    """Distinct (case, submitting party label); co-submitters are not counted."""
    return (
        case_submitters.filter(F.col("relation") == "submitter")
        .select(
            "case_id",
            F.coalesce(F.col("actor_party"), F.lit(NO_PARTY_LABEL)).alias("submitter_party"),
        )
        .distinct()
    )


def mart_outcomes_by_submitter(
    dim_decision_df: DataFrame,
    decision_cases: DataFrame,
    dim_case_df: DataFrame,
    case_submitters: DataFrame,
    scope_start: dt.date = SCOPE_START,
    as_of: dt.date | None = None,
    terms: tuple[Term, ...] = TERMS,
) -> DataFrame:
    links = _decided_links(dim_decision_df, decision_cases, dim_case_df, scope_start, as_of, terms)
    return (
        links.join(submitter_parties(case_submitters), "case_id")
        .groupBy("term_id", "submitter_party", "case_type")
        .agg(*_outcome_counts())
    )


def mart_overview(stg_votes: DataFrame, dim_decision_df: DataFrame) -> DataFrame:
    """One row of headline counts, from one pass over the current votes.

    Votes are first counted per decision (party votes, roll-call votes, newest
    change), with map-side partial aggregation; that one row per decision meets the
    in-scope decisions in a left join, and a global sum gives every figure. Distinct
    decision counts are counts of decisions with at least one vote, so no distinct
    aggregation multiplies the rows, and no one-row results are cross-joined.
    """
    per_decision = stg_votes.groupBy("decision_id").agg(
        F.count_if(F.col("member_id").isNull()).alias("_party_votes"),
        F.count_if(F.col("member_id").isNotNull()).alias("_member_votes"),
        F.max("source_updated").alias("_newest"),
    )
    decisions = dim_decision_df.select("decision_id", "decided_on", F.lit(True).alias("_in_scope"))
    scoped = F.coalesce(F.col("_in_scope"), F.lit(False))
    party = scoped & (F.col("_party_votes") > 0)
    member = scoped & (F.col("_member_votes") > 0)
    return per_decision.join(decisions, "decision_id", "left").agg(
        F.count_if(party).alias("decisions_voted"),
        F.coalesce(F.sum(F.when(scoped, F.col("_party_votes"))), F.lit(0)).cast("bigint").alias("party_votes"),
        F.count_if(member).alias("roll_call_decisions"),
        F.coalesce(F.sum(F.when(scoped, F.col("_member_votes"))), F.lit(0)).cast("bigint").alias("member_votes"),
        F.min(F.when(party, F.col("decided_on"))).alias("first_vote_on"),
        F.max(F.when(party, F.col("decided_on"))).alias("last_vote_on"),
        local_date(F.max("_newest")).alias("latest_source_change_on"),
    )
