"""Wiring of the model graph: ten change logs in, every staging, core and mart model out.

``Models`` builds each model once, lazily, from the models it depends on, so a job
that needs several models composes a single logical plan in which shared inputs
(current votes, in-scope decisions) appear once and Spark can reuse their
exchanges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import core, marts, report, staging
from tallyhouse.sources.logs import read_logs

STAGING = tuple(staging.STAGING_MODELS)
CORE = (
    "dim_term",
    "dim_date",
    "dim_party",
    "dim_case",
    "dim_decision",
    "bridge_party_membership",
    "dim_member",
    "bridge_decision_case",
    "bridge_case_submitter",
    "fct_party_vote",
    "fct_member_vote",
    "party_votes_keyed",
)
MARTS = (
    "mart_party_agreement",
    "mart_party_participation",
    "mart_outcomes_monthly",
    "mart_outcomes_by_submitter",
    "mart_overview",
)
REPORT = (
    "party_seat_order",
    "participation_by_term",
    "agreement_matrix",
    "motions_monthly",
    "motions_by_party",
)


class Models:
    def __init__(
        self,
        spark: SparkSession,
        logs: dict[str, DataFrame],
        scope_start: dt.date = core.SCOPE_START,
        as_of: dt.date | None = None,
        terms: tuple[core.Term, ...] = core.TERMS,
        preset: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.logs = logs
        self.scope_start = scope_start
        self.as_of = as_of
        self.terms = terms
        for name, df in (preset or {}).items():
            self.set(name, df)

    def set(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (say, a materialized table) as model ``name`` from now on.

        Models not yet built then build on it; those already built keep their plan.
        """
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise KeyError(f"unknown model {name!r}")
        self.__dict__[name] = df

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Models":
        return cls(spark, read_logs(spark, folder), **kwargs)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _stage(self, name: str) -> DataFrame:
        return staging.stage(name, self.logs[staging.log_of(name)])

    # staging
    @cached_property
    def stg_votes(self) -> DataFrame:
        return self._stage("stg_votes")

    @cached_property
    def stg_decisions(self) -> DataFrame:
        return self._stage("stg_decisions")

    @cached_property
    def stg_agenda_items(self) -> DataFrame:
        return self._stage("stg_agenda_items")

    @cached_property
    def stg_sittings(self) -> DataFrame:
        return self._stage("stg_sittings")

    @cached_property
    def stg_cases(self) -> DataFrame:
        return self._stage("stg_cases")

    @cached_property
    def stg_case_actors(self) -> DataFrame:
        return self._stage("stg_case_actors")

    @cached_property
    def stg_members(self) -> DataFrame:
        return self._stage("stg_members")

    @cached_property
    def stg_parties(self) -> DataFrame:
        return self._stage("stg_parties")

    @cached_property
    def stg_party_seats(self) -> DataFrame:
        return self._stage("stg_party_seats")

    @cached_property
    def stg_seat_assignments(self) -> DataFrame:
        return self._stage("stg_seat_assignments")

    # core
    @cached_property
    def dim_term(self) -> DataFrame:
        return core.dim_term(self.spark, self.terms)

    @cached_property
    def dim_date(self) -> DataFrame:
        return core.dim_date(self.spark, self.scope_start, self.as_of, self.terms)

    @cached_property
    def dim_party(self) -> DataFrame:
        return core.dim_party(self.stg_parties)

    @cached_property
    def dim_case(self) -> DataFrame:
        return core.dim_case(self.stg_cases)

    @cached_property
    def scoped_decisions(self) -> DataFrame:
        return core.decisions_in_scope(
            self.stg_decisions, self.stg_agenda_items, self.stg_sittings, self.scope_start
        )

    @cached_property
    def dim_decision(self) -> DataFrame:
        return core.dim_decision(self.scoped_decisions)

    @cached_property
    def bridge_party_membership(self) -> DataFrame:
        return core.bridge_party_membership(
            self.stg_seat_assignments, self.stg_party_seats, self.scope_start
        )

    @cached_property
    def dim_member(self) -> DataFrame:
        return core.dim_member(
            self.stg_members, self.bridge_party_membership, self.stg_votes, self.stg_case_actors
        )

    @cached_property
    def bridge_decision_case(self) -> DataFrame:
        return core.bridge_decision_case(self.scoped_decisions)

    @cached_property
    def bridge_case_submitter(self) -> DataFrame:
        return core.bridge_case_submitter(self.stg_case_actors, self.dim_case)

    @cached_property
    def scoped_votes(self) -> DataFrame:
        return core.votes_in_scope(self.stg_votes, self.dim_decision)

    @cached_property
    def fct_party_vote(self) -> DataFrame:
        return core.fct_party_vote(self.scoped_votes)

    @cached_property
    def fct_member_vote(self) -> DataFrame:
        return core.fct_member_vote(self.scoped_votes, self.bridge_party_membership)

    @cached_property
    def party_votes_keyed(self) -> DataFrame:
        return core.party_votes_keyed(
            self.fct_party_vote, self.dim_party, self.scope_start, self.as_of, self.terms
        )

    # marts
    @cached_property
    def mart_party_agreement(self) -> DataFrame:
        return marts.mart_party_agreement(self.party_votes_keyed)

    @cached_property
    def mart_party_participation(self) -> DataFrame:
        return marts.mart_party_participation(self.party_votes_keyed)

    @cached_property
    def mart_outcomes_monthly(self) -> DataFrame:
        return marts.mart_outcomes_monthly(
            self.dim_decision,
            self.bridge_decision_case,
            self.dim_case,
            self.scope_start,
            self.as_of,
            self.terms,
        )

    @cached_property
    def mart_outcomes_by_submitter(self) -> DataFrame:
        return marts.mart_outcomes_by_submitter(
            self.dim_decision,
            self.bridge_decision_case,
            self.dim_case,
            self.bridge_case_submitter,
            self.scope_start,
            self.as_of,
            self.terms,
        )

    @cached_property
    def mart_overview(self) -> DataFrame:
        return marts.mart_overview(self.stg_votes, self.dim_decision)


class Report:
    """Report tables over a set of marts (built in memory or read back as tables).

    Marts are fetched by name only when a report table needs them, so building one
    report table never plans the marts it does not read.
    """

    def __init__(
        self,
        marts: Callable[[str], DataFrame],
        min_shared: int = report.MIN_SHARED,
        symmetric: bool = True,
    ):
        self._marts = marts
        self.min_shared = min_shared
        self.symmetric = symmetric

    @classmethod
    def of(cls, models: Models, **kwargs) -> "Report":
        return cls(models.model, **kwargs)

    @classmethod
    def over(cls, marts: dict[str, DataFrame], **kwargs) -> "Report":
        return cls(marts.__getitem__, **kwargs)

    @cached_property
    def participation(self) -> DataFrame:
        return self._marts("mart_party_participation")

    @cached_property
    def agreement(self) -> DataFrame:
        return self._marts("mart_party_agreement")

    @cached_property
    def outcomes_monthly(self) -> DataFrame:
        return self._marts("mart_outcomes_monthly")

    @cached_property
    def outcomes_by_submitter(self) -> DataFrame:
        return self._marts("mart_outcomes_by_submitter")

    @cached_property
    def party_seat_order(self) -> DataFrame:
        return report.party_seat_order(self.participation)

    @cached_property
    def participation_by_term(self) -> DataFrame:
        return report.participation_by_term(self.participation)

    @cached_property
    def agreement_matrix(self) -> DataFrame:
        return report.agreement_matrix(self.agreement, self.min_shared, self.symmetric)

    @cached_property
    def motions_monthly(self) -> DataFrame:
        return report.motions_monthly(self.outcomes_monthly)

    @cached_property
    def motions_by_party(self) -> DataFrame:
        return report.motions_by_party(self.outcomes_by_submitter, self.party_seat_order)
