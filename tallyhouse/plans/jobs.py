"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the change logs it needs from ``folder`` (one Parquet table per log),
builds its model with the default parameters and returns a DataFrame. Mart jobs
also publish their mart: the table is written under the warehouse folder,
replacing the earlier one, and the job returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import session, specs
from tallyhouse.plans import analysis, audit, build, changelog, loading, quality
from tallyhouse.plans.models import Models, Report
from tallyhouse.sources import feed, snapshot, tables
from tallyhouse.sources.logs import (
    path_exists,
    read_checkpoints,
    read_feed_pages,
    read_log,
    read_logs,
    read_snapshot_pages,
    read_storage_ledger,
    table_path,
)


def _models(spark: SparkSession, folder: str) -> Models:
    session.configure(spark)
    return Models.from_folder(spark, folder)


def publish(spark: SparkSession, df: DataFrame, name: str, area: str = "marts") -> DataFrame:
    """Publish ``df`` as the new build of table ``name`` and return the table as written."""
    return tables.publish(spark, df, area, name)


# staging
def stg_votes(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_votes


def stg_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_decisions


def stg_agenda_items(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_agenda_items


def stg_sittings(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_sittings


def stg_cases(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_cases


def stg_case_actors(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_case_actors


def stg_members(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_members


def stg_parties(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_parties


def stg_party_seats(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_party_seats


def stg_seat_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_seat_assignments


# core
def dim_term(spark: SparkSession, folder: str) -> DataFrame:
    """The parliamentary terms in office since the scope start."""
    return _models(spark, folder).dim_term


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar from the scope start to a year after the run date, with ISO parts and term."""
    return _models(spark, folder).dim_date


def dim_party(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_party


def dim_case(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_case


def dim_decision(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_decision


def dim_member(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_member


def bridge_party_membership(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).bridge_party_membership


def bridge_decision_case(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).bridge_decision_case


def bridge_case_submitter(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).bridge_case_submitter


def fct_party_vote(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_party_vote


def fct_member_vote(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_member_vote


def party_votes_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).party_votes_keyed


# marts, published as tables
def mart_party_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, _models(spark, folder).mart_party_agreement, "mart_party_agreement")


def mart_party_participation(spark: SparkSession, folder: str) -> DataFrame:
    return publish(
        spark, _models(spark, folder).mart_party_participation, "mart_party_participation"
    )


def mart_outcomes_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, _models(spark, folder).mart_outcomes_monthly, "mart_outcomes_monthly")


def mart_outcomes_by_submitter(spark: SparkSession, folder: str) -> DataFrame:
    return publish(
        spark, _models(spark, folder).mart_outcomes_by_submitter, "mart_outcomes_by_submitter"
    )


def mart_overview(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, _models(spark, folder).mart_overview, "mart_overview")


# report tables
def _report(spark: SparkSession, folder: str) -> Report:
    return Report.of(_models(spark, folder))


def party_seat_order(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).party_seat_order


def participation_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).participation_by_term


def agreement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).agreement_matrix


def motions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).motions_monthly


def motions_by_party(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder).motions_by_party


# voting behaviour
def decision_seat_tally(spark: SparkSession, folder: str) -> DataFrame:
    models = _models(spark, folder)
    return analysis.decision_seat_tally(models.stg_votes, models.dim_decision)


def party_line_breaks(spark: SparkSession, folder: str) -> DataFrame:
    models = _models(spark, folder)
    return analysis.party_line_breaks(models.fct_member_vote, models.dim_party, models.dim_member)


def parties_submitting_together(spark: SparkSession, folder: str) -> DataFrame:
    models = _models(spark, folder)
    return analysis.parties_submitting_together(
        models.bridge_case_submitter, models.dim_party, models.dim_case
    )


# change logs and loader bookkeeping
def version_history(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return changelog.version_history(read_logs(spark, folder))


def state_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return changelog.state_changes_by_day(read_logs(spark, folder))


def write_volume_by_step(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return loading.write_volume_by_step(read_storage_ledger(spark, folder))


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return changelog.all_latest_versions(read_logs(spark, folder))


def latest_versions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return changelog.latest_versions_as_of(read_logs(spark, folder))


def checkpoint_positions(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.checkpoint_positions(read_checkpoints(spark, folder))


def checkpoint_history(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.checkpoint_history(read_checkpoints(spark, folder))


def change_log_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status line per entity; a log missing from ``folder`` shows NULL rows and age."""
    session.configure(spark)
    logs = {
        table: read_log(spark, folder, table) if path_exists(spark, table_path(folder, table)) else None
        for table in specs.LOG_TABLES
    }
    return changelog.change_log_status(spark, logs, read_checkpoints(spark, folder))


def scope_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return changelog.scope_snapshot(read_logs(spark, folder))


def extract_day_slice(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Export the sample around ``day`` to a fresh folder; returns the rows written."""
    session.configure(spark)
    out = session.fresh_dir(spark, "day-slice")
    return changelog.extract_day_slice(read_logs(spark, folder), day, out)


# data tests
def _checked(spark: SparkSession, folder: str, check) -> DataFrame:
    return check(_models(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return build.run_check(spark, folder, quality.check_unique)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return build.run_check(spark, folder, quality.check_not_null)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return build.run_check(spark, folder, quality.check_relationships)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_accepted_values)


def check_single_row(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_single_row)


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return quality.check_freshness(read_checkpoints(spark, folder))


def check_one_party_vote(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_one_party_vote)


def check_one_vote_per_party_key(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_one_vote_per_party_key)


def check_party_seats_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_party_seats_fit)


def check_roll_call_fits(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_roll_call_fits)


def check_agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_agreement_counts)


def check_active_party(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_active_party)


def check_member_has_seat(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_member_has_seat)


def check_actor_has_case(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder, quality.check_actor_has_case)


def check_feed_snapshot_parity(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return quality.check_feed_snapshot_parity(read_logs(spark, folder))


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    return build.check_contract(spark, folder)


# warehouse jobs
def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return build.build_warehouse(spark, folder)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    return build.run_data_tests(spark, folder)


def build_report(spark: SparkSession, folder: str) -> DataFrame:
    return build.build_report(spark, folder)


# feed pages
def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return feed.distinct_entries(feed.parse_feed_pages(read_feed_pages(spark, folder)))


def parse_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return feed.parse_feed_pages(read_feed_pages(spark, folder))


def conform_feed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return feed.conformed_timestamps(_entries(spark, folder))


def resolve_feed_links(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return feed.resolved_links(_entries(spark, folder))


def land_person_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Person entries of the feed as typed, allowlisted person-log rows."""
    session.configure(spark)
    person = specs.BY_NAME["Persoon"]
    rows = feed.land_feed_rows(
        _entries(spark, folder), person, F.lit(None).cast("string"), F.current_timestamp()
    )
    return rows.drop("batch_id", "loaded_at")


# snapshot pages
def land_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the snapshot pages as a log row, in the columns that all logs share."""
    session.configure(spark)
    return snapshot.land_all_entities(read_snapshot_pages(spark, folder))


def bootstrap_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot pages landed in new logs of a fresh folder: (entity, rows, checkpoint)."""
    session.configure(spark)
    return loading.bootstrap_snapshot(
        spark, read_snapshot_pages(spark, folder), session.fresh_dir(spark, "bootstrap")
    )


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """A warehouse started from nothing in a fresh folder: the snapshot, then the feed.

    The pages are named by a pattern, since a stream reads a table that is one file only so.
    """
    session.configure(spark)
    return loading.initial_load(
        spark,
        read_snapshot_pages(spark, folder),
        f"{table_path(folder, 'feed_pages')}*",
        session.fresh_dir(spark, "initial-load"),
    )


def case_progress(spark: SparkSession, folder: str) -> DataFrame:
    models = _models(spark, folder)
    return analysis.case_progress(models.dim_case, models.bridge_decision_case, models.dim_decision)


def decisive_parties(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.decisive_parties(_models(spark, folder).party_votes_keyed)


def party_seats_over_time(spark: SparkSession, folder: str) -> DataFrame:
    models = _models(spark, folder)
    return analysis.party_seats_over_time(models.bridge_party_membership, models.dim_party)


def audit_feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return audit.audit_feed_fields(read_feed_pages(spark, folder))


def reconcile_with_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return audit.reconcile_with_snapshot(read_logs(spark, folder), read_snapshot_pages(spark, folder))


def restated_figures(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return audit.restated_figures(spark, read_logs(spark, folder))
