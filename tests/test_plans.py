"""Physical plans stay JVM-side, avoid pair explosions, and prune and push down scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyhouse import session
from tallyhouse.plans import jobs
from tallyhouse.plans.models import CORE, MARTS, REPORT, STAGING, Models, Report
from tallyhouse.plans.quality import DATA_TESTS
from tallyhouse.sources.logs import read_checkpoints

MODELS = STAGING + CORE + MARTS
QUERIES = list(MODELS + REPORT) + sorted(DATA_TESTS) + [
    "latest_versions",
    "version_history",
    "state_changes_by_day",
    "decision_seat_tally",
    "party_line_breaks",
    "parties_submitting_together",
    "latest_versions_as_of",
    "checkpoint_positions",
    "checkpoint_history",
    "change_log_status",
    "scope_snapshot",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# The NULL-key branch of SQL NOT IN attaches the parent's one-row count to each row.
ONE_ROW_NESTED_LOOP = {"check_actor_has_case"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def planned(spark, folder: str, name: str):
    """The query's DataFrame; models and report tables as planned from the logs."""
    if name in MODELS:
        return Models.from_folder(spark, folder).model(name)
    if name in REPORT:
        return getattr(Report.of(Models.from_folder(spark, folder)), name)
    if name in DATA_TESTS:
        as_of = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
        return DATA_TESTS[name](Models.from_folder(spark, folder), read_checkpoints(spark, folder), as_of)
    return getattr(jobs, name)(spark, folder)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_jvm_side_without_pair_explosion(spark, data_root, name):
    plan = physical(planned(spark, os.path.join(data_root, "sf0.001"), name))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_NESTED_LOOP:
        assert "BroadcastNestedLoopJoin" not in plan


def test_feed_parsing_is_the_only_python_step(spark, data_root):
    plan = physical(jobs.parse_feed_pages(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def scan_of(plan: str, table: str) -> str:
    return next(line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line)


def test_unused_columns_are_not_read(spark, data_root):
    plan = physical(jobs.fct_party_vote(spark, os.path.join(data_root, "sf0.001")))
    votes = scan_of(plan, "stemming_changes")
    assert "besluit_id" in votes and "actor_naam" not in votes and "api_updated" not in votes


def test_load_time_filter_reaches_the_scan(spark, data_root):
    plan = physical(jobs.latest_versions_as_of(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in scan_of(plan, "stemming_changes")


def test_agreement_reads_the_votes_once_without_a_self_join(spark, data_root):
    plan = physical(planned(spark, os.path.join(data_root, "sf0.001"), "mart_party_agreement"))
    assert plan.count("stemming_changes.parquet") == 1
    assert "SortMergeJoin" not in plan and "Generate inline" in plan


def test_only_small_tables_are_sent_through_the_driver(spark):
    session.configure(spark)
    decisions, votes = spark.range(500_000), spark.range(5_000_000)  # 4 MB and 40 MB
    parties = spark.range(20)
    plans = [votes.join(t, "id")._jdf.queryExecution().executedPlan().toString() for t in (decisions, parties)]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False, True]
