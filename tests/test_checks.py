"""Each data check finds a violation planted in small, made-up tables."""

from __future__ import annotations

import datetime as dt
from tallyhouse.plans import quality


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)

    def status(hours_old):
        rows = [] if hours_old is None else [
            ("Stemming", 1, "feed", "b", as_of - dt.timedelta(hours=hours_old))
        ]
        from tallyhouse import specs

        cps = spark.createDataFrame(rows, specs.CHECKPOINT_SCHEMA)
        return quality.check_freshness(cps, as_of).first()["status"]

    assert [status(h) for h in (10, 30, 31, 54, 55, None)] == ["pass", "pass", "warn", "warn", "fail", "fail"]


def test_a_version_differs_when_its_origins_disagree(spark):
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("same", at, "snapshot", "s1", 1), ("same", at, "feed", "s1", 1), ("same", at, "feed", "s1", 1),
        ("null", at, "snapshot", None, 1), ("null", at, "feed", "s1", 2),
        ("feed only", at, "feed", "s1", 1), ("feed only", at, "feed", "s2", 1),
        ("no time", None, "snapshot", "s1", 1), ("no time", None, "feed", "s2", 1),
    ]
    log = spark.createDataFrame(
        rows, "id string, source_updated timestamp, origin string, fractie_id string, gewicht bigint"
    ).selectExpr("*", "false as deleted")
    found = quality.check_feed_snapshot_parity({"fractie_zetel_changes": log}).collect()
    assert [(r["id"], r["columns"]) for r in found] == [("null", ["fractie_id", "gewicht"])]
