"""The day slice exported as JSON lines loads back as exactly the selected rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyhouse import specs
from tallyhouse.plans import changelog
from tallyhouse.sources.logs import read_log, read_logs


def test_slice_round_trip(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    logs = read_logs(spark, folder)
    sittings = logs["activiteit_changes"].filter(F.col("datum").isNotNull())
    day = sittings.select(
        F.to_date(F.from_utc_timestamp("datum", "Europe/Amsterdam")).alias("d")
    ).groupBy("d").count().orderBy(F.desc("count"), "d").first()["d"]
    out = os.path.join(scratch_dir, "jsonl")
    written = changelog.extract_day_slice(logs, day, out)
    assert written.count() > 0
    loaded = changelog.load_sample_logs(spark, out, os.path.join(scratch_dir, "logs"))
    counts = {r["log"]: r["rows"] for r in loaded.collect()}
    selected = changelog.day_slice_rows(logs, day)
    for table in specs.LOG_TABLES:
        back = read_log(spark, os.path.join(scratch_dir, "logs"), table)
        assert counts[table] == selected[table].count() == back.count()
        assert back.exceptAll(selected[table]).count() == 0
        assert selected[table].exceptAll(back).count() == 0
    chosen = {r["id"] for r in selected["activiteit_changes"].select("id").collect()}
    assert chosen and all(
        any(changelog_local_day(r["datum"]) == day for r in logs["activiteit_changes"].filter(F.col("id") == i).collect())
        for i in list(chosen)[:3]
    )


def test_a_slice_is_cut_without_shuffling_the_logs(spark, data_root):
    logs = read_logs(spark, os.path.join(data_root, "sf0.001"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # no table counts as small
    try:
        for rows in changelog.day_slice_rows(logs, dt.date(2026, 12, 1)).values():
            assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def changelog_local_day(ts: dt.datetime | None) -> dt.date | None:
    from zoneinfo import ZoneInfo

    if ts is None:
        return None
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Amsterdam")).date()
