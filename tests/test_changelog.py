"""Status lines and checkpoint views over small made-up bookkeeping tables."""

from __future__ import annotations

import datetime as dt
import os

from tallyhouse import specs
from tallyhouse.plans import changelog, jobs
from tallyhouse.sources.logs import read_log, table_path

UTC = dt.timezone.utc


def test_status_marks_absent_logs_and_missing_checkpoints(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    for table in ("stemming_changes", "fractie_changes"):
        read_log(spark, source, table).write.parquet(table_path(scratch_dir, table))
    spark.createDataFrame(
        [("Stemming", 7, "feed", "b1", dt.datetime(2027, 1, 9, tzinfo=UTC)),
         ("Stemming", 9, "idle", "b2", dt.datetime(2027, 1, 8, tzinfo=UTC)),
         ("Besluit", 3, "bootstrap", "b3", dt.datetime(2026, 10, 1, tzinfo=UTC))],
        specs.CHECKPOINT_SCHEMA,
    ).write.parquet(table_path(scratch_dir, "checkpoints"))
    rows = {r["entity"]: r for r in jobs.change_log_status(spark, scratch_dir).collect()}
    assert list(rows) == [e.name for e in specs.ENTITIES]
    assert rows["Stemming"]["rows"] == read_log(spark, source, "stemming_changes").count()
    assert rows["Stemming"]["checkpoint"] == 9 and rows["Stemming"]["age_days"] >= 0
    assert rows["Besluit"]["rows"] is None and rows["Besluit"]["checkpoint"] == 3
    assert rows["Besluit"]["age_days"] is None
    assert rows["Fractie"]["checkpoint"] is None and rows["Fractie"]["rows"] is not None


def test_history_is_the_newest_twenty_ranked(spark):
    base = dt.datetime(2026, 12, 1, tzinfo=UTC)
    rows = [("Stemming", i, "feed", f"b{i}", base + dt.timedelta(hours=i)) for i in range(30)]
    rows += [("Besluit", 99, "feed", "x", base + dt.timedelta(days=90))]
    cps = spark.createDataFrame(rows, specs.CHECKPOINT_SCHEMA)
    got = [(r["rank"], r["resume_token"]) for r in changelog.checkpoint_history(cps).orderBy("rank").collect()]
    assert got == [(k + 1, 29 - k) for k in range(20)]
    positions = {r["entity"]: (r["resume_token"], r["rows"]) for r in changelog.checkpoint_positions(cps).collect()}
    assert positions == {"Stemming": (29, 30), "Besluit": (99, 1)}
