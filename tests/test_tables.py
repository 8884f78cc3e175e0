"""Published tables, the calendar and the sample, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import specs
from tallyhouse.plans import changelog, report
from tallyhouse.sources import logs
from tallyhouse.sources.logs import read_logs


def test_a_party_without_name_keeps_its_row(spark):
    months = spark.createDataFrame(
        [(2021, None, dt.date(2022, 1, 1), 4, 10, 9, 1, 0), (2021, "A", dt.date(2022, 1, 1), 7, 10, 10, 0, 1), (2021, "A", dt.date(2022, 2, 1), 6, 2, 1, 1, 0)],
        "term_id bigint, party string, month_start date, seats bigint, decisions bigint, took_part bigint, not_voted bigint, declared_mistakes bigint",
    )
    rows = report.participation_by_term(months).orderBy("seat_rank").collect()
    assert [(r["party"], r["seats"], r["seat_rank"], r["decisions"], r["took_part"], r["share"]) for r in rows] == [
        ("A", 6, 1, 12, 11, 0.9167), (None, 4, 2, 10, 9, 0.9)
    ]


def test_the_sample_is_of_a_day_with_votes_and_has_whole_lines(spark, data_root, scratch_dir):
    change_logs = read_logs(spark, os.path.join(data_root, "sf0.001"))
    rows = changelog.extract_day_slice(change_logs, None, scratch_dir + "/sample")
    found = {r["log"] for r in rows.select("log").distinct().collect()}
    assert {"activiteit_changes", "besluit_changes", "stemming_changes"} <= found
    for table in ("persoon_changes", "stemming_changes"):
        lines = spark.read.text(f"{scratch_dir}/sample/{table}").limit(50).collect()
        assert lines and all(list(json.loads(r[0])) == specs.BY_TABLE[table].schema.names for r in lines)


def test_an_append_lands_whole_files_or_nothing(spark, scratch_dir):
    party = specs.BY_NAME["Fractie"]
    rows = spark.range(3).select(F.col("id").cast("string").alias("id"))
    written = logs.append_change_log(rows, scratch_dir, party)
    path = logs.table_path(scratch_dir, party.table)
    assert written == sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-"))
    broken = rows.withColumn("afkorting", F.when(F.col("id") == "2", F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        logs.append_change_log(broken, scratch_dir, party)
    assert logs.read_log(spark, scratch_dir, party.table).count() == 3
    staged = logs.StagedRows(rows, scratch_dir, party, parts=F.col("id"))
    assert logs.read_log(spark, scratch_dir, party.table).count() == 3
    assert staged.land("1") > 0
    staged.free()
    assert sorted(r["id"] for r in logs.read_log(spark, scratch_dir, party.table).collect()) == ["0", "1", "1", "2"]
