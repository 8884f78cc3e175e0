"""Streaming ingestion of feed pages into change logs, and the snapshot bootstrap.

Logs, pages and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tallyhouse import specs
from tallyhouse.plans import loading
from tallyhouse.sources.logs import read_checkpoints, read_log, table_path
from tallyhouse.streaming import ingest
from tests.test_feed import PERSON, entry, page

UTC = dt.timezone.utc


def seed(spark, folder, with_log=True):
    person = specs.BY_NAME["Persoon"]
    row = {c: None for c in person.column_names}
    row.update(id="p0", deleted=False, origin="snapshot", batch_id="snapshot-Persoon-x-0",
               loaded_at=dt.datetime(2026, 10, 1, tzinfo=UTC))
    if with_log:
        spark.createDataFrame([tuple(row[c] for c in person.column_names)], person.schema).write.parquet(
            table_path(folder, person.table)
        )
    spark.createDataFrame(
        [("Persoon", 10, "bootstrap", "snapshot-Persoon-x-0", dt.datetime(2026, 10, 1, tzinfo=UTC))],
        specs.CHECKPOINT_SCHEMA,
    ).write.parquet(table_path(folder, "checkpoints"))


def write_pages(spark, folder, bodies, first_id=1):
    rows = [(first_id + i, "Persoon", "u", dt.datetime(2027, 1, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, specs.FEED_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_lands_above_checkpoint_once_then_idles(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    pages = os.path.join(scratch_dir, "pages")
    seed(spark, logs)
    body = page(entry(9, PERSON, id_="old"), entry(11, PERSON, id_="p1"), entry(12, "", id_="p0", deleted="true"))
    write_pages(spark, pages, [body, body])
    write_pages(spark, pages, [page(entry(13, PERSON, id_="p3"), entry(11, PERSON, id_="p1"))], first_id=10)

    stamp = ingest.ingest_feed_changes(spark, pages, logs, pages_per_trigger=1, pages_per_batch=1)
    landed = ingest.landed_rows(spark, logs, stamp)
    assert sorted(r["resume_token"] for r in landed.collect()) == [11, 12, 13]
    log = read_log(spark, logs, "persoon_changes")
    assert log.count() == 4 and log.filter("resume_token = 11").first()["achternaam"] == "  Jansen & Zn "
    cps = read_checkpoints(spark, logs).filter(F.col("mode") == "feed")
    assert cps.agg(F.max("resume_token")).first()[0] == 13
    assert cps.count() == 2  # one checkpoint per fetched page that landed changes

    again = ingest.ingest_feed_changes(spark, pages, logs)
    assert ingest.landed_rows(spark, logs, again).count() == 0
    idle = read_checkpoints(spark, logs).filter(F.col("mode") == "idle").collect()
    assert [(r["entity"], r["resume_token"]) for r in idle] == [("Persoon", 13)]
    ledger = spark.read.parquet(table_path(logs, "storage_ledger"))
    assert ledger.filter("bytes_written > 0").count() >= 1


def test_restart_lands_pages_below_the_last_checkpoint(spark, scratch_dir, monkeypatch):
    """The first file has the higher tokens; the run stops before the second."""
    logs, pages = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "pages")
    seed(spark, logs)
    write_pages(spark, pages, [page(entry(13, PERSON, id_="p3"), entry(14, PERSON, id_="p4"))])
    time.sleep(1.1)  # the stream takes files by age
    write_pages(spark, pages, [page(entry(11, PERSON, id_="p1"), entry(12, PERSON, id_="p2"))], first_id=50)
    land = ingest.FeedBatchWriter._land_chunk
    chunks = []

    def stop_at_the_second(self, staged, tokens):
        chunks.append(tokens)
        if len(chunks) == 2:
            raise RuntimeError("stopped")
        land(self, staged, tokens)

    monkeypatch.setattr(ingest.FeedBatchWriter, "_land_chunk", stop_at_the_second)
    with pytest.raises(Exception, match="stopped"):
        ingest.ingest_feed_changes(spark, pages, logs, pages_per_trigger=1)
    tokens = read_log(spark, logs, "persoon_changes").filter("origin = 'feed'").select("resume_token")
    assert sorted(r[0] for r in tokens.collect()) == [13, 14]
    assert read_checkpoints(spark, logs).agg(F.max("resume_token")).first()[0] == 14

    monkeypatch.setattr(ingest.FeedBatchWriter, "_land_chunk", land)
    ingest.ingest_feed_changes(spark, pages, logs, pages_per_trigger=1)
    tokens = read_log(spark, logs, "persoon_changes").filter("origin = 'feed'").select("resume_token")
    assert sorted({r[0] for r in tokens.collect()}) == [11, 12, 13, 14]


def test_each_chunk_is_checkpointed_before_the_next(spark, scratch_dir, monkeypatch):
    logs, pages = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "pages")
    seed(spark, logs)
    write_pages(spark, pages, [page(entry(11, PERSON, id_="p1")), page(entry(12, PERSON, id_="p2"))])
    land = ingest.FeedBatchWriter._land_chunk

    def stop_after_the_first(self, staged, tokens):
        if self.landed:
            raise RuntimeError("stopped")
        land(self, staged, tokens)

    monkeypatch.setattr(ingest.FeedBatchWriter, "_land_chunk", stop_after_the_first)
    with pytest.raises(Exception, match="stopped"):
        ingest.ingest_feed_changes(spark, pages, logs, pages_per_batch=1)
    feed_rows = read_log(spark, logs, "persoon_changes").filter("origin = 'feed'").collect()
    checkpoints = read_checkpoints(spark, logs).filter("mode = 'feed'").collect()
    assert [r["resume_token"] for r in feed_rows] == [r["resume_token"] for r in checkpoints] == [11]


def test_chunks_hold_pages_however_far_apart_their_numbers_lie(spark, scratch_dir):
    logs, pages = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "pages")
    seed(spark, logs)
    for i in range(5):
        write_pages(spark, pages, [page(entry(11 + i, PERSON, id_=f"p{i}"))], first_id=1 + 1000 * i)
    ingest.ingest_feed_changes(spark, pages, logs, pages_per_batch=2)
    checkpoints = read_checkpoints(spark, logs).filter("mode = 'feed'").collect()
    assert sorted(r["resume_token"] for r in checkpoints) == [12, 14, 15]
    ledger = spark.read.parquet(table_path(logs, "storage_ledger")).collect()
    path = table_path(logs, "persoon_changes")
    landed = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f[0].isdigit()]
    assert sorted(r["bytes_written"] for r in ledger) == sorted(landed)


def test_pages_of_one_file_are_parsed_by_many_tasks(spark, scratch_dir):
    write_pages(spark, scratch_dir, [page(entry(11 + i, PERSON)) for i in range(3)])
    stream = spark.readStream.schema(specs.FEED_PAGE_SCHEMA).parquet(scratch_dir)
    plan = ingest.new_changes(stream, {"Persoon": 10})._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression [fetch_id" in plan[plan.index("MapInPandas"):]


def test_missing_log_with_checkpoint_fails(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    seed(spark, logs, with_log=False)
    with pytest.raises(ingest.MissingLog):
        ingest.ingest_feed_changes(spark, os.path.join(scratch_dir, "none"), logs)


def test_entity_never_bootstrapped_fails(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    pages = os.path.join(scratch_dir, "pages")
    seed(spark, logs)
    write_pages(spark, pages, [page(entry(20, "<d:soort>Voor</d:soort>", entity="stemming", id_="s1"))])
    with pytest.raises(Exception, match="never bootstrapped"):
        ingest.ingest_feed_changes(spark, pages, logs)


def odata_page(items):
    return '{"value":[' + ",".join(items) + "]}"


def snapshot_pages(spark, *pages):
    at = dt.datetime(2027, 1, 1, tzinfo=UTC)
    rows = [(i, entity, i, head, at, body) for i, (entity, head, body) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, specs.SNAPSHOT_PAGE_SCHEMA)


def test_initial_load_lands_the_feed_after_the_snapshot(spark, scratch_dir):
    logs, feed_pages = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "pages")
    people = odata_page(['{"Id":"p1","GewijzigdOp":"2026-09-10T13:30:01Z"}', '{"Id":"p2"}', '{"Id":"p2"}'])
    snapshot = snapshot_pages(spark, ("Persoon", 10, people), ("Fractie", 10, odata_page([])))
    body = page(entry(9, PERSON, id_="old"), entry(11, PERSON, id_="p3"), entry(12, "", id_="p1", deleted="true"))
    write_pages(spark, feed_pages, [body, body])
    got = {r["entity"]: tuple(r)[1:] for r in loading.initial_load(spark, snapshot, feed_pages, logs).collect()}
    assert len(got) == len(specs.ENTITIES)
    assert got["Persoon"] == (3, 2, 12, 2)  # p2 and p3 live on
    assert got["Fractie"] == (0, 0, 10, 0)
    assert got["Zaak"] == (0, 0, None, 0)  # no page, not even an empty one


def test_bootstrap_lands_snapshot_and_records_head(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    items = [
        '{"Id":"f1","GewijzigdOp":"2026-09-10T13:30:01.867+02:00","ApiGewijzigdOp":"2026-09-10T11:30:11.4840038Z",'
        '"Afkorting":"ABC","NaamNL":"Partij","NaamEN":null,"AantalZetels":3,"Nummer":7,'
        '"DatumActief":"2020-01-01T00:00:00+01:00","DatumInactief":null,"Geheim":"x"}',
        '{"Id":"f2","Verwijderd":true,"GewijzigdOp":"2026-09-11T10:00:00Z"}',
    ]
    pages = snapshot_pages(spark, ("Fractie", 500, odata_page(items)))
    summary = loading.bootstrap_snapshot(spark, pages, logs)
    assert [(r["entity"], r["rows"], r["checkpoint"]) for r in summary.collect()] == [("Fractie", 2, 500)]
    log = {r["id"]: r for r in read_log(spark, logs, "fractie_changes").collect()}
    assert log["f1"]["naam_nl"] == "Partij" and log["f1"]["aantal_zetels"] == 3
    assert log["f1"]["source_updated"] == dt.datetime(2026, 9, 10, 11, 30, 1, 867000)
    assert not log["f1"]["deleted"] and log["f2"]["deleted"] and log["f2"]["resume_token"] is None
    cp = read_checkpoints(spark, logs).first()
    assert (cp["entity"], cp["resume_token"], cp["mode"]) == ("Fractie", 500, "bootstrap")
    with pytest.raises(loading.AlreadyBootstrapped):
        loading.bootstrap_snapshot(spark, pages, logs)
    loading.bootstrap_snapshot(spark, pages, logs, force=True)
    assert read_log(spark, logs, "fractie_changes").count() == 4


def test_crash_between_rows_and_checkpoint_changes_no_current_state(spark, scratch_dir):
    """A run that appended rows but died before its checkpoint, then a rerun, resolves
    to the same current state as one clean run."""
    from tallyhouse.operators.versions import latest_versions

    clean, crashed = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "crashed")
    pages = os.path.join(scratch_dir, "pages")
    for folder in (clean, crashed):
        seed(spark, folder)
    body = page(entry(11, PERSON, id_="p1"), entry(12, "", id_="p0", deleted="true"), entry(13, PERSON, id_="p3"))
    write_pages(spark, pages, [body])
    ingest.ingest_feed_changes(spark, pages, clean)
    # The crashed run's rows reached the log; its checkpoint and stream offsets did not.
    read_log(spark, clean, "persoon_changes").filter("origin = 'feed'").write.mode("append").parquet(
        table_path(crashed, "persoon_changes")
    )
    ingest.ingest_feed_changes(spark, pages, crashed)
    state = [
        latest_versions(read_log(spark, f, "persoon_changes")).drop("batch_id", "loaded_at").collect()
        for f in (clean, crashed)
    ]
    assert sorted(state[0]) == sorted(state[1])
    assert read_checkpoints(spark, crashed).agg(F.max("resume_token")).first()[0] == 13


def test_allowlist_drops_undeclared_columns(spark):
    from tallyhouse.sources.logs import apply_allowlist

    person = specs.BY_NAME["Persoon"]
    # Made up for the test: a private field next to declared ones.
    df = spark.createDataFrame([("p1", "Jansen", "1970-01-01")], "id string, achternaam string, geboortedatum string")
    out = apply_allowlist(df, person)
    assert out.columns == person.column_names
    assert out.first()["achternaam"] == "Jansen" and out.first()["deleted"] is None
    for entity in specs.ENTITIES:
        assert len(set(entity.column_names)) == len(entity.column_names)
