"""Version resolution: newest version per id, then tombstones dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse import specs
from tallyhouse.functions.dates import local_date
from tallyhouse.operators.versions import latest_versions, state_changes, version_intervals
from tallyhouse.plans import staging

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 10, day, hour, minute, tzinfo=UTC)


def vote_rows():
    """Made-up vote versions covering every ordering rule (8 rows, 3 ids survive)."""
    base = dict(
        besluit_id="d1", fractie_grootte=10, actor_naam="A", actor_fractie="A",
        vergissing=False, persoon_id=None, fractie_id="p1",
    )
    rows = [
        # v1: snapshot then a feed row with the same source time: the feed row wins.
        dict(id="v1", deleted=False, source_updated=ts(1), resume_token=None, origin="snapshot",
             loaded_at=ts(1, 5), soort="Voor"),
        dict(id="v1", deleted=False, source_updated=ts(1), resume_token=100, origin="feed",
             loaded_at=ts(2, 5), soort="Tegen"),
        # v2: deleted, then revived by a newer live version.
        dict(id="v2", deleted=True, source_updated=ts(3), resume_token=200, origin="feed",
             loaded_at=ts(3, 5), soort=None),
        dict(id="v2", deleted=False, source_updated=ts(4), resume_token=300, origin="feed",
             loaded_at=ts(4, 5), soort="Niet deelgenomen"),
        # v3: an old live version re-sent later must not revive a newer tombstone.
        dict(id="v3", deleted=False, source_updated=ts(1), resume_token=150, origin="feed",
             loaded_at=ts(1, 6), soort="Voor"),
        dict(id="v3", deleted=True, source_updated=ts(5), resume_token=400, origin="feed",
             loaded_at=ts(5, 5), soort=None),
        dict(id="v3", deleted=False, source_updated=ts(1), resume_token=500, origin="feed",
             loaded_at=ts(6, 5), soort="Voor"),
        # v4: a crash replay (same token and content) resolves to the later load.
        dict(id="v4", deleted=False, source_updated=ts(2), resume_token=250, origin="feed",
             loaded_at=ts(7, 5), soort="odd text"),
    ]
    out = []
    for r in rows:
        full = dict(base, api_updated=r["source_updated"], batch_id=f"b-{r['loaded_at']:%d%H}", **r)
        if full["deleted"]:
            full.update(besluit_id=None, fractie_grootte=None, actor_naam=None, actor_fractie=None,
                        vergissing=None, fractie_id=None)
        out.append(tuple(full[c] for c in specs.BY_NAME["Stemming"].column_names))
    return out


def vote_log(spark, rows=None):
    return spark.createDataFrame(rows or vote_rows(), specs.BY_NAME["Stemming"].schema)


def test_golden_version_case(spark):
    current = staging.stage("stg_votes", vote_log(spark))
    got = {r["vote_id"]: (r["vote_nl"], r["vote"]) for r in current.collect()}
    assert got == {
        "v1": ("Tegen", "against"),
        "v2": ("Niet deelgenomen", "not_voted"),
        "v4": ("odd text", None),
    }


def test_result_ignores_row_order_and_repeats(spark):
    rows = vote_rows()
    shuffled = list(reversed(rows)) + rows[:3]
    a = latest_versions(vote_log(spark)).drop("batch_id")
    b = latest_versions(vote_log(spark, shuffled)).drop("batch_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_crash_replay_picks_later_load(spark):
    rows = vote_rows()
    cols = specs.BY_NAME["Stemming"].column_names
    replay = list(rows[-1])
    replay[cols.index("loaded_at")] = ts(8, 5)
    replay[cols.index("batch_id")] = "replayed"
    current = latest_versions(vote_log(spark, rows + [tuple(replay)]))
    assert current.filter(F.col("id") == "v4").first()["batch_id"] == "replayed"


def test_null_source_time_ranks_lowest(spark):
    rows = vote_rows()
    cols = specs.BY_NAME["Stemming"].column_names
    empty = list(rows[0])
    empty[cols.index("source_updated")] = None
    empty[cols.index("resume_token")] = 999
    empty[cols.index("soort")] = "Voor"
    current = latest_versions(vote_log(spark, rows + [tuple(empty)]))
    assert current.filter(F.col("id") == "v1").first()["soort"] == "Tegen"


# (id, deleted, source time, token, load time): made-up versions, some late or repeated.
HISTORY = [
    ("a", False, None, None, ts(1)),
    ("a", False, ts(2), None, ts(2, 1)),
    ("a", False, ts(2), 7, ts(3, 1)),  # the feed's copy of the same version
    ("a", False, ts(2), 7, ts(3, 1)),
    ("a", True, ts(4), 9, ts(4, 1)),
    ("a", False, ts(3), 8, ts(5, 1)),  # late: its place is before the deletion
    ("a", False, ts(6), 10, ts(6, 1)),  # revived
    ("b", False, ts(1), 1, ts(6, 2)),
    ("b", True, ts(2), 2, ts(6, 3)),  # came and went within a day
]


def history(spark):
    return spark.createDataFrame(
        HISTORY, "id string, deleted boolean, source_updated timestamp, resume_token bigint, loaded_at timestamp"
    )


def test_intervals_follow_source_time(spark):
    rows = version_intervals(history(spark)).filter("id = 'a'").collect()
    day = lambda t: None if t is None else t.day
    got = [(day(r["valid_from"]), day(r["valid_to"]), r["deleted"], r["resume_token"]) for r in rows]
    assert sorted(got, key=lambda r: r[0] or 0) == [
        (None, 2, False, None), (2, 3, False, 7), (3, 4, False, 8), (4, 6, True, 9), (6, None, False, 10),
    ]


def test_each_day_changes_the_state_it_found(spark):
    rows = state_changes(history(spark), local_date("loaded_at", "UTC")).collect()
    assert sorted((r["loaded_on"].day, *tuple(r)[1:]) for r in rows) == [
        # day, landed, added, changed, removed
        (1, 1, 1, 0, 0), (2, 1, 0, 1, 0), (3, 2, 0, 0, 0), (4, 1, 0, 0, 1), (5, 1, 0, 0, 0), (6, 3, 1, 0, 0),
    ]
