"""Data tests of the warehouse: each returns its violating rows; none means it passes.

The generic checks (unique keys, required columns, foreign keys, accepted values)
run over every model that declares them and return one union with the model and
column named on each row. The specific checks guard the voting facts: one vote per
party and decision, party sizes that fit the house, roll calls without double
votes, consistent agreement counts, and the known source problems that only warn.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import specs
from tallyhouse.operators import checks
from tallyhouse.plans.contracts import ACCEPTED_VALUES, CONTRACTS, RELATIONSHIPS, REQUIRED, UNIQUE_KEYS
from tallyhouse.plans.models import Models

HOUSE_SEATS = 150
FRESHNESS_AS_OF = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
WARN_AFTER_HOURS = 30
FAIL_AFTER_HOURS = 54

# Checks whose violations are known source problems: reported, never failing a run.
WARN_CHECKS = ("check_active_party", "check_member_has_seat", "check_actor_has_case")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _values(models: Models, name: str, column: str) -> DataFrame:
    """The non-NULL values of one column as text, named by model and column."""
    df = models.model(name).select(F.col(column).cast("string").alias("value"))
    return df.filter(F.col("value").isNotNull()).select(
        F.lit(name).alias("model"), F.lit(column).alias("column"), "value"
    )


def _count_values(frames: list[DataFrame], count: str) -> DataFrame:
    """One aggregation over the values of many columns."""
    return _union(frames).groupBy("model", "column", "value").agg(F.count(F.lit(1)).alias(count))


def check_unique(models: Models) -> DataFrame:
    """Repeated non-NULL values of each model's first (key) column."""
    keys = [_values(models, name, models.model(name).columns[0]) for name in UNIQUE_KEYS]
    return _count_values(keys, "occurrences").filter(F.col("occurrences") > 1)


def check_not_null(models: Models) -> DataFrame:
    """NULL counts of required columns, one pass per model."""
    frames = []
    for name, cols in REQUIRED.items():
        counts = checks.null_counts(models.model(name), cols)
        frames.append(counts.select(F.lit(name).alias("model"), "column", "nulls"))
    return _union(frames)


def check_relationships(models: Models) -> DataFrame:
    """Foreign-key values with no parent row, as text, with the rows carrying them.

    All columns that point at one parent meet it in one join, a row per distinct value.
    """
    children: dict[tuple[str, str], list[DataFrame]] = {}
    for name, col, parent, key in RELATIONSHIPS:
        children.setdefault((parent, key), []).append(_values(models, name, col))
    return _union(
        [
            _count_values(frames, "rows").join(
                models.model(parent).select(F.col(key).cast("string").alias("value")), "value", "left_anti"
            ).select("model", "column", "value", "rows")
            for (parent, key), frames in children.items()
        ]
    )


def check_accepted_values(models: Models) -> DataFrame:
    """Values of decoded columns outside their lists (exact; NULL passes)."""
    return _count_values(
        [_values(models, name, col).filter(~F.col("value").isin(*values)) for name, col, values in ACCEPTED_VALUES],
        "rows",
    )


def check_single_row(models: Models) -> DataFrame:
    return checks.check_single_row(models.mart_overview)


def check_freshness(checkpoints: DataFrame, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """One row: the newest checkpoint time, its age in hours at ``as_of``, and a status."""
    newest = checkpoints.agg(F.max("recorded_at").alias("newest_recorded_at"))
    age = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("newest_recorded_at"))) / F.lit(
        3_600_000_000.0
    )
    return newest.select(
        "newest_recorded_at",
        age.cast("double").alias("age_hours"),
        F.when(F.col("newest_recorded_at").isNull(), "fail")
        .when(age > FAIL_AFTER_HOURS, "fail")
        .when(age > WARN_AFTER_HOURS, "warn")
        .otherwise("pass")
        .alias("status"),
    )


def check_one_party_vote(models: Models) -> DataFrame:
    return checks.check_group_size(
        models.fct_party_vote, ["decision_id", "party_id"], 1, "votes"
    )


def check_one_vote_per_party_key(models: Models) -> DataFrame:
    return checks.check_group_size(models.party_votes_keyed, ["decision_id", "party"], 1, "votes")


def check_party_seats_fit(models: Models, capacity: int = HOUSE_SEATS) -> DataFrame:
    return (
        models.fct_party_vote.groupBy("decision_id")
        .agg(F.sum("party_size").cast("bigint").alias("seats"))
        .filter(F.col("seats") > capacity)
    )


def check_roll_call_fits(models: Models, capacity: int = HOUSE_SEATS) -> DataFrame:
    return (
        models.fct_member_vote.groupBy("decision_id")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.count_distinct("member_id").alias("members"),
        )
        .filter((F.col("votes") > capacity) | (F.col("votes") != F.col("members")))
    )


def check_agreement_counts(models: Models) -> DataFrame:
    agreement = models.mart_party_agreement
    return agreement.filter(F.col("decisions_same_vote") > F.col("decisions_both_voted"))


def check_active_party(models: Models) -> DataFrame:
    """Warn: party votes dated after their party record stopped being active."""
    parties = models.dim_party.select("party_id", "abbreviation", "active_until")
    return (
        models.fct_party_vote.join(parties, "party_id")
        .filter(F.col("decided_on") > F.col("active_until"))
        .select("vote_id", "abbreviation", "active_until", "decided_on")
    )


def check_member_has_seat(models: Models) -> DataFrame:
    """Warn: roll-call votes of members who held no seat that day."""
    return models.fct_member_vote.filter(F.col("seat_party_id").isNull()).select(
        "vote_id", "member_id", "decided_on"
    )


def check_actor_has_case(models: Models) -> DataFrame:
    """Warn: submitters and co-submitters whose case is not a current case (SQL NOT IN)."""
    actors = models.stg_case_actors.filter(F.col("relation_nl").isin("Indiener", "Medeindiener"))
    return checks.not_in(actors, "case_id", models.dim_case, "case_id").select(
        "case_actor_id", "case_id", "relation_nl", "source_updated"
    )


def _fingerprint(column: str, kind: str) -> Column:
    """64 bits for a value, so that long texts need not be shuffled; NULL has its own."""
    value = F.to_json(column) if kind == "links" else F.col(column)
    return F.xxhash64(value)


def check_feed_snapshot_parity(logs: dict[str, DataFrame]) -> DataFrame:
    """Versions landed by both the snapshot and the feed whose contents disagree.

    One aggregation per log: where a version has rows of both origins, a column differs
    between them exactly when its rows do not all hold one value. Values are compared by
    64-bit fingerprints, and replayed copies combine before the shuffle.
    """
    frames = []
    for table, log in logs.items():
        compared = {"deleted": "field", **{c.name: c.kind for c in specs.BY_TABLE[table].columns}}
        marks = log.filter(F.col("source_updated").isNotNull()).select(
            "id", "source_updated", "origin", *[_fingerprint(c, kind).alias(c) for c, kind in compared.items()]
        )
        versions = marks.groupBy("id", "source_updated").agg(
            F.max(F.col("origin") == "snapshot").alias("_snapshot"),
            F.max(F.col("origin") == "feed").alias("_feed"),
            *[(F.min(c) != F.max(c)).alias(c) for c in compared],
        )
        differing = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in sorted(compared)]))
        frames.append(
            versions.filter("_snapshot and _feed")
            .select(F.lit(table).alias("log"), "id", "source_updated", differing.alias("columns"))
            .filter(F.size("columns") > 0)
        )
    return _union(frames)


# The checks that models declare, whose violations the contract check counts per rule.
DECLARED_CHECKS: dict[str, Callable[[Models], DataFrame]] = {
    "check_unique": check_unique,
    "check_not_null": check_not_null,
    "check_relationships": check_relationships,
    "check_accepted_values": check_accepted_values,
    "check_single_row": check_single_row,
}


def contract_issues(models: Models) -> dict[str, list[str]]:
    """Schema differences of every contracted model (schema metadata only, no data read)."""
    return {name: checks.schema_differences(models.model(name), cols) for name, cols in CONTRACTS.items()}


def check_contract(models: Models, results: dict[str, DataFrame] | None = None) -> DataFrame:
    """Column differences and declared-check violations, a row per contracted model and rule.

    ``results`` holds the rows of the ``DECLARED_CHECKS`` where a run has already found them.
    """
    found_by = results or {name: check(models) for name, check in DECLARED_CHECKS.items()}
    rules = [(m, "contract", len(i), "; ".join(i) or None) for m, i in contract_issues(models).items()]
    declared = [(name, f"unique:{models.model(name).columns[0]}") for name in UNIQUE_KEYS]
    declared += [(name, f"not_null:{col}") for name, cols in REQUIRED.items() for col in cols]
    declared += [(name, f"relationships:{col}") for name, col, _, _ in RELATIONSHIPS]
    declared += [(name, f"accepted_values:{col}") for name, col, _ in ACCEPTED_VALUES]
    declared += [("mart_overview", "single_row")]
    rules += [(name, rule, 0, None) for name, rule in declared if name in CONTRACTS]

    def counted(violating: DataFrame, rule: str, rows: str) -> DataFrame:
        name = F.concat(F.lit(f"{rule}:"), "column")
        return violating.select("model", name.alias("rule"), F.col(rows).alias("found"))

    overview = found_by["check_single_row"].select(
        F.lit("mart_overview").alias("model"), F.lit("single_row").alias("rule"), F.lit(1).alias("found")
    )
    found = _union(
        [
            counted(found_by["check_unique"], "unique", "occurrences"),
            counted(found_by["check_not_null"], "not_null", "nulls"),
            counted(found_by["check_relationships"], "relationships", "rows"),
            counted(found_by["check_accepted_values"], "accepted_values", "rows"),
            overview,
        ]
    )
    listed = models.spark.createDataFrame(rules, "model string, rule string, differences bigint, detail string")
    violations = F.col("differences") + F.coalesce("found", F.lit(0))
    return listed.join(found.groupBy("model", "rule").agg(F.sum("found").alias("found")), ["model", "rule"], "left").select(
        "model", "rule", F.lit("error").alias("severity"), violations.cast("bigint").alias("violations"), "detail"
    )


# Every data test by name, as a function of the model graph and the raw tables.
DATA_TESTS: dict[str, Callable[[Models, DataFrame, dt.datetime], DataFrame]] = {
    "check_unique": lambda m, cp, t: check_unique(m),
    "check_not_null": lambda m, cp, t: check_not_null(m),
    "check_relationships": lambda m, cp, t: check_relationships(m),
    "check_accepted_values": lambda m, cp, t: check_accepted_values(m),
    "check_single_row": lambda m, cp, t: check_single_row(m),
    "check_freshness": lambda m, cp, t: check_freshness(cp, t),
    "check_one_party_vote": lambda m, cp, t: check_one_party_vote(m),
    "check_one_vote_per_party_key": lambda m, cp, t: check_one_vote_per_party_key(m),
    "check_party_seats_fit": lambda m, cp, t: check_party_seats_fit(m),
    "check_roll_call_fits": lambda m, cp, t: check_roll_call_fits(m),
    "check_agreement_counts": lambda m, cp, t: check_agreement_counts(m),
    "check_active_party": lambda m, cp, t: check_active_party(m),
    "check_member_has_seat": lambda m, cp, t: check_member_has_seat(m),
    "check_actor_has_case": lambda m, cp, t: check_actor_has_case(m),
    "check_feed_snapshot_parity": lambda m, cp, t: check_feed_snapshot_parity(m.logs),
    "check_contract": lambda m, cp, t: check_contract(m),
}
