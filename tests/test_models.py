"""Every model's values over one small parliament, whose logs are made up for the tests.

The expected rows are written by hand. Swapped columns or codes change them.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tallyhouse import specs
from tallyhouse.plans import changelog, loading, quality, report
from tallyhouse.plans.models import Models

D, UTC = dt.date, dt.timezone.utc
AT = dt.datetime(2022, 6, 10, 23, 30, tzinfo=UTC)  # 11 June in Amsterdam
META = dict(deleted=False, source_updated=AT, origin="snapshot", batch_id="b", loaded_at=AT)


def midnight(year, month, day, hour=22):
    """The instant at which the day after this one begins in Amsterdam."""
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


LOGS = {
    "Activiteit": [
        dict(id="s1", datum=midnight(2022, 5, 31), vergaderjaar="2021-2022"),
        dict(id="s2", datum=midnight(2021, 3, 30), vergaderjaar="2020-2021"),  # the scope's first day
        dict(id="s3", datum=midnight(2021, 3, 29)),  # the day before
    ],
    "Agendapunt": [
        dict(id="i1", activiteit_id="s1"),
        dict(id="i2", activiteit_id="s2"),
        dict(id="i3", activiteit_id="s3"),
    ],
    "Besluit": [
        dict(id="d1", agendapunt_id="i1", stemmings_soort="Met handopsteken", besluit_soort="Stemmen - aangenomen",
             besluit_tekst="text", status="final", zaak_ids=["c1", "c1", "c2"]),
        dict(id="d2", agendapunt_id="i1", stemmings_soort="Hoofdelijk", besluit_soort="Stemmen - verworpen, hoofdelijk",
             zaak_ids=["c3"]),
        dict(id="d3", agendapunt_id="i2", stemmings_soort="Zonder stemming", besluit_soort="Ingetrokken", zaak_ids=["c1"]),
        dict(id="d4", agendapunt_id="i3", besluit_soort="Stemmen - aangenomen", zaak_ids=["c4"]),
        dict(id="d5", agendapunt_id="unknown", zaak_ids=[]),
    ],
    "Zaak": [
        dict(id="c1", nummer="n1", soort="Motie", titel="title", onderwerp="subject", status="open", vergaderjaar="2021-2022",
             gestart_op=midnight(2022, 1, 1, 23), afgedaan=True, huidige_behandelstatus="stage"),
        dict(id="c2", soort="Amendement"),
        dict(id="c3", soort="Motie"),
        dict(id="c4", soort="Brief"),
        dict(id="c5", soort="motie", gestart_op=midnight(2021, 3, 29)),
    ],
    "ZaakActor": [
        dict(id="a1", zaak_id="c1", relatie="Indiener", persoon_id="m1", fractie_id="r1", actor_naam="One", actor_fractie="AA"),
        dict(id="a2", zaak_id="c1", relatie="Medeindiener", fractie_id="r2", actor_naam="Two", actor_fractie="BB"),
        dict(id="a3", zaak_id="c1", relatie="Indiener", actor_naam="Three", actor_fractie="AA"),
        dict(id="a4", zaak_id="c3", relatie="Indiener", actor_naam="Four"),
        dict(id="a5", zaak_id="unknown", relatie="Indiener"),
        dict(id="a6", zaak_id="c1", relatie="Volgcommissie"),
    ],
    "Persoon": [dict(id="m1", achternaam="Voorbeeld")],
    "Fractie": [
        dict(id="r1", afkorting="AA", naam_nl="Partij A", naam_en="Party A", aantal_zetels=20, datum_actief=midnight(2020, 12, 31, 23)),
        dict(id="r2", afkorting="BB", datum_inactief=midnight(2022, 4, 30)),
        dict(id="r3", afkorting="AA"),
        dict(id="r4", naam_nl="Vier"),
    ],
    "FractieZetel": [dict(id="z1", fractie_id="r1"), dict(id="z2", fractie_id="r2")],
    "FractieZetelPersoon": [
        dict(id="h1", fractie_zetel_id="z1", persoon_id="m1", functie="Lid", van=midnight(2021, 12, 31, 23)),
        dict(id="h2", fractie_zetel_id="z2", persoon_id="m1", van=midnight(2020, 1, 1, 23), tot_en_met=midnight(2021, 3, 30)),
        dict(id="h3", fractie_zetel_id="z2", persoon_id="m1", van=midnight(2020, 1, 1, 23), tot_en_met=midnight(2021, 3, 29)),
    ],
    "Stemming": [
        dict(id="v1", besluit_id="d1", soort="Voor", fractie_grootte=20, fractie_id="r1"),
        dict(id="v2", besluit_id="d1", soort="Tegen", fractie_grootte=10, fractie_id="r2", vergissing=True),
        dict(id="v3", besluit_id="d1", soort="Voor", fractie_grootte=1, fractie_id="r3"),
        dict(id="v4", besluit_id="d1", soort="Niet deelgenomen", fractie_grootte=3, fractie_id="r4"),
        dict(id="v5", besluit_id="d2", soort="Tegen", fractie_grootte=20, fractie_id="r1"),
        dict(id="v6", besluit_id="d2", soort="Tegen", fractie_grootte=10, fractie_id="r2"),
        dict(id="v7", besluit_id="d2", soort="Voor", persoon_id="m1", fractie_id="r2"),
        dict(id="v8", besluit_id="d3", soort="Voor", fractie_grootte=19, fractie_id="r1"),
        dict(id="v9", besluit_id="d4", soort="Voor", fractie_grootte=20, fractie_id="r1"),
    ],
}


def logs_of(spark, rows):
    out = {}
    for entity in specs.ENTITIES:
        full = [tuple({**META, **row}.get(c) for c in entity.column_names) for row in rows.get(entity.name, [])]
        out[entity.table] = spark.createDataFrame(full, entity.schema)
    return out


@pytest.fixture(scope="module")
def models(spark):
    return Models(spark, logs_of(spark, LOGS), as_of=D(2022, 6, 30))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


# Each staging model's columns in order, by the source columns that they hold.
STAGED = {
    "stg_decisions": "id agendapunt_id stemmings_soort besluit_soort besluit_tekst opmerking status agendapunt_zaak_besluit_volgorde zaak_ids",
    "stg_agenda_items": "id activiteit_id nummer onderwerp aanvangstijd eindtijd volgorde rubriek status",
    "stg_sittings": "id soort nummer onderwerp datum_soort datum aanvangstijd eindtijd besloten status vergaderjaar kamer voortouwnaam voortouwafkorting",
    "stg_cases": "id nummer soort titel citeertitel status onderwerp gestart_op organisatie vergaderjaar volgnummer afgedaan huidige_behandelstatus",
    "stg_case_actors": "id zaak_id actor_naam actor_fractie actor_afkorting functie relatie persoon_id fractie_id commissie_id",
    "stg_members": "id nummer initialen roepnaam tussenvoegsel achternaam functie fractielabel",
    "stg_parties": "id nummer afkorting naam_nl naam_en aantal_zetels datum_actief datum_inactief",
    "stg_party_seats": "id fractie_id gewicht",
    "stg_seat_assignments": "id fractie_zetel_id persoon_id functie van tot_en_met",
}
NAMES = {
    "stg_decisions": "decision_id agenda_item_id vote_method_nl decision_type_nl decision_text remark status position_in_agenda_item case_ids",
    "stg_agenda_items": "agenda_item_id sitting_id number subject starts_at ends_at position section status",
    "stg_sittings": "sitting_id sitting_type_nl number subject date_kind sitting_at starts_at ends_at is_closed_session status parliamentary_year chamber lead_committee lead_committee_abbreviation",
    "stg_cases": "case_id number case_type_nl title citation_title status subject started_at organisation parliamentary_year sequence_number is_closed current_stage",
    "stg_case_actors": "case_actor_id case_id actor_name actor_party actor_abbreviation actor_role relation_nl member_id party_id committee_id",
    "stg_members": "member_id member_number initials first_name surname_prefix surname current_role party_label",
    "stg_parties": "party_id party_number abbreviation name_nl name_en seats active_from active_until",
    "stg_party_seats": "seat_id party_id weight",
    "stg_seat_assignments": "assignment_id seat_id member_id seat_role valid_from valid_until",
}


def test_staging_renames_each_column_and_drops_deleted_records(spark):
    sources, values = {}, {}
    for entity in specs.ENTITIES:
        row = dict(META)
        for place, field in enumerate(entity.schema.fields):
            kind = field.dataType.simpleString()
            value = {
                "string": field.name,
                "bigint": place,
                "boolean": True,
                "timestamp": dt.datetime(2022, 1, 1 + place, tzinfo=UTC),
                "array<string>": [field.name],
            }[kind]
            row.setdefault(field.name, value)
        values[entity.table] = row
        sources[entity.name] = [row, {"id": "gone", "deleted": True}]
    staged = Models(spark, logs_of(spark, sources))
    for name, columns in STAGED.items():
        df = staged.model(name)
        assert df.columns == [*NAMES[name].split(), "source_updated"], name
        table = next(e.table for e in specs.ENTITIES if set(columns.split()) <= set(e.column_names))
        [got] = df.collect()
        expected = [values[table][c] for c in columns.split()]
        plain = [x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in expected]
        assert list(got)[:-1] == plain, name


def test_parties_and_cases(models):
    assert rows(models.dim_party)[0] == ("r1", "AA", "Partij A", "Party A", 20, D(2021, 1, 1), None)
    assert rows(models.dim_party)[1] == ("r2", "BB", None, None, None, None, D(2022, 5, 1))
    assert rows(models.dim_case)[0] == (
        "c1", "n1", "Motie", "motion", "title", "subject", "open", D(2022, 1, 2), "2021-2022", True, "stage"
    )
    # Codes are exact text: another case is another kind.
    assert rows(models.dim_case, "case_id", "case_type") == [
        ("c1", "motion"), ("c2", "amendment"), ("c3", "motion"), ("c4", "other"), ("c5", "other")
    ]


def test_decisions_are_those_since_the_first_day_in_scope(models):
    assert rows(models.dim_decision) == [
        ("d1", "i1", "s1", D(2022, 6, 1), "2021-2022", "show_of_hands", "Stemmen - aangenomen", "accepted", "text", "final"),
        ("d2", "i1", "s1", D(2022, 6, 1), "2021-2022", "roll_call", "Stemmen - verworpen, hoofdelijk", "rejected", None, None),
        ("d3", "i2", "s2", D(2021, 3, 31), "2020-2021", "without_vote", "Ingetrokken", None, None, None),
    ]


def test_bridges(models):
    assert rows(models.bridge_decision_case) == [("d1", "c1"), ("d1", "c1"), ("d1", "c2"), ("d2", "c3"), ("d3", "c1")]
    assert rows(models.bridge_party_membership) == [
        ("h1", "m1", "r1", "Lid", D(2022, 1, 1), None),
        ("h2", "m1", "r2", None, D(2020, 1, 2), D(2021, 3, 31)),
    ]
    assert rows(models.bridge_case_submitter) == [
        ("a1", "c1", "m1", "r1", "One", "AA", "submitter"),
        ("a2", "c1", None, "r2", "Two", "BB", "co_submitter"),
        ("a3", "c1", None, None, "Three", "AA", "submitter"),
        ("a4", "c3", None, None, "Four", None, "submitter"),
    ]


def test_votes(models):
    day = D(2022, 6, 1)
    assert rows(models.fct_party_vote) == [
        ("v1", "d1", "r1", day, "for", 20, None),
        ("v2", "d1", "r2", day, "against", 10, True),
        ("v3", "d1", "r3", day, "for", 1, None),
        ("v4", "d1", "r4", day, "not_voted", 3, None),
        ("v5", "d2", "r1", day, "against", 20, None),
        ("v6", "d2", "r2", day, "against", 10, None),
        ("v8", "d3", "r1", D(2021, 3, 31), "for", 19, None),
    ]
    assert rows(models.fct_member_vote) == [("v7", "d2", "m1", "r2", "r1", day, "for", None)]


def test_marts(models):
    june, march = D(2022, 6, 1), D(2021, 3, 1)
    # Both records of party AA vote on d1, so its pair with BB counts twice there.
    assert rows(models.mart_party_agreement) == [(2021, june, "AA", "BB", 3, 1)]
    assert rows(models.mart_party_participation) == [
        (2021, march, "AA", 1, 1, 0, 0, 19),
        (2021, june, "AA", 3, 3, 0, 0, 20),
        (2021, june, "BB", 2, 2, 0, 1, 10),
        (2021, june, "Vier", 1, 0, 1, 0, 3),
    ]
    # A case that a decision lists twice counts twice; a decision without outcome does not.
    assert rows(models.mart_outcomes_monthly) == [(2021, june, "amendment", 1, 0), (2021, june, "motion", 2, 1)]
    assert rows(models.mart_outcomes_by_submitter) == [(2021, "AA", "motion", 2, 0), (2021, "no party recorded", "motion", 0, 1)]
    assert rows(models.mart_overview) == [(3, 7, 1, 1, D(2021, 3, 31), june, D(2022, 6, 11))]


def test_report_order_and_gaps(spark):
    """Terms with parties by seats, and parties without motions."""
    months = spark.createDataFrame(
        [
            (2021, D(2021, 4, 1), "AA", 30), (2021, D(2023, 1, 1), "AA", 5), (2021, D(2021, 4, 1), "BB", 9),
            (2021, D(2021, 4, 1), "CC", 5), (2021, D(2021, 4, 1), "DD", None), (2023, D(2024, 1, 1), "AA", 7), (None, D(2020, 1, 1), "AA", 99),
        ],
        "term_id bigint, month_start date, party string, seats bigint",
    )
    order = report.party_seat_order(months)
    assert rows(order) == [(2021, "AA", 5, 2), (2021, "BB", 9, 1), (2021, "CC", 5, 3), (2021, "DD", 0, 4), (2023, "AA", 7, 1)]
    outcomes = spark.createDataFrame(
        [(2021, "AA", "motion", 3, 1), (2021, "AA", "bill", 9, 9), (2021, "BB", "motion", 0, 0), (2021, "no party recorded", "motion", 5, 5)],
        "term_id bigint, submitter_party string, case_type string, accepted bigint, rejected bigint",
    )
    assert rows(report.motions_by_party(outcomes, order)) == [(2021, "AA", 2, 3, 1, 0.75)]
    monthly = spark.createDataFrame(
        [(2021, D(2023, 12, 1), "motion", 3, 1), (2023, D(2023, 12, 1), "motion", 4, 2), (2023, D(2024, 1, 1), "bill", 7, 7)],
        "term_id bigint, month_start date, case_type string, accepted bigint, rejected bigint",
    )
    assert rows(report.motions_monthly(monthly)) == [(D(2023, 12, 1), "Dec 2023", 7, 3)]


def test_scope_snapshot(models):
    got = {}
    for table, key in rows(changelog.scope_snapshot(models.logs)):
        got.setdefault(table, []).append(key)
    assert got["activiteit_changes"] == ["s1", "s2"] and got["agendapunt_changes"] == ["i1", "i2"]
    assert got["besluit_changes"] == ["d1", "d2", "d3"]
    assert got["stemming_changes"] == [f"v{k}" for k in range(1, 9)]
    assert got["zaak_changes"] == ["c1", "c2", "c3"]  # c4 was decided and c5 begun before the scope
    assert got["zaak_actor_changes"] == ["a1", "a2", "a3", "a4", "a6"]
    assert got["fractie_changes"] == ["r1", "r2", "r3", "r4"] and got["fractie_zetel_persoon_changes"] == ["h1", "h2", "h3"]


def test_write_volume_by_step(spark):
    ledger = spark.createDataFrame(
        [(AT, "feed", "t", 1_000_000), (AT, "feed", "u", 250_000), (AT, "snapshot", "t", 3_000_000), (AT, "dbt", "m", 0)],
        specs.LEDGER_SCHEMA,
    )
    assert sorted(tuple(r) for r in loading.write_volume_by_step(ledger).collect()) == [
        (1, "snapshot", 1, 3.0, 3_000_000, 4_250_000),
        (2, "feed", 2, 1.3, 1_250_000, 4_250_000),
        (3, "dbt", 1, 0.0, 0, 4_250_000),
    ]


def test_declared_checks_name_each_violation(spark, models):
    party_votes = [*models.fct_party_vote.collect(), Row("v1", "d1", "r9", D(2022, 6, 1), "maybe", 1, None)]
    broken = Models(spark, models.logs, as_of=D(2022, 6, 30))
    broken.set("fct_party_vote", spark.createDataFrame(party_votes, models.fct_party_vote.schema))
    assert rows(quality.check_unique(broken)) == [("fct_party_vote", "vote_id", "v1", 2)]
    found = rows(quality.check_relationships(broken))
    assert ("fct_party_vote", "party_id", "r9", 1) in found
    assert not [r for r in found if r[:2] == ("fct_party_vote", "decision_id")]
    assert ("fct_party_vote", "vote", "maybe", 1) in rows(quality.check_accepted_values(broken))
    assert not [r for r in rows(quality.check_accepted_values(models)) if r[0] == "fct_party_vote"]


def test_checks_of_votes_name_each_violation(spark, models):
    day = D(2022, 6, 1)
    party_votes = [("x1", "e1", "r1", day, "for", 100), ("x2", "e1", "r2", day, "for", 51), ("x3", "e2", "r1", day, "for", 150)]
    member_votes = [("y1", "e1", "m1", "r1", day), ("y2", "e1", "m1", "r1", day), ("y3", "e2", "m1", None, day)]
    agreement = [(2021, day, "AA", "BB", 3, 4), (2021, day, "AA", "CC", 3, 3)]
    broken = Models(spark, models.logs)
    broken.set("fct_party_vote", spark.createDataFrame(party_votes, "vote_id string, decision_id string, party_id string, decided_on date, vote string, party_size bigint"))
    broken.set("fct_member_vote", spark.createDataFrame(member_votes, "vote_id string, decision_id string, member_id string, seat_party_id string, decided_on date"))
    broken.set("mart_party_agreement", spark.createDataFrame(agreement, "term_id bigint, month_start date, party_a string, party_b string, decisions_both_voted bigint, decisions_same_vote bigint"))
    assert rows(quality.check_party_seats_fit(broken)) == [("e1", 151)]
    assert rows(quality.check_roll_call_fits(broken)) == [("e1", 2, 1)]
    assert rows(quality.check_agreement_counts(broken), "party_b") == [("BB",)]
    assert rows(quality.check_active_party(broken)) == [("x2", "BB", D(2022, 5, 1), day)]
    assert rows(quality.check_member_has_seat(broken)) == [("y3", "m1", day)]
