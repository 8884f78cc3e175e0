"""The ten source entities, their change logs and the only columns they may land.

Each entity is an allowlist. A source field that is not declared here is never
written; this is where the personal-data policy is enforced (person records carry
public-role fields only). Every change log starts with the same eight metadata
columns, then the entity's declared columns in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Metadata columns that open every change log, in order.
METADATA: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.StringType()),
    ("deleted", T.BooleanType()),
    ("source_updated", T.TimestampType()),
    ("api_updated", T.TimestampType()),
    ("resume_token", T.LongType()),
    ("origin", T.StringType()),
    ("batch_id", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

STRING = T.StringType()
BIGINT = T.LongType()
BOOLEAN = T.BooleanType()
TIMESTAMP = T.TimestampType()


@dataclass(frozen=True)
class Column:
    """One allowlisted column.

    ``kind`` is ``field`` (a child element or property holding a value), ``link``
    (a to-one reference to ``target``) or ``links`` (a to-many reference, landed as
    an array of ids).
    """

    name: str
    type: T.DataType
    kind: str = "field"
    target: str | None = None
    source: str | None = None

    @property
    def odata_name(self) -> str:
        """The property holding this column in an OData snapshot item."""
        if self.kind == "link":
            return f"{self.target}_Id"
        if self.kind == "links":
            return self.target or ""
        return self.source or "".join(part.capitalize() for part in self.name.split("_"))

    @property
    def match_key(self) -> str:
        """Name used to match source fields: lower case, underscores removed."""
        if self.kind == "field":
            return normalise(self.name)
        return normalise(self.target or "")


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[Column, ...]

    @property
    def table(self) -> str:
        return f"{snake(self.name)}_changes"

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(n, t, True) for n, t in METADATA]
        fields += [T.StructField(c.name, c.type, True) for c in self.columns]
        return T.StructType(fields)

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in METADATA] + [c.name for c in self.columns]

    @property
    def link_columns(self) -> tuple[Column, ...]:
        return tuple(c for c in self.columns if c.kind != "field")

    @property
    def value_columns(self) -> tuple[Column, ...]:
        return tuple(c for c in self.columns if c.kind == "field")


def snake(name: str) -> str:
    """``FractieZetelPersoon`` -> ``fractie_zetel_persoon``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def normalise(name: str) -> str:
    """Field-matching key: case and underscores ignored."""
    return name.replace("_", "").lower()


def _f(name: str, dtype: T.DataType = STRING) -> Column:
    return Column(name, dtype)


def _link(target: str) -> Column:
    return Column(f"{snake(target)}_id", STRING, "link", target)


def _links(target: str) -> Column:
    return Column(f"{snake(target)}_ids", T.ArrayType(STRING, True), "links", target)


ENTITIES: tuple[Entity, ...] = (
    Entity(
        "Stemming",
        (
            _link("Besluit"),
            _f("soort"),
            _f("fractie_grootte", BIGINT),
            _f("actor_naam"),
            _f("actor_fractie"),
            _f("vergissing", BOOLEAN),
            _link("Persoon"),
            _link("Fractie"),
        ),
    ),
    Entity(
        "Besluit",
        (
            _link("Agendapunt"),
            _f("stemmings_soort"),
            _f("besluit_soort"),
            _f("besluit_tekst"),
            _f("opmerking"),
            _f("status"),
            _f("agendapunt_zaak_besluit_volgorde", BIGINT),
            _links("Zaak"),
        ),
    ),
    Entity(
        "Agendapunt",
        (
            _link("Activiteit"),
            _f("nummer"),
            _f("onderwerp"),
            _f("aanvangstijd", TIMESTAMP),
            _f("eindtijd", TIMESTAMP),
            _f("volgorde", BIGINT),
            _f("rubriek"),
            _f("status"),
        ),
    ),
    Entity(
        "Activiteit",
        (
            _f("soort"),
            _f("nummer"),
            _f("onderwerp"),
            _f("datum_soort"),
            _f("datum", TIMESTAMP),
            _f("aanvangstijd", TIMESTAMP),
            _f("eindtijd", TIMESTAMP),
            _f("besloten", BOOLEAN),
            _f("status"),
            _f("vergaderjaar"),
            _f("kamer"),
            _f("voortouwnaam"),
            _f("voortouwafkorting"),
        ),
    ),
    Entity(
        "Zaak",
        (
            _f("nummer"),
            _f("soort"),
            _f("titel"),
            _f("citeertitel"),
            _f("status"),
            _f("onderwerp"),
            _f("gestart_op", TIMESTAMP),
            _f("organisatie"),
            _f("vergaderjaar"),
            _f("volgnummer", BIGINT),
            _f("afgedaan", BOOLEAN),
            _f("huidige_behandelstatus"),
        ),
    ),
    Entity(
        "ZaakActor",
        (
            _link("Zaak"),
            _f("actor_naam"),
            _f("actor_fractie"),
            _f("actor_afkorting"),
            _f("functie"),
            _f("relatie"),
            _link("Persoon"),
            _link("Fractie"),
            _link("Commissie"),
        ),
    ),
    # Public-role fields only: birth, residence, gender and contact details of a
    # person are never landed.
    Entity(
        "Persoon",
        (
            _f("nummer", BIGINT),
            _f("initialen"),
            _f("roepnaam"),
            _f("tussenvoegsel"),
            _f("achternaam"),
            _f("functie"),
            _f("fractielabel"),
        ),
    ),
    Entity(
        "Fractie",
        (
            _f("nummer", BIGINT),
            _f("afkorting"),
            Column("naam_nl", STRING, source="NaamNL"),
            Column("naam_en", STRING, source="NaamEN"),
            _f("aantal_zetels", BIGINT),
            _f("datum_actief", TIMESTAMP),
            _f("datum_inactief", TIMESTAMP),
        ),
    ),
    Entity("FractieZetel", (_link("Fractie"), _f("gewicht", BIGINT))),
    Entity(
        "FractieZetelPersoon",
        (
            _link("FractieZetel"),
            _link("Persoon"),
            _f("functie"),
            _f("van", TIMESTAMP),
            _f("tot_en_met", TIMESTAMP),
        ),
    ),
)

BY_NAME: dict[str, Entity] = {e.name: e for e in ENTITIES}
BY_TABLE: dict[str, Entity] = {e.table: e for e in ENTITIES}
LOG_TABLES: tuple[str, ...] = tuple(e.table for e in ENTITIES)


def entity_for(name: str) -> Entity:
    """Look an entity up by its source name, ignoring case."""
    for entity in ENTITIES:
        if entity.name.lower() == name.lower():
            return entity
    raise KeyError(f"unknown entity {name!r}")


CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("entity", STRING, True),
        T.StructField("resume_token", BIGINT, True),
        T.StructField("mode", STRING, True),
        T.StructField("batch_id", STRING, True),
        T.StructField("recorded_at", TIMESTAMP, True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("recorded_at", TIMESTAMP, True),
        T.StructField("step", STRING, True),
        T.StructField("table_name", STRING, True),
        T.StructField("bytes_written", BIGINT, True),
    ]
)

FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", BIGINT, True),
        T.StructField("entity", STRING, True),
        T.StructField("page_url", STRING, True),
        T.StructField("fetched_at", TIMESTAMP, True),
        T.StructField("body", STRING, True),
    ]
)

SNAPSHOT_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", BIGINT, True),
        T.StructField("entity", STRING, True),
        T.StructField("page_number", BIGINT, True),
        T.StructField("feed_head", BIGINT, True),
        T.StructField("fetched_at", TIMESTAMP, True),
        T.StructField("body", STRING, True),
    ]
)
