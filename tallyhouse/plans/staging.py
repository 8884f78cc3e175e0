"""Staging: the current state of each change log, renamed to English.

Each staging model is version resolution over one log followed by a projection
that renames columns and drops the metadata other than ``source_updated``. Text is
kept as it arrives. Only the vote is decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.versions import latest_versions

# Source vote text and its decoded value; anything else decodes to NULL.
VOTE_CODES = {"Voor": "for", "Tegen": "against", "Niet deelgenomen": "not_voted"}


def decode(col: Column, codes: dict[str, str], default: Column | None = None) -> Column:
    """Exact-text lookup as one CASE expression (stays inside generated code)."""
    out = None
    for source, target in codes.items():
        out = (F.when(col == source, target) if out is None else out.when(col == source, target))
    return out.otherwise(default if default is not None else F.lit(None).cast("string"))


# (staging model, change log, [(output column, log column)]). The first pair renames
# the id; ``source_updated`` is appended to every model.
STAGING_MODELS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "stg_votes": (
        "stemming_changes",
        [
            ("vote_id", "id"),
            ("decision_id", "besluit_id"),
            ("member_id", "persoon_id"),
            ("party_id", "fractie_id"),
            ("vote_nl", "soort"),
            ("vote", "soort"),
            ("party_size", "fractie_grootte"),
            ("actor_name", "actor_naam"),
            ("actor_party", "actor_fractie"),
            ("is_mistake", "vergissing"),
        ],
    ),
    "stg_decisions": (
        "besluit_changes",
        [
            ("decision_id", "id"),
            ("agenda_item_id", "agendapunt_id"),
            ("vote_method_nl", "stemmings_soort"),
            ("decision_type_nl", "besluit_soort"),
            ("decision_text", "besluit_tekst"),
            ("remark", "opmerking"),
            ("status", "status"),
            ("position_in_agenda_item", "agendapunt_zaak_besluit_volgorde"),
            ("case_ids", "zaak_ids"),
        ],
    ),
    "stg_agenda_items": (
        "agendapunt_changes",
        [
            ("agenda_item_id", "id"),
            ("sitting_id", "activiteit_id"),
            ("number", "nummer"),
            ("subject", "onderwerp"),
            ("starts_at", "aanvangstijd"),
            ("ends_at", "eindtijd"),
            ("position", "volgorde"),
            ("section", "rubriek"),
            ("status", "status"),
        ],
    ),
    "stg_sittings": (
        "activiteit_changes",
        [
            ("sitting_id", "id"),
            ("sitting_type_nl", "soort"),
            ("number", "nummer"),
            ("subject", "onderwerp"),
            ("date_kind", "datum_soort"),
            ("sitting_at", "datum"),
            ("starts_at", "aanvangstijd"),
            ("ends_at", "eindtijd"),
            ("is_closed_session", "besloten"),
            ("status", "status"),
            ("parliamentary_year", "vergaderjaar"),
            ("chamber", "kamer"),
            ("lead_committee", "voortouwnaam"),
            ("lead_committee_abbreviation", "voortouwafkorting"),
        ],
    ),
    "stg_cases": (
        "zaak_changes",
        [
            ("case_id", "id"),
            ("number", "nummer"),
            ("case_type_nl", "soort"),
            ("title", "titel"),
            ("citation_title", "citeertitel"),
            ("status", "status"),
            ("subject", "onderwerp"),
            ("started_at", "gestart_op"),
            ("organisation", "organisatie"),
            ("parliamentary_year", "vergaderjaar"),
            ("sequence_number", "volgnummer"),
            ("is_closed", "afgedaan"),
            ("current_stage", "huidige_behandelstatus"),
        ],
    ),
    "stg_case_actors": (
        "zaak_actor_changes",
        [
            ("case_actor_id", "id"),
            ("case_id", "zaak_id"),
            ("actor_name", "actor_naam"),
            ("actor_party", "actor_fractie"),
            ("actor_abbreviation", "actor_afkorting"),
            ("actor_role", "functie"),
            ("relation_nl", "relatie"),
            ("member_id", "persoon_id"),
            ("party_id", "fractie_id"),
            ("committee_id", "commissie_id"),
        ],
    ),
    "stg_members": (
        "persoon_changes",
        [
            ("member_id", "id"),
            ("member_number", "nummer"),
            ("initials", "initialen"),
            ("first_name", "roepnaam"),
            ("surname_prefix", "tussenvoegsel"),
            ("surname", "achternaam"),
            ("current_role", "functie"),
            ("party_label", "fractielabel"),
        ],
    ),
    "stg_parties": (
        "fractie_changes",
        [
            ("party_id", "id"),
            ("party_number", "nummer"),
            ("abbreviation", "afkorting"),
            ("name_nl", "naam_nl"),
            ("name_en", "naam_en"),
            ("seats", "aantal_zetels"),
            ("active_from", "datum_actief"),
            ("active_until", "datum_inactief"),
        ],
    ),
    "stg_party_seats": (
        "fractie_zetel_changes",
        [("seat_id", "id"), ("party_id", "fractie_id"), ("weight", "gewicht")],
    ),
    "stg_seat_assignments": (
        "fractie_zetel_persoon_changes",
        [
            ("assignment_id", "id"),
            ("seat_id", "fractie_zetel_id"),
            ("member_id", "persoon_id"),
            ("seat_role", "functie"),
            ("valid_from", "van"),
            ("valid_until", "tot_en_met"),
        ],
    ),
}

# Output columns computed rather than copied.
_DERIVED = {("stg_votes", "vote"): lambda: decode(F.col("soort"), VOTE_CODES)}


def stage(model: str, log: DataFrame) -> DataFrame:
    """Current state of ``log`` shaped as staging model ``model``."""
    _, mapping = STAGING_MODELS[model]
    current = latest_versions(log)
    cols = []
    for out, src in mapping:
        derived = _DERIVED.get((model, out))
        cols.append((derived() if derived else F.col(src)).alias(out))
    cols.append(F.col("source_updated"))
    return current.select(*cols)


def log_of(model: str) -> str:
    return STAGING_MODELS[model][0]
