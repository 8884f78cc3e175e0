"""Declared column contracts of the core and mart models, and their declared checks.

A model is published only when its columns carry exactly these names and types in
this order. The declared checks (unique keys, required columns, foreign keys,
accepted values) are what the data tests run over each model.
"""

from __future__ import annotations

# Column names and Spark SQL types of every core and mart model.
CONTRACTS: dict[str, list[tuple[str, str]]] = {
    "dim_term": [
        ("term_id", "bigint"),
        ("election_date", "date"),
        ("installed_on", "date"),
        ("ended_on", "date"),
    ],
    "dim_date": [
        ("date_day", "date"),
        ("year", "bigint"),
        ("month", "bigint"),
        ("iso_year", "bigint"),
        ("iso_week", "bigint"),
        ("iso_day_of_week", "bigint"),
        ("is_weekend", "boolean"),
        ("term_id", "bigint"),
    ],
    "dim_party": [
        ("party_id", "string"),
        ("abbreviation", "string"),
        ("name_nl", "string"),
        ("name_en", "string"),
        ("seats_now", "bigint"),
        ("active_from", "date"),
        ("active_until", "date"),
    ],
    "dim_case": [
        ("case_id", "string"),
        ("number", "string"),
        ("case_type_nl", "string"),
        ("case_type", "string"),
        ("title", "string"),
        ("subject", "string"),
        ("status", "string"),
        ("started_on", "date"),
        ("parliamentary_year", "string"),
        ("is_closed", "boolean"),
        ("current_stage", "string"),
    ],
    "dim_decision": [
        ("decision_id", "string"),
        ("agenda_item_id", "string"),
        ("sitting_id", "string"),
        ("decided_on", "date"),
        ("parliamentary_year", "string"),
        ("vote_method", "string"),
        ("decision_type_nl", "string"),
        ("outcome", "string"),
        ("decision_text", "string"),
        ("status", "string"),
    ],
    "dim_member": [
        ("member_id", "string"),
        ("member_number", "bigint"),
        ("display_name", "string"),
        ("surname", "string"),
        ("party_label_now", "string"),
        ("current_role", "string"),
        ("has_source_profile", "boolean"),
    ],
    "bridge_party_membership": [
        ("assignment_id", "string"),
        ("member_id", "string"),
        ("party_id", "string"),
        ("seat_role", "string"),
        ("valid_from", "date"),
        ("valid_until", "date"),
    ],
    "bridge_decision_case": [("decision_id", "string"), ("case_id", "string")],
    "bridge_case_submitter": [
        ("case_actor_id", "string"),
        ("case_id", "string"),
        ("member_id", "string"),
        ("party_id", "string"),
        ("actor_name", "string"),
        ("actor_party", "string"),
        ("relation", "string"),
    ],
    "fct_party_vote": [
        ("vote_id", "string"),
        ("decision_id", "string"),
        ("party_id", "string"),
        ("decided_on", "date"),
        ("vote", "string"),
        ("party_size", "bigint"),
        ("is_mistake", "boolean"),
    ],
    "fct_member_vote": [
        ("vote_id", "string"),
        ("decision_id", "string"),
        ("member_id", "string"),
        ("party_id", "string"),
        ("seat_party_id", "string"),
        ("decided_on", "date"),
        ("vote", "string"),
        ("is_mistake", "boolean"),
    ],
    "party_votes_keyed": [
        ("vote_id", "string"),
        ("decision_id", "string"),
        ("term_id", "bigint"),
        ("month_start", "date"),
        ("party", "string"),
        ("vote", "string"),
        ("party_size", "bigint"),
        ("is_mistake", "boolean"),
    ],
    "mart_party_agreement": [
        ("term_id", "bigint"),
        ("month_start", "date"),
        ("party_a", "string"),
        ("party_b", "string"),
        ("decisions_both_voted", "bigint"),
        ("decisions_same_vote", "bigint"),
    ],
    "mart_party_participation": [
        ("term_id", "bigint"),
        ("month_start", "date"),
        ("party", "string"),
        ("decisions", "bigint"),
        ("took_part", "bigint"),
        ("not_voted", "bigint"),
        ("declared_mistakes", "bigint"),
        ("seats", "bigint"),
    ],
    "mart_outcomes_monthly": [
        ("term_id", "bigint"),
        ("month_start", "date"),
        ("case_type", "string"),
        ("accepted", "bigint"),
        ("rejected", "bigint"),
    ],
    "mart_outcomes_by_submitter": [
        ("term_id", "bigint"),
        ("submitter_party", "string"),
        ("case_type", "string"),
        ("accepted", "bigint"),
        ("rejected", "bigint"),
    ],
    "mart_overview": [
        ("decisions_voted", "bigint"),
        ("party_votes", "bigint"),
        ("roll_call_decisions", "bigint"),
        ("member_votes", "bigint"),
        ("first_vote_on", "date"),
        ("last_vote_on", "date"),
        ("latest_source_change_on", "date"),
    ],
}

# Models whose first column is a key that must not repeat.
UNIQUE_KEYS: tuple[str, ...] = (
    "stg_votes",
    "stg_decisions",
    "stg_agenda_items",
    "stg_sittings",
    "stg_cases",
    "stg_case_actors",
    "stg_members",
    "stg_parties",
    "stg_party_seats",
    "stg_seat_assignments",
    "dim_term",
    "dim_date",
    "dim_party",
    "dim_case",
    "dim_decision",
    "dim_member",
    "bridge_party_membership",
    "bridge_case_submitter",
    "fct_party_vote",
    "fct_member_vote",
    "party_votes_keyed",
)

# Required (never NULL) columns per model.
REQUIRED: dict[str, tuple[str, ...]] = {
    "dim_term": ("term_id",),
    "dim_date": ("date_day",),
    "dim_party": ("party_id",),
    "dim_case": ("case_id",),
    "dim_decision": ("decision_id", "agenda_item_id", "sitting_id", "decided_on"),
    "dim_member": ("member_id", "display_name", "has_source_profile"),
    "bridge_party_membership": ("assignment_id", "member_id", "party_id", "valid_from"),
    "bridge_decision_case": ("decision_id", "case_id"),
    "bridge_case_submitter": ("case_actor_id", "case_id", "relation"),
    "fct_party_vote": ("vote_id", "decision_id", "party_id", "decided_on", "vote", "party_size"),
    "fct_member_vote": ("vote_id", "decision_id", "member_id", "decided_on", "vote"),
    "party_votes_keyed": ("vote_id", "term_id", "party"),
    "mart_party_agreement": (
        "term_id",
        "month_start",
        "party_a",
        "party_b",
        "decisions_both_voted",
        "decisions_same_vote",
    ),
    "mart_party_participation": ("term_id", "month_start", "party"),
    "mart_outcomes_monthly": ("month_start", "case_type"),
    "mart_outcomes_by_submitter": ("submitter_party", "case_type"),
}

# Foreign keys: (model, column, parent model, parent key).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_date", "term_id", "dim_term", "term_id"),
    ("dim_decision", "decided_on", "dim_date", "date_day"),
    ("bridge_party_membership", "member_id", "dim_member", "member_id"),
    ("bridge_party_membership", "party_id", "dim_party", "party_id"),
    ("bridge_decision_case", "decision_id", "dim_decision", "decision_id"),
    ("bridge_decision_case", "case_id", "dim_case", "case_id"),
    ("bridge_case_submitter", "case_id", "dim_case", "case_id"),
    ("bridge_case_submitter", "member_id", "dim_member", "member_id"),
    ("bridge_case_submitter", "party_id", "dim_party", "party_id"),
    ("fct_party_vote", "decision_id", "dim_decision", "decision_id"),
    ("fct_party_vote", "party_id", "dim_party", "party_id"),
    ("fct_member_vote", "decision_id", "dim_decision", "decision_id"),
    ("fct_member_vote", "member_id", "dim_member", "member_id"),
    ("fct_member_vote", "party_id", "dim_party", "party_id"),
    ("fct_member_vote", "seat_party_id", "dim_party", "party_id"),
)

# Decoded columns and their allowed values: (model, column, values).
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    (
        "dim_case",
        "case_type",
        ("motion", "amendment", "bill", "private_member_bill", "budget", "other"),
    ),
    ("dim_decision", "vote_method", ("show_of_hands", "roll_call", "without_vote")),
    ("dim_decision", "outcome", ("accepted", "rejected")),
    ("bridge_case_submitter", "relation", ("submitter", "co_submitter")),
    ("fct_party_vote", "vote", ("for", "against", "not_voted")),
    ("fct_member_vote", "vote", ("for", "against", "not_voted")),
)
