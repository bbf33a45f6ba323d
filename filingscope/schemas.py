"""Declared schemas of the landed inputs and column lists of the stored tables.

Every nested field of a landed filing is declared up front so a read never
infers types from the data; ids and money stay text and are cast after
flattening, which keeps dirty values from silently turning NULL on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REGISTRANT = _struct(
    ("id", L), ("house_registrant_id", S), ("name", S), ("description", S), ("address_1", S),
    ("address_2", S), ("city", S), ("state", S), ("zip", S), ("country", S), ("ppb_country", S),
    ("contact_name", S), ("dt_updated", S),
)

CLIENT = _struct(
    ("id", S), ("client_id", L), ("name", S), ("general_description", S),
    ("client_government_entity", B), ("client_self_select", B), ("state", S), ("country", S),
    ("ppb_state", S), ("ppb_country", S), ("effective_date", S),
)

GOVERNMENT_ENTITY = _struct(("id", I), ("name", S))

PERSON = _struct(
    ("id", L), ("prefix", S), ("first_name", S), ("middle_name", S), ("last_name", S), ("suffix", S),
)

LOBBYIST_ENTRY = _struct(("covered_position", S), ("new", B), ("lobbyist", PERSON))

ACTIVITY = _struct(
    ("general_issue_code", S), ("general_issue_code_display", S), ("description", S),
    ("foreign_entity_issues", S), ("government_entities", T.ArrayType(GOVERNMENT_ENTITY, True)),
    ("lobbyists", T.ArrayType(LOBBYIST_ENTRY, True)),
)

ARRIVAL = _struct(
    ("run_no", L), ("page_no", I), ("position", I), ("filing_uuid", S), ("filing_type", S),
    ("filing_type_display", S), ("filing_year", I), ("filing_period", S), ("filing_period_display", S),
    ("filing_document_url", S), ("dt_posted", S), ("termination_date", S), ("income", S),
    ("expenses", S), ("expenses_method", S), ("posted_by_name", S), ("registrant", REGISTRANT),
    ("client", CLIENT), ("lobbying_activities", T.ArrayType(ACTIVITY, True)),
)

PAGE_LOG = _struct(
    ("run_no", L), ("page_no", I), ("run_kind", S), ("filing_year", I), ("since_param", S),
    ("total_count", L), ("next_url", S), ("n_results", I), ("fetched_at", T.TimestampNTZType()),
)

PROGRESS = _struct(("key", S), ("value", S))

TOPIC_DICTIONARY = _struct(
    ("topic_key", S), ("label", S), ("keywords", T.ArrayType(S, True)),
    ("general_issue_codes", T.ArrayType(S, True)), ("strip_patterns", T.ArrayType(S, True)),
)

# Arrival order: a later (run, page, position) is a later arrival.
ARRIVAL_ORDER = ("run_no", "page_no", "position")

# Columns of the seven normalized tables, in stored order.
FILINGS_COLUMNS = [
    "filing_uuid", "filing_type", "filing_type_display", "filing_year", "filing_period",
    "filing_period_display", "filing_document_url", "dt_posted", "termination_date", "income",
    "expenses", "expenses_method", "posted_by_name", "registrant_id", "client_id",
]
REGISTRANTS_COLUMNS = [
    "registrant_id", "house_registrant_id", "name", "name_norm", "description", "address_1",
    "address_2", "city", "state", "zip", "country", "ppb_country", "contact_name", "dt_updated",
]
CLIENTS_COLUMNS = [
    "client_id", "name", "name_norm", "general_description", "client_government_entity",
    "client_self_select", "state", "country", "ppb_state", "ppb_country", "effective_date",
]
ACTIVITIES_COLUMNS = [
    "activity_id", "filing_uuid", "position", "general_issue_code", "general_issue_code_display",
    "description", "foreign_entity_issues",
]
ENTITIES_COLUMNS = ["activity_id", "entity_id", "entity_name"]
LOBBYISTS_COLUMNS = ["lobbyist_id", "prefix", "first_name", "middle_name", "last_name", "suffix", "name_norm"]
ACTIVITY_LOBBYISTS_COLUMNS = ["activity_id", "lobbyist_id", "covered_position", "is_new"]
