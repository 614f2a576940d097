"""Keys and references of the input tables."""

from pyspark.sql import DataFrame

from equilens.operators.quality import audit_keys

# Primary keys, and the names that lookups go by.
KEYS = [("countries", "country_code"), ("towns", "town_id"), ("citizens", "citizen_id"), ("guests", "guest_id"),
        ("bonus_claims", "claim_id"), ("city_ratings", "rating_id"), ("vehicle_rentals", "rental_id"),
        ("posting_lines", "line_id"), ("diplomat_postings", "entry_id"), ("countries", "country_name"), ("towns", "town_name")]

# (table, column, table referred to, its column)
REFERENCES = [
    ("towns", "country_code", "countries", "country_code"),
    ("diplomat_postings", "country_code_sender", "countries", "country_code"),
    ("diplomat_postings", "country_code_receiver", "countries", "country_code"),
    ("bonus_claims", "citizen_id", "citizens", "citizen_id"),
    ("city_ratings", "guest_id", "guests", "guest_id"),
    ("vehicle_rentals", "guest_id", "guests", "guest_id"),
    ("city_ratings", "town_id", "towns", "town_id"),
    ("vehicle_rentals", "town_id", "towns", "town_id"),
]

KEYED_TABLES = sorted({table for table, _ in KEYS})


def audit_table_keys(tables: dict) -> DataFrame:
    """NULL, repeated and dangling values of every key and reference, per column."""
    return audit_keys(tables, KEYS, REFERENCES).orderBy("rule", "table_name", "column_name")
