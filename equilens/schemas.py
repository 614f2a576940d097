"""Declared schemas of the input tables.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# One appointment of a head of mission in one report year; no key, all nullable.
POSTING_COLUMNS = [
    ("report_year", DateType()),
    ("country_sender", StringType()),
    ("main_assignment", ShortType()),
    ("title", ShortType()),
    ("gender", ShortType()),
    ("receiver_country", StringType()),
    ("country_code_sender", IntegerType()),
    ("alpha3_code_sender", StringType()),
    ("cow_code_sender", IntegerType()),
    ("sender_region", IntegerType()),
    ("gme_code_sender", IntegerType()),
    ("female_parliament_share", DecimalType(5, 2)),
    ("feminist_foreign_policy_sender", IntegerType()),
    ("country_code_receiver", IntegerType()),
    ("alpha3_code_receiver", StringType()),
    ("cow_code_receiver", IntegerType()),
    ("receiver_region", IntegerType()),
    ("gme_receiver", IntegerType()),
    ("feminist_foreign_policy_receiver", IntegerType()),
]
POSTINGS = _fields(POSTING_COLUMNS)
POSTING_NAMES = [name for name, _ in POSTING_COLUMNS]

# Raw delivery lines: every posting field still text.
POSTING_LINES = _fields(
    [("line_id", LongType()), ("source_file", StringType()), ("received_at", TimestampType())]
    + [(name, StringType()) for name in POSTING_NAMES]
)

DIPLOMAT_POSTINGS = _fields(
    [
        ("entry_id", LongType()),
        ("diplomat_id", LongType()),
        ("report_year", DateType()),
        ("country_code_sender", IntegerType()),
        ("country_code_receiver", IntegerType()),
        ("main_assignment", ShortType()),
        ("title", ShortType()),
        ("gender", ShortType()),
    ]
)

COUNTRIES = _fields(
    [
        ("country_code", IntegerType()),
        ("country_name", StringType()),
        ("alpha3_code", StringType()),
        ("cow_code", IntegerType()),
        ("region_code", IntegerType()),
        ("gme_code", IntegerType()),
    ]
)

TOWNS = _fields(
    [
        ("town_id", IntegerType()),
        ("town_name", StringType()),
        ("region_name", StringType()),
        ("country_code", IntegerType()),
        ("population", LongType()),
    ]
)

CITIZENS = _fields(
    [
        ("citizen_id", LongType()),
        ("full_name", StringType()),
        ("birth_date", DateType()),
        ("town", StringType()),
        ("signup_at", TimestampType()),
    ]
)

BONUS_CLAIMS = _fields(
    [
        ("claim_id", LongType()),
        ("citizen_id", LongType()),
        ("claim_date", DateType()),
        ("department", StringType()),
        ("service", StringType()),
        ("status", StringType()),
        ("amount", DecimalType(12, 2)),
        ("saving", DecimalType(12, 2)),
        ("reinvested", DecimalType(12, 2)),
        ("association", StringType()),
    ]
)

GUESTS = _fields(
    [
        ("guest_id", LongType()),
        ("guest_name", StringType()),
        ("birth_date", DateType()),
        ("home_city", StringType()),
        ("nationality", StringType()),
        ("email", StringType()),
    ]
)

CITY_RATINGS = _fields(
    [
        ("rating_id", LongType()),
        ("guest_id", LongType()),
        ("town_id", IntegerType()),
        ("stay_date", DateType()),
        ("nights", ShortType()),
        ("eco_rating", ShortType()),
    ]
)

VEHICLE_RENTALS = _fields(
    [
        ("rental_id", LongType()),
        ("guest_id", LongType()),
        ("town_id", IntegerType()),
        ("vehicle", StringType()),
        ("rented_at", TimestampType()),
        ("spend", DecimalType(12, 2)),
    ]
)

TABLES = {
    "postings": POSTINGS,
    "posting_lines": POSTING_LINES,
    "diplomat_postings": DIPLOMAT_POSTINGS,
    "countries": COUNTRIES,
    "towns": TOWNS,
    "citizens": CITIZENS,
    "bonus_claims": BONUS_CLAIMS,
    "guests": GUESTS,
    "city_ratings": CITY_RATINGS,
    "vehicle_rentals": VEHICLE_RENTALS,
}
