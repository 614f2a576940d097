"""The codebooks of the appointments study and the rank tiers."""

from pyspark.sql import DataFrame, SparkSession

from equilens.operators.codebooks import literal_table

# Gender codes and labels.
GENDER_LABELS = {0: "Male", 1: "Female", 99: "Unknown"}

# Region codes and labels; they serve the sending and the receiving side.
REGION_LABELS = {
    0: "Africa",
    1: "Asia",
    2: "Central and North America",
    3: "Europe",
    4: "Middle East",
    5: "Nordic countries",
    6: "Oceania",
    7: "South America",
}

# Diplomatic title codes and labels.  The two chargé labels use é (U+00E9)
# and a right single quotation mark (U+2019), not an ASCII apostrophe.
TITLE_LABELS = {
    1: "chargé d’affaires",
    2: "minister, internuncios",
    3: "ambassador",
    96: "acting chargé d’affaires",
    97: "acting ambassador",
    98: "other",
}

# Tiers of the diplomatic hierarchy, by title code.
RANK_TIERS = {
    "head_of_mission": (3, 97),
    "minister": (2,),
    "charge": (1, 96),
    "other": (98,),
}

UNKNOWN_GENDER = 99


def gender_codebook(spark: SparkSession) -> DataFrame:
    return literal_table(spark, sorted(GENDER_LABELS.items()), "code smallint, genderlabel string")


def region_codebook(spark: SparkSession) -> DataFrame:
    return literal_table(spark, sorted(REGION_LABELS.items()), "code smallint, region_name string")


def title_codebook(spark: SparkSession) -> DataFrame:
    return literal_table(spark, sorted(TITLE_LABELS.items()),
                         "title_code smallint, diplomatic_title string")
