"""Country fields of postings restored from the country codebook."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.functions.text import match_key
from equilens.schemas import POSTING_NAMES

# Per codebook column: the sender's and the receiver's field.
FIELDS = {
    "country_code": ("country_code_sender", "country_code_receiver"),
    "alpha3_code": ("alpha3_code_sender", "alpha3_code_receiver"),
    "cow_code": ("cow_code_sender", "cow_code_receiver"),
    "country_name": ("country_sender", "receiver_country"),
    "region_code": ("sender_region", "receiver_region"),
    "gme_code": ("gme_code_sender", "gme_receiver"),
}
KEYS = ["country_code", "alpha3_code", "cow_code", "country_name"]  # each names a country by itself
SIDES = ("sender", "receiver")


def _keys(df: DataFrame, keep) -> DataFrame:
    """One row per filled key: which one it is, and its text without outer spaces and case."""
    pairs = [F.struct(F.lit(k).alias("kind"), match_key(F.col(k).cast("string")).alias("text")) for k in KEYS]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("key")).where("key.text is not null")


def resolve_countries(sides: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct ``sides`` (the four keys) with the one country that they name, and a status.

    status is 'known' with one country among all matches of the four keys,
    'conflict' with several and 'unknown' with none; only a known side has a
    country.  A side's smallest and largest match are compared, so no list of
    them is built.
    """
    sides = sides.select(*KEYS).distinct()
    book = _keys(countries, [F.struct(*FIELDS).alias("country")]).select("country", "key")
    found = (_keys(sides, KEYS).join(book, "key").groupBy(*[F.col(k).alias(f"_{k}") for k in KEYS])
             .agg(F.min("country").alias("_low"), F.max("country").alias("_high")))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS])
    one = F.col("_low") == F.col("_high")
    status = F.when(F.col("_low").isNull(), F.lit("unknown")).when(one, F.lit("known")).otherwise(F.lit("conflict"))
    return sides.join(found, same, "left").select(*KEYS, F.when(one, F.col("_low")).alias("country"), status.alias("status"))


def repair_posting_countries(p: DataFrame, countries: DataFrame) -> DataFrame:
    """Every clean posting with the country fields of both sides restored, and each side's status.

    The combinations of country fields are few beside the postings.  Only
    they are matched with the codebook, and the postings then look theirs up.
    """
    keys = [F.struct(*[F.col(FIELDS[k][i]).alias(k) for k in KEYS]) for i in range(len(SIDES))]
    resolved = resolve_countries(p.select(F.explode(F.array(*keys)).alias("s")).select("s.*"), countries)
    out = p
    for i, side in enumerate(SIDES):
        names = {k: f"_{side}_{k}" for k in KEYS}
        mine = resolved.select(*[F.col(k).alias(names[k]) for k in KEYS], F.col("country").alias(f"_{side}"), F.col("status").alias(f"{side}_status"))
        out = out.join(mine, reduce(lambda a, b: a & b, [F.col(FIELDS[k][i]).eqNullSafe(F.col(names[k])) for k in KEYS]), "left")
    restored = {pair[i]: F.coalesce(F.col(f"_{side}.{k}"), F.col(pair[i])) for i, side in enumerate(SIDES) for k, pair in FIELDS.items()}
    return out.select(*[restored.get(n, F.col(n)).alias(n) for n in POSTING_NAMES], *[f"{side}_status" for side in SIDES])
