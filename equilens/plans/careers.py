"""Careers of named diplomats, from one register entry per person, year and destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.dates import decade_start
from equilens.functions.exact import from_hundredths, percent, rounded_ratio

# Ranks in rising order, as (label, title codes); the last leads a mission.
CAREER_TIERS = [("charge", (1, 96)), ("minister", (2,)), ("head_of_mission", (3, 97))]


def unique_diplomats_by_interval(entries: DataFrame) -> DataFrame:
    """Entries, people and people not seen before, per decade of report year.

    Entries without a year form an interval of their own, the last one.
    Entries are counted per person and decade first, so one pass over the
    table serves all three figures, and a person's window has a row per decade
    at most.  Unnamed entries count as entries only.
    """
    interval, last = F.col("interval_start"), 9999
    per_person = (entries.groupBy(decade_start("report_year").alias("interval_start"), "diplomat_id")
                         .agg(F.count(F.lit(1)).alias("_n")))
    order = F.coalesce(interval, F.lit(last))
    first = F.min(order).over(Window.partitionBy("diplomat_id"))
    seen = per_person.withColumn("_new", F.col("diplomat_id").isNotNull() & (order == first))
    return (seen.groupBy("interval_start")
                .agg(F.sum("_n").alias("entries"), F.count("diplomat_id").alias("diplomats"),
                     F.count_if("_new").alias("new_diplomats"))
                .orderBy(interval.asc_nulls_last()))


def _tier():
    tier = F.lit(None).cast("int")
    for place, (_, titles) in enumerate(CAREER_TIERS):
        tier = F.when(F.col("title").isin(list(titles)), F.lit(place)).otherwise(tier)
    return tier


def diplomat_promotions_by_gender(entries: DataFrame) -> DataFrame:
    """Of those who start below head of mission, how many reach it, and after how many years.

    A career is one aggregate per person: the first year with a tier and the
    highest tier of that year are the smallest (year, falling tier), and the
    first year as head of mission can only be later.  People whose entries
    disagree on gender, or never state it, count as Unknown.
    """
    top = len(CAREER_TIERS) - 1
    year, tier = F.year("report_year"), _tier()
    careers = (entries.where(F.col("diplomat_id").isNotNull() & F.col("report_year").isNotNull())
                      .groupBy("diplomat_id")
                      .agg(F.min(F.when(tier.isNotNull(), F.struct(year.alias("year"), (-tier).alias("tier")))).alias("start"),
                           F.min(F.when(tier == top, year)).alias("_head"),
                           F.coalesce(F.bool_or(F.col("gender") == 1), F.lit(False)).alias("_female"),
                           F.coalesce(F.bool_or(F.col("gender") == 0), F.lit(False)).alias("_male")))
    gender = (F.when(F.col("_female") & ~F.col("_male"), F.lit("Female"))
               .when(F.col("_male") & ~F.col("_female"), F.lit("Male")).otherwise(F.lit("Unknown")))
    label = F.element_at(F.array(*[F.lit(name) for name, _ in CAREER_TIERS]), 1 - F.col("start.tier"))
    years = F.sum(F.col("_head") - F.col("start.year"))
    return (careers.where(F.col("start").isNotNull() & (-F.col("start.tier") < top))
                   .groupBy(label.alias("start_tier"), gender.alias("genderlabel"))
                   .agg(F.count(F.lit(1)).alias("diplomats"), F.count("_head").alias("promoted"), years.alias("_years"))
                   .select("start_tier", "genderlabel", "diplomats", "promoted",
                           percent("promoted", "diplomats").alias("percent_promoted"),
                           from_hundredths(rounded_ratio(F.col("_years") * 100, F.col("promoted"))).alias("mean_years"))
                   .orderBy("start_tier", "genderlabel"))
