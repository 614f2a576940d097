"""Gender representation in diplomatic appointments.

The fact table holds one appointment of a head of mission per report year.
``prepare`` turns the raw delivery into the clean table every analysis reads:
whole-row duplicates removed first, then NULL gender coded 99.  The analyses
then label codes from the codebooks and compute exact shares, gaps, trends,
rankings and flows.

Which rows an analysis sees follows from its joins.  A gender-labelled
analysis keeps gender codes 0, 1 and 99 only; one labelled by region or
title drops NULL and unlisted codes of that column; the rest keep every row,
so unknown and unlisted genders stay in the denominators.  Codes are
filtered before aggregating and the labels attached to the aggregated rows,
which gives the same result as joining first without a fact-sized join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.dates import decade_start
from equilens.functions.exact import percent
from equilens.operators.aggregates import mean_by, unique_by_interval
from equilens.operators.codebooks import decode, decode_keep_unmatched
from equilens.operators.quality import (
    audit_codes,
    check_constraints,
    deduplicate,
    fill_unknown,
    reconcile_counts,
)
from equilens.operators.ranking import most_frequent, top_k, top_per_group, compare_sides
from equilens.operators.shares import distribution, gap_by, share_by, share_by_tier, share_pivot
from equilens.operators.trends import period_change, trend_drops
from equilens.plans.codebooks import (
    GENDER_LABELS,
    RANK_TIERS,
    REGION_LABELS,
    TITLE_LABELS,
    UNKNOWN_GENDER,
    gender_codebook,
    region_codebook,
    title_codebook,
)
from equilens.schemas import POSTING_NAMES

YEAR = "report_year"


def female():
    """Rows of women (gender code 1, the label Female)."""
    return F.col("gender") == 1


def male():
    """Rows of men (gender code 0, the label Male)."""
    return F.col("gender") == 0


def _year_asc():
    return F.col(YEAR).asc_nulls_last()


# ---------------------------------------------------------------- preparation

def prepare(raw: DataFrame) -> DataFrame:
    """Clean postings: whole-row duplicates removed, then NULL gender set to 99.

    The order matters: a NULL-gender row and an otherwise equal row coded 99
    both survive and become equal; they are not deduplicated again.
    """
    return fill_unknown(deduplicate(raw.select(*POSTING_NAMES)), "gender", UNKNOWN_GENDER)


def dedup_counts(raw: DataFrame, clean: DataFrame = None) -> DataFrame:
    """Row counts before and after removing whole-row duplicates.

    Pass the already de-duplicated ``clean`` table to count it instead of
    grouping the raw table again.
    """
    return reconcile_counts(raw.select(*POSTING_NAMES), clean)


def preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` raw rows, to eyeball a load."""
    return raw.select(*POSTING_NAMES).limit(n)


# ---------------------------------------------------------------- row filters

def with_listed_gender(p: DataFrame) -> DataFrame:
    """Rows the gender codebook join keeps (a NULL code is looked up as 99)."""
    return p.where(F.col("gender").isNull() | F.col("gender").isin(list(GENDER_LABELS)))


def _listed(column, labels):
    return F.col(column).isin(list(labels))


def _label_regions(df, column, out):
    labelled = decode(df, region_codebook(df.sparkSession), column, "_label",
                      codebook_label="region_name")
    return labelled.drop(column).withColumnRenamed("_label", out)


def _label_titles(df, column, out):
    labelled = decode(df, title_codebook(df.sparkSession), column, "_label",
                      code="title_code", codebook_label="diplomatic_title")
    return labelled.withColumnRenamed("_label", out)


def _label_gender(df):
    return decode(df, gender_codebook(df.sparkSession), "gender", "genderlabel")


def _ffp_status(column):
    return F.when(F.col(column) == 1, F.lit("FFP")).otherwise(F.lit("Non-FFP"))


# ---------------------------------------------------------------- over time

def gender_count_by_year(p: DataFrame) -> DataFrame:
    counted = with_listed_gender(p).groupBy(YEAR, "gender").agg(F.count(F.lit(1)).alias("total"))
    return (_label_gender(counted).select(YEAR, "genderlabel", "total")
            .orderBy(_year_asc(), "genderlabel"))


def gender_share_by_year(p: DataFrame) -> DataFrame:
    return (share_by(with_listed_gender(p), [YEAR],
                     {"percent_female": female(), "percent_male": male()})
            .orderBy(_year_asc()))


def female_share_by_interval(p: DataFrame) -> DataFrame:
    """Postings and female and male shares per decade of report year.

    The same decades as ``unique_postings_by_interval``, over the
    gender-labelled postings, so the count of diplomats over time comes
    with the representation over time.
    """
    decades = with_listed_gender(p).withColumn("interval_start", decade_start(YEAR))
    return (share_by(decades, ["interval_start"],
                     {"percent_female": female(), "percent_male": male()}, total="postings")
            .orderBy(F.col("interval_start").asc_nulls_last()))


def gender_distribution_by_year(p: DataFrame, count: str = "total") -> DataFrame:
    dist = distribution(with_listed_gender(p), [YEAR], "gender", count=count,
                        share="gender_percentage")
    return (_label_gender(dist).select(YEAR, "genderlabel", count, "gender_percentage")
            .orderBy(_year_asc(), "genderlabel"))


def diplomat_distribution_by_year(p: DataFrame) -> DataFrame:
    """As ``gender_distribution_by_year``; each posting row counts as a diplomat."""
    return gender_distribution_by_year(p, count="total_diplomats")


def _female_main_share(p, name):
    main = with_listed_gender(p).where(F.col("main_assignment") == 1)
    return share_by(main, [YEAR], {name: female()})


def peak_female_main_year(p: DataFrame) -> DataFrame:
    """The year with the highest female share of main assignments; ties to the earliest."""
    return top_k(_female_main_share(p, "percent_female"),
                 [F.col("percent_female").desc(), _year_asc()], 1)


def ffp_share_by_year(p: DataFrame) -> DataFrame:
    return (share_by(p, [YEAR], {
        "percent_sender_ffp": F.col("feminist_foreign_policy_sender") == 1,
        "percent_receiver_ffp": F.col("feminist_foreign_policy_receiver") == 1})
        .orderBy(_year_asc()))


def female_share_by_sender_ffp(p: DataFrame) -> DataFrame:
    flag = "feminist_foreign_policy_sender"
    return (share_by(with_listed_gender(p), [flag], {"percent_female_diplomats": female()})
            .orderBy(F.col(flag).asc_nulls_last()))


def female_share_by_receiver_ffp(p: DataFrame) -> DataFrame:
    flag = "feminist_foreign_policy_receiver"
    return (share_by(with_listed_gender(p), [flag], {"percent_female_diplomats": female()})
            .orderBy(F.col(flag).asc_nulls_last()))


def gender_gap_by_year(p: DataFrame) -> DataFrame:
    """Shares and gap per year; NULL where a year has no women or no men."""
    return (gap_by(with_listed_gender(p), [YEAR], ("percent_female", female()),
                   ("percent_male", male()), empty="null")
            .orderBy(_year_asc()))


def gender_gap_change(p: DataFrame) -> DataFrame:
    """Yearly gap and its change from the previous year present (not calendar year)."""
    gaps = gap_by(with_listed_gender(p), [YEAR], ("_f", female()), ("_m", male()),
                  empty="null").select(YEAR, "gender_gap")
    return period_change(gaps, YEAR, "gender_gap", "gender_gap_change").orderBy(_year_asc())


def female_main_growth(p: DataFrame) -> DataFrame:
    shares = _female_main_share(p, "percent_female")
    return period_change(shares, YEAR, "percent_female", "growth").orderBy(_year_asc())


def female_main_share_by_year(p: DataFrame) -> DataFrame:
    return _female_main_share(p, "percent_female_main_assignment").orderBy(_year_asc())


def female_share_trend_drops(p: DataFrame, min_drop: float = 1.0) -> DataFrame:
    """Years whose female share fell by ``min_drop`` points or more right after a rise."""
    series = share_by(with_listed_gender(p).where(F.col(YEAR).isNotNull()), [YEAR],
                      {"percent_female": female()})
    drops = trend_drops(series, YEAR, "percent_female", min_drop,
                        previous_name="previous_percent", change="change")
    return drops.select(YEAR, "percent_female", "previous_percent", "change").orderBy(YEAR)


# ---------------------------------------------------------------- by region

def _region_share(p, side, share_name):
    column = f"{side}_region"
    kept = p.where(_listed(column, REGION_LABELS))
    shares = share_by(kept, [column], {share_name: female()})
    return (_label_regions(shares, column, column).select(column, share_name)
            .orderBy(F.col(share_name).desc()))


def female_share_by_sender_region(p: DataFrame) -> DataFrame:
    return _region_share(p, "sender", "percent_female")


def female_share_by_receiver_region(p: DataFrame) -> DataFrame:
    return _region_share(p, "receiver", "percent_female")


def _region_year_share(p, side):
    column = f"{side}_region"
    kept = with_listed_gender(p).where(_listed(column, REGION_LABELS))
    shares = share_by(kept, [YEAR, column], {"percent_female": female(), "percent_male": male()})
    return (_label_regions(shares, column, column)
            .select(YEAR, column, "percent_female", "percent_male")
            .orderBy(_year_asc(), F.col("percent_female").desc()))


def gender_share_by_sender_region_year(p: DataFrame) -> DataFrame:
    return _region_year_share(p, "sender")


def gender_share_by_receiver_region_year(p: DataFrame) -> DataFrame:
    return _region_year_share(p, "receiver")


def _region_gap(p, side):
    column = f"{side}_region"
    kept = p.where(_listed(column, REGION_LABELS))
    gaps = gap_by(kept, [column], ("percent_female", female()), ("percent_male", male()))
    return (_label_regions(gaps, column, column)
            .select(column, "percent_female", "percent_male", "gender_gap")
            .orderBy(F.col("percent_female").desc()))


def gender_gap_by_sender_region(p: DataFrame) -> DataFrame:
    return _region_gap(p, "sender")


def gender_gap_by_receiver_region(p: DataFrame) -> DataFrame:
    return _region_gap(p, "receiver")


def _region_ffp_share(p, side, status_name, share_name):
    column = f"{side}_region"
    flag = f"feminist_foreign_policy_{side}"
    kept = with_listed_gender(p).where(_listed(column, REGION_LABELS))
    shares = share_by(kept, [flag, column], {share_name: female()})
    labelled = _label_regions(shares, column, column)
    return (labelled.select(_ffp_status(flag).alias(status_name), column, share_name)
            .orderBy(status_name, F.col(share_name).desc()))


def female_share_by_sender_region_ffp(p: DataFrame) -> DataFrame:
    """Grouped by the stored flag, labelled afterwards: flag 0 and NULL stay apart."""
    return _region_ffp_share(p, "sender", "ffp_sender_status", "percent_female_sent")


def female_share_by_receiver_region_ffp(p: DataFrame) -> DataFrame:
    return _region_ffp_share(p, "receiver", "ffp_receiver_status", "percent_female_received")


def region_gap_by_year(p: DataFrame, regions=("Middle East", "Nordic countries")) -> DataFrame:
    """Yearly shares and gap for chosen sending regions (by label)."""
    codes = [code for code, label in REGION_LABELS.items() if label in set(regions)]
    kept = p.where(F.col("sender_region").isin(codes))
    gaps = gap_by(kept, ["sender_region", YEAR], ("percent_female", female()),
                  ("percent_male", male()))
    return (_label_regions(gaps, "sender_region", "sender_region")
            .select("sender_region", YEAR, "percent_female", "percent_male", "gender_gap")
            .orderBy("sender_region", _year_asc()))


# ---------------------------------------------------------------- by country

def female_share_by_sender_country(p: DataFrame) -> DataFrame:
    """NULL share for countries that sent no women; those head the list."""
    return (share_by(with_listed_gender(p), ["country_sender"],
                     {"percent_female_sender": female()}, empty="null")
            .orderBy(F.col("percent_female_sender").desc_nulls_first(),
                     F.col("country_sender").asc_nulls_last()))


def female_share_by_receiver_country(p: DataFrame) -> DataFrame:
    return (share_by(with_listed_gender(p), ["receiver_country"],
                     {"percent_female_receiver": female()}, empty="null")
            .orderBy(F.col("percent_female_receiver").desc_nulls_first(),
                     F.col("receiver_country").asc_nulls_last()))


def _country_ffp_share(p, country, flag):
    shares = share_by(with_listed_gender(p), [country, flag], {"percent_female": female()})
    return (shares.select(country, _ffp_status(flag).alias("ffp_status"), "percent_female")
            .orderBy("ffp_status", F.col("percent_female").desc()))


def female_share_by_sender_country_ffp(p: DataFrame) -> DataFrame:
    return _country_ffp_share(p, "country_sender", "feminist_foreign_policy_sender")


def female_share_by_receiver_country_ffp(p: DataFrame) -> DataFrame:
    return _country_ffp_share(p, "receiver_country", "feminist_foreign_policy_receiver")


def top_senders_with_destination(p: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the highest female share, each with its top receiver.

    All genders count in the share.  One aggregation by (sender, receiver)
    feeds both the per-sender share and the receiver with the most women, so
    the postings are scanned and shuffled once; the window then runs over
    country pairs, not postings.  Ties: receiver and sender by name, NULL
    receiver last.
    """
    pairs = (p.where(F.col("country_sender").isNotNull())
              .groupBy("country_sender", "receiver_country")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(female()).alias("_f")))
    by_sender = Window.partitionBy("country_sender")
    totals = (pairs.withColumn("_sn", F.sum("_n").over(by_sender))
                   .withColumn("_sf", F.sum("_f").over(by_sender))
                   .where(F.col("_f") > 0))
    best = top_per_group(totals, ["country_sender"],
                         [F.col("_f").desc(), F.col("receiver_country").asc_nulls_last()])
    ranked = best.select("country_sender", percent(F.col("_sf"), F.col("_sn")).alias("percent_female"),
                         F.col("receiver_country").alias("top_receiver_country"))
    return top_k(ranked, [F.col("percent_female").desc(), F.col("country_sender").asc()], k)


def sent_vs_received_by_country(p: DataFrame) -> DataFrame:
    """Female share sent and received per country; missing or NULL shares read 0.00."""
    kept = with_listed_gender(p)
    sent = share_by(kept, ["country_sender"], {"percent_female_sender": female()}, empty="null")
    received = share_by(kept, ["receiver_country"], {"percent_female_receiver": female()},
                        empty="null")
    both = compare_sides(sent, received, "country_sender", "receiver_country", "country", fill=0.0)
    return both.orderBy("percent_female_sender", "percent_female_receiver")


def parliament_share_by_ffp(p: DataFrame) -> DataFrame:
    """Mean parliament share behind postings per sender flag, each posting weighted once."""
    flag = "feminist_foreign_policy_sender"
    means = mean_by(p, [flag], "female_parliament_share", "avg_women_parliament")
    return (means.select(F.col(flag).alias("ffp"), "avg_women_parliament")
            .orderBy(F.col("ffp").asc_nulls_last()))


# ---------------------------------------------------------------- by title

def _with_listed_title(p, codes=None):
    return p.where(F.col("title").isin(list(codes or TITLE_LABELS)))


def gender_share_by_title(p: DataFrame) -> DataFrame:
    kept = _with_listed_title(with_listed_gender(p))
    shares = share_by(kept, ["title"], {"percent_female": female(), "percent_male": male()})
    return (_label_titles(shares, "title", "_t")
            .select(F.col("_t").alias("title"), "percent_female", "percent_male")
            .orderBy(F.col("percent_female").desc()))


def female_share_by_sender_region_title(p: DataFrame) -> DataFrame:
    """Postings and the female share per sending region and diplomatic title.

    Shows in which regions women stop short of the top ranks.  Counted per
    region and title code, then labelled; rows with an unlisted gender,
    region or title code drop out as in the other labelled reports.
    """
    kept = _with_listed_title(with_listed_gender(p)).where(_listed("sender_region", REGION_LABELS))
    shares = share_by(kept, ["sender_region", "title"], {"percent_female": female()},
                      total="postings")
    labelled = _label_titles(_label_regions(shares, "sender_region", "sender_region"),
                             "title", "diplomatic_title")
    return (labelled.select("sender_region", "diplomatic_title", "postings", "percent_female")
            .orderBy("sender_region", F.col("percent_female").desc(), "diplomatic_title"))


def _title_year_share(p, codes=None, order_by_code=False):
    kept = _with_listed_title(with_listed_gender(p), codes)
    shares = share_by(kept, [YEAR, "title"], {"percent_female": female()})
    labelled = _label_titles(shares, "title", "diplomatic_title")
    second = F.col("title") if order_by_code else F.col("percent_female").desc()
    return labelled.orderBy(_year_asc(), second).select(YEAR, "diplomatic_title", "percent_female")


def female_share_by_title_year(p: DataFrame) -> DataFrame:
    return _title_year_share(p)


def female_share_by_rank_year(p: DataFrame) -> DataFrame:
    """The female share per year for ambassador, acting ambassador, minister and chargé."""
    return _title_year_share(p, codes=(3, 97, 2, 1), order_by_code=True)


def female_share_for_title_by_year(p: DataFrame, code: int) -> DataFrame:
    """The female share per year for one diplomatic title code."""
    return _title_year_share(p, codes=(code,), order_by_code=True)


# Output column per title code for the rank pivot.
TITLE_PIVOT_COLUMNS = {
    "percent_female_ambassador": 3,
    "percent_female_acting_ambassador": 97,
    "percent_female_minister_internuncios": 2,
    "percent_female_charge_d_affaires": 1,
    "percent_female_acting_charge_d_affaires": 96,
}


def female_share_title_pivot(p: DataFrame) -> DataFrame:
    """One row per year, a female-share column per rank (NULL: no such rank or no women)."""
    kept = _with_listed_title(with_listed_gender(p))
    return share_pivot(kept, [YEAR], "title", TITLE_PIVOT_COLUMNS, female(),
                       empty="null").orderBy(_year_asc())


def female_share_by_rank_tier(p: DataFrame, tiers: dict = None) -> DataFrame:
    """Female share per year and tier of the hierarchy (the glass-ceiling view)."""
    return (share_by_tier(with_listed_gender(p), [YEAR], "title", tiers or RANK_TIERS,
                          {"percent_female": female()})
            .select(YEAR, "tier", "row_count", "percent_female")
            .orderBy(_year_asc(), "tier"))


def top_title_by_sender_region(p: DataFrame) -> DataFrame:
    """The most frequent title per sending region; ties to the smallest label."""
    kept = _with_listed_title(p.where(_listed("sender_region", REGION_LABELS)))
    counted = kept.groupBy("sender_region", "title").agg(F.count(F.lit(1)).alias("_n"))
    labelled = _label_titles(_label_regions(counted, "sender_region", "region_name"),
                             "title", "diplomatic_title")
    best = top_per_group(labelled, ["region_name"],
                         [F.col("_n").desc(), F.col("diplomatic_title").asc()])
    return best.select("region_name", "diplomatic_title").orderBy("region_name")


def female_region_flows(p: DataFrame) -> DataFrame:
    """Women posted from each sending to each receiving region, per title."""
    kept = _with_listed_title(
        p.where(female() & _listed("sender_region", REGION_LABELS)
                & _listed("receiver_region", REGION_LABELS)))
    counted = (kept.groupBy("sender_region", "receiver_region", "title")
                   .agg(F.count(F.lit(1)).alias("female_diplomats_sent")))
    labelled = _label_titles(
        _label_regions(_label_regions(counted, "sender_region", "sender_region"),
                       "receiver_region", "receiver_region"),
        "title", "diplomatic_title")
    return (labelled.select("sender_region", "receiver_region", "diplomatic_title",
                            "female_diplomats_sent")
            .orderBy("sender_region", F.col("female_diplomats_sent").desc()))


# ---------------------------------------------------------------- checks

LISTED_CODES = {
    "gender": tuple(GENDER_LABELS),
    "sender_region": tuple(REGION_LABELS),
    "receiver_region": tuple(REGION_LABELS),
    "title": tuple(TITLE_LABELS),
}


def audit_posting_codes(p: DataFrame) -> DataFrame:
    """NULL or unlisted codes per column with the rows each codebook join drops."""
    return audit_codes(p, LISTED_CODES).orderBy("column_name", F.col("code").asc_nulls_first())


# Fields every analysis groups or labels by; a NULL there drops or blanks rows.
REQUIRED_FIELDS = ("report_year", "country_sender", "receiver_country", "gender", "title",
                   "sender_region", "receiver_region", "country_code_sender",
                   "country_code_receiver")

# Longest text per field: three-letter codes and country names up to 80 characters.
FIELD_LENGTHS = {"alpha3_code_sender": 3, "alpha3_code_receiver": 3,
                 "country_sender": 80, "receiver_country": 80}


def audit_posting_constraints(p: DataFrame) -> DataFrame:
    """Rows of clean postings breaking a NOT NULL or length rule, per rule and column.

    Every rule is listed, with 0 when it holds; all counts come from one
    aggregation over the table.
    """
    return (check_constraints(p, not_null=REQUIRED_FIELDS, max_length=FIELD_LENGTHS)
            .orderBy("rule", "column"))


def _side(side):
    prefix = {"sender": ("country_code_sender", "country_sender", "alpha3_code_sender",
                         "cow_code_sender", "sender_region"),
              "receiver": ("country_code_receiver", "receiver_country", "alpha3_code_receiver",
                           "cow_code_receiver", "receiver_region")}[side]
    code, name, alpha3, cow, region = prefix
    return F.struct(F.lit(side).alias("side"), F.col(code).alias("code"), F.col(name).alias("name"),
                    F.col(alpha3).alias("alpha3"), F.col(cow).alias("cow"),
                    F.col(region).alias("region"))


def audit_posting_countries(p: DataFrame, countries: DataFrame) -> DataFrame:
    """Sender and receiver codes checked against the country codebook.

    Each posting yields one row per side.  Sides are first counted per
    distinct (side, code, name, alpha3, cow, region), so a country sending
    millions of postings becomes one row before the join; the distinct
    sides are joined to the country table by code (Spark broadcasts it when
    its size estimate allows), and every problem found is counted with the
    rows behind it.
    """
    sides = (p.select(F.explode(F.array(_side("sender"), _side("receiver"))).alias("s"))
              .select("s.*")
              .groupBy("side", "code", "name", "alpha3", "cow", "region")
              .agg(F.count(F.lit(1)).alias("_rows")))
    book = countries.select(F.col("country_code").alias("_cc"), F.col("country_name").alias("_name"),
                            F.col("alpha3_code").alias("_a3"), F.col("cow_code").alias("_cow"),
                            F.col("region_code").alias("_region"))
    joined = sides.join(book, F.col("code") == F.col("_cc"), "left")
    known = F.col("_cc").isNotNull()

    def differs(a, b):
        return known & ~F.coalesce(F.col(a) == F.col(b), F.lit(False))

    issues = F.array_compact(F.array(
        F.when(F.col("code").isNull(), F.lit("missing_code")),
        F.when(F.col("code").isNotNull() & ~known, F.lit("unknown_code")),
        F.when(differs("name", "_name"), F.lit("name_mismatch")),
        F.when(differs("alpha3", "_a3"), F.lit("alpha3_mismatch")),
        F.when(differs("cow", "_cow"), F.lit("cow_mismatch")),
        F.when(differs("region", "_region"), F.lit("region_mismatch"))))
    return (joined.select("side", F.explode(issues).alias("issue"),
                          F.col("code").alias("country_code"), "_rows")
                  .groupBy("side", "issue", "country_code")
                  .agg(F.sum("_rows").alias("row_count"))
                  .orderBy("side", "issue", F.col("country_code").asc_nulls_first()))


def unique_postings_by_interval(p: DataFrame, approx: bool = False) -> DataFrame:
    """Rows and distinct (sender, receiver, title) tuples per decade.

    With no person id in the data, a distinct tuple stands in for a distinct
    diplomat.  ``approx`` swaps the exact count for a HyperLogLog++ estimate.
    """
    name = "approx_unique_postings" if approx else "unique_postings"
    counted = unique_by_interval(p, decade_start(YEAR),
                                 ["country_sender", "receiver_country", "title"],
                                 rows="postings", name=name, approx=approx)
    return (counted.select(F.col("_interval").alias("interval_start"), "postings", name)
            .orderBy(F.col("interval_start").asc_nulls_last()))


def decode_postings_keep_unmatched(p: DataFrame, countries: DataFrame) -> DataFrame:
    """Every clean posting with region labels and codebook country names attached.

    Left joins throughout, so postings whose codes match nothing keep a NULL
    label and the row count never changes.
    """
    spark = p.sparkSession
    out = decode_keep_unmatched(p, region_codebook(spark), "sender_region", "sender_region_name",
                                codebook_label="region_name")
    out = decode_keep_unmatched(out, region_codebook(spark), "receiver_region",
                                "receiver_region_name", codebook_label="region_name")
    names = countries.select("country_code", "country_name")
    out = out.join(names.select(F.col("country_code").alias("_cs"),
                                F.col("country_name").alias("sender_country_name")),
                   F.col("country_code_sender") == F.col("_cs"), "left")
    out = out.join(names.select(F.col("country_code").alias("_cr"),
                                F.col("country_name").alias("receiver_country_name")),
                   F.col("country_code_receiver") == F.col("_cr"), "left")
    return out.select(*POSTING_NAMES, "sender_region_name", "receiver_region_name",
                      "sender_country_name", "receiver_country_name")
