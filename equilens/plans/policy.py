"""Why the share of women changes: sending countries' own changes, their weight, and feminist foreign policy.

Both reports first count postings and women per sender and report year, so
everything after that works on a few thousand rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.exact import from_hundredths, percent_hundredths
from equilens.operators.codebooks import lookup
from equilens.plans.diplomacy import YEAR, female, with_listed_gender

SENDER = "country_code_sender"
NO_EFFECT = 1e-9  # effects nearer to zero are rounding noise


def _per_sender_year(p: DataFrame) -> DataFrame:
    return (with_listed_gender(p).where(F.col(YEAR).isNotNull()).groupBy(YEAR, SENDER)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(female()).alias("f"),
                 F.coalesce(F.bool_or(F.col("feminist_foreign_policy_sender") == 1), F.lit(False)).alias("policy")))


def share_change_drivers(counts: DataFrame, period: str, group: str, n: str, f: str) -> DataFrame:
    """(period, group, rate_effect, mix_effect) of every change of a total share f / n between periods.

    A group's rate effect is the change of its own share at its mean weight.
    Its mix effect is the change of its weight times how far its mean share is
    from the mean total share.  All effects of a period add up to the change
    of the total percentage.  A group that is absent from one period has no
    weight there and the share of the other.  A NULL group is a group.

    Each count takes part twice, in its own period and as the one before in
    the next, so the two meet in an aggregate instead of a join.
    """
    totals = counts.groupBy(period).agg(F.sum(n).alias("_all"), F.sum(f).alias("_women"))
    ordered = Window.orderBy(period)  # one row per period
    totals = totals.select(period, "_all", (100 * F.col("_women") / F.col("_all")).alias("_share"),
                           F.lead(period).over(ordered).alias("_next"), F.lag(period).over(ordered).alias("_before"),
                           F.lag("_women").over(ordered).alias("_women_0"), F.lag("_all").over(ordered).alias("_all_0"))
    own = counts.join(totals.select(period, "_all", "_next"), period).select(
        period, "_next", group, (F.col(n) / F.col("_all")).alias("w"), (100 * F.col(f) / F.col(n)).alias("p"))
    none = F.lit(None).cast("double")
    now = own.select(period, group, "w", "p", none.alias("w0"), none.alias("p0"))
    before = own.where(F.col("_next").isNotNull()).select(
        F.col("_next").alias(period), group, none.alias("w"), none.alias("p"), F.col("w").alias("w0"), F.col("p").alias("p0"))
    met = now.unionByName(before).groupBy(period, group).agg(*[F.max(c).alias(c) for c in ("w", "p", "w0", "p0")])
    met = met.join(totals.where(F.col("_before").isNotNull()), period)
    w, w0 = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("w", "w0"))
    p, p0 = F.coalesce("p", "p0"), F.coalesce("p0", "p")
    mean = (F.col("_share") + 100 * F.col("_women_0") / F.col("_all_0")) / 2
    effects = {"rate_effect": (p - p0) * (w + w0) / 2, "mix_effect": (w - w0) * ((p + p0) / 2 - mean)}
    return met.select(period, group, *[F.when(F.abs(e) < NO_EFFECT, F.lit(0.0)).otherwise(e).alias(name)
                                       for name, e in effects.items()])


def female_share_change_drivers(p: DataFrame) -> DataFrame:
    """Each year's change in the share of women, split by sending country into own change and changed weight."""
    return share_change_drivers(_per_sender_year(p), YEAR, SENDER, "n", "f").orderBy(YEAR, SENDER)


def ffp_adoption_effect(p: DataFrame, countries: DataFrame) -> DataFrame:
    """Share of women before and from the year a sender adopted a feminist foreign policy, against senders that never did.

    The senders that never adopt are pooled per year and added up from the
    first year on, so the control of any adoption year is one row of that
    running total, not a pass over their postings per adopter.
    """
    counts = _per_sender_year(p).where(F.col(SENDER).isNotNull())
    own = Window.partitionBy(SENDER)  # a row per year
    counts = counts.withColumn("adoption_year", F.min(F.when(F.col("policy"), F.col(YEAR))).over(own))
    never = F.col("adoption_year").isNull()
    pooled = counts.groupBy(YEAR).agg(*[F.sum(F.when(never, F.col(c)).otherwise(0)).alias(c) for c in "nf"])
    past = Window.orderBy(YEAR).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(YEAR).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = {c: F.coalesce(F.sum(c).over(past), F.lit(0)) for c in "nf"}
    control = pooled.select(F.col(YEAR).alias("adoption_year"), *[earlier[c].alias(f"{c}_control_before") for c in "nf"],
                            *[(F.sum(c).over(whole) - earlier[c]).alias(f"{c}_control_after") for c in "nf"])
    adopters = counts.where(~never).groupBy(SENDER, "adoption_year").agg(*[
        F.sum(F.when(when, F.col(c)).otherwise(0)).alias(f"{c}_percent_{side}")
        for side, when in (("before", F.col(YEAR) < F.col("adoption_year")), ("after", F.col(YEAR) >= F.col("adoption_year"))) for c in "nf"])
    met = lookup(adopters.join(control, "adoption_year"), countries, F.col(SENDER), F.col("country_code"), "country_name", order_by="country_name")
    names = ["percent_before", "percent_after", "control_before", "control_after"]
    shares = met.select(SENDER, "country_name", "adoption_year", *[percent_hundredths(f"f_{x}", f"n_{x}").alias(x) for x in names])
    effect = (F.col("percent_after") - F.col("percent_before")) - (F.col("control_after") - F.col("control_before"))
    return shares.select(SENDER, "country_name", "adoption_year", *[from_hundredths(x).alias(x) for x in names],
                         from_hundredths(effect).alias("effect")).orderBy(SENDER)
