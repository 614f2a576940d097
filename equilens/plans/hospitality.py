"""Hospitality network: guests, their eco ratings of towns and vehicle hires.

Vehicle names arrive as 'Bike', ' scooter', 'E-Bike' or 'e bike'; every
report groups them by the normalised form.  Ages are counted on a fixed
as-of date so results are reproducible.
"""

import datetime as _dt

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.functions.dates import age_in_years, cutoff_for_age, utc_year
from equilens.functions.exact import exact_quotient_key, from_hundredths, rounded_ratio
from equilens.functions.text import group_key, match_key, normalise_vehicle, strip
from equilens.operators.aggregates import approx_count_unique, count_unique, entities_with_all
from equilens.operators.codebooks import lookup
from equilens.operators.ranking import dense_rank_by, extreme_rows
from equilens.operators.shares import distribution
from equilens.operators.spelling import nearest_names

AS_OF = _dt.date(2024, 6, 30)

# Vehicle kinds, as normalised names, and the low-impact ones among them.
VEHICLES = ("bike", "e-bike", "scooter", "car", "van")
LOW_IMPACT = ("bike", "e-bike", "scooter")

# Ages reported by the threshold counts.
AGE_THRESHOLDS = (18, 30, 50, 65)

# Age bands: (inclusive lower age, label), ascending.
AGE_BANDS = [(0, "under_25"), (25, "25_39"), (40, "40_59"), (60, "60_plus")]


def _vehicle():
    return normalise_vehicle("vehicle")


def count_unique_renters(rentals: DataFrame) -> DataFrame:
    """Distinct guests and rentals per normalised vehicle, plus an 'all' row."""
    keyed = rentals.select(_vehicle().alias("vehicle"), "guest_id")
    return (count_unique(keyed, "guest_id", ["vehicle"], total_label="all", rows="rentals",
                         name="unique_renters")
            .select("vehicle", "unique_renters", "rentals"))


def approx_unique_renters(rentals: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct guests per vehicle, plus an 'all' row."""
    keyed = rentals.select(_vehicle().alias("vehicle"), "guest_id")
    return (approx_count_unique(keyed, "guest_id", ["vehicle"], total_label="all",
                                rows="rentals", name="approx_unique_renters",
                                relative_sd=relative_sd)
            .select("vehicle", "approx_unique_renters", "rentals"))


def guests_missing_city(guests: DataFrame, towns: DataFrame) -> DataFrame:
    """Guests without a usable home city: NULL, blank or '-', or no such town.

    Guests recorded as 'unknown' on purpose are left out.  Misspelt cities
    count as unlisted.
    """
    known = towns.select(match_key("town_name").alias("_known")).distinct()
    trimmed = strip("home_city")
    tagged = (guests.select("guest_id", "home_city", trimmed.alias("_t"))
                    .join(known, F.lower(F.col("_t")) == F.col("_known"), "left"))
    reason = (F.when(F.col("home_city").isNull(), F.lit("null"))
               .when(F.col("_t").isin("", "-"), F.lit("blank"))
               .when(F.lower(F.col("_t")) == "unknown", F.lit(None))
               .when(F.col("_known").isNull(), F.lit("unlisted")))
    return (tagged.select("guest_id", "home_city", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def city_spelling_variants(guests: DataFrame, towns: DataFrame, max_distance: int = 2) -> DataFrame:
    """Home-city values that are not town names, with the nearest town and the fault.

    kind is 'format' when only case or spacing differ, 'spelling' when a
    town lies within ``max_distance`` edits, else 'unmatched'.
    """
    values = (guests.where(F.col("home_city").isNotNull() & (strip("home_city") != ""))
                    .groupBy("home_city").agg(F.count(F.lit(1)).alias("guests")))
    exact = towns.select(F.col("town_name").alias("home_city")).distinct()
    values = values.join(exact, "home_city", "left_anti").withColumn("_v", group_key("home_city"))
    names = towns.select("town_name", F.lower("town_name").alias("_k"))
    nearest = nearest_names(values, "_v", names, "town_name", "_k", max_distance)
    joined = values.join(nearest, "_v", "left")
    kind = (F.when(F.col("distance") == 0, F.lit("format"))
             .when(F.col("distance").isNotNull(), F.lit("spelling"))
             .otherwise(F.lit("unmatched")))
    return joined.select("home_city", "guests", kind.alias("kind"),
                         F.col("town_name").alias("nearest_town"),
                         F.col("distance").cast("int").alias("distance"))


def guest_age_thresholds(guests: DataFrame, ages=AGE_THRESHOLDS, as_of=AS_OF) -> DataFrame:
    """Guests at or above each age on ``as_of``, all ages counted in one pass."""
    counts = guests.agg(*[F.count_if(F.col("birth_date") <= cutoff_for_age(a, as_of)).alias(f"_{a}")
                          for a in ages])
    rows = F.array(*[F.struct(F.lit(a).cast("int").alias("age"), F.col(f"_{a}").alias("guests"))
                     for a in ages])
    return counts.select(F.explode(rows).alias("r")).select("r.age", "r.guests")


def rental_spend_extremes(rentals: DataFrame) -> DataFrame:
    """The rentals with the lowest and highest spend; ties to the smallest id."""
    return extreme_rows(rentals, "spend", "rental_id",
                        ["rental_id", "guest_id", "vehicle", "spend"])


def micro_rentals_filter(rentals: DataFrame, min_spend: Decimal = Decimal("20.00"), year: int = 2024) -> DataFrame:
    """Rentals of a micro-mobility vehicle, spending at least a floor, in one UTC year."""
    start = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc)
    end = _dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc)
    vehicle = _vehicle()
    return (rentals.where(vehicle.isin(list(LOW_IMPACT)) & (F.col("spend") >= F.lit(min_spend))
                          & (F.col("rented_at") >= F.lit(start)) & (F.col("rented_at") < F.lit(end)))
                   .select("rental_id", "guest_id", vehicle.alias("vehicle"), "spend"))


def guests_renting_bike_and_scooter(rentals: DataFrame) -> DataFrame:
    """Guests with at least one bike and one scooter rental, and both counts."""
    return entities_with_all(rentals, "guest_id", _vehicle(),
                             {"bike_rentals": "bike", "scooter_rentals": "scooter"})


def rental_pivot(rentals: DataFrame, towns: DataFrame, vehicles=VEHICLES) -> DataFrame:
    """Rentals and spend per town region and UTC year, one column pair per vehicle.

    Rentals are first totalled per town, year and vehicle, so the join to the
    towns sees one row per such group rather than one per rental.
    """
    spark = rentals.sparkSession
    per_town = (rentals.where(F.col("spend").isNotNull() & F.col("town_id").isNotNull())
                       .groupBy("town_id", utc_year(spark, "rented_at").alias("year"),
                                _vehicle().alias("_v"))
                       .agg(F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_spend")))
    placed = per_town.join(towns.select("town_id", "region_name"), "town_id", "inner")
    counts = [F.coalesce(F.sum(F.when(F.col("_v") == v, F.col("_n"))), F.lit(0)).cast("long")
              .alias(f"{v.replace('-', '_')}_rentals") for v in vehicles]
    spends = [F.sum(F.when(F.col("_v") == v, F.col("_spend"))).cast("decimal(22,2)")
              .alias(f"{v.replace('-', '_')}_spend") for v in vehicles]
    return placed.groupBy("region_name", "year").agg(*counts, *spends).orderBy("region_name", "year")


def age_band(birth: str, bands=AGE_BANDS, as_of=AS_OF, unknown: str = "unknown"):
    """Label of the age band on ``as_of``; ``unknown`` for a NULL birth date, the lowest for a later one."""
    expr = F.when(F.col(birth).isNull(), F.lit(unknown))
    for lower, label in reversed(bands):
        expr = expr.when(F.col(birth) <= cutoff_for_age(lower, as_of), F.lit(label))
    return expr.otherwise(F.lit(bands[0][1]))


def guest_demographics(guests: DataFrame, bands=AGE_BANDS, as_of=AS_OF) -> DataFrame:
    """Guests per age band within each nationality, with the band's share."""
    banded = guests.select("nationality", age_band("birth_date", bands, as_of).alias("band"))
    return (distribution(banded, ["nationality"], "band", count="guests", share="share")
            .orderBy(F.col("nationality").asc_nulls_last(), "band"))


def town_eco_rank(ratings: DataFrame, towns: DataFrame) -> DataFrame:
    """Towns ranked by exact mean eco rating; equal means share a rank, no gaps.

    Ratings are aggregated per town before the join, and the rank window runs
    over one row per town.
    """
    valid = ratings.where(F.col("eco_rating").between(1, 5))
    per_town = valid.groupBy("town_id").agg(F.count(F.lit(1)).alias("ratings"),
                                            F.sum("eco_rating").alias("_sum"))
    named = per_town.join(towns.select("town_id", "town_name"), "town_id", "inner")
    ranked = dense_rank_by(named, [exact_quotient_key("_sum", "ratings").desc()], "eco_rank")
    return (ranked.select("town_id", "town_name", "ratings",
                          from_hundredths(rounded_ratio(F.col("_sum") * 100, F.col("ratings")))
                          .alias("avg_rating"), "eco_rank")
            .orderBy("eco_rank", "town_id"))


def transport_mix(rentals: DataFrame, towns: DataFrame) -> DataFrame:
    """Rentals per town region and vehicle, the share of the region, low-impact flag.

    Rentals are counted per town and vehicle before the join to the towns, so
    a town holding most rentals is collapsed map-side and the join sees one
    row per (town, vehicle).
    """
    per_town = (rentals.where(F.col("town_id").isNotNull())
                       .groupBy("town_id", _vehicle().alias("vehicle"))
                       .agg(F.count(F.lit(1)).alias("_rentals")))
    placed = per_town.join(towns.select("town_id", "region_name"), "town_id", "inner")
    mix = distribution(placed, ["region_name"], "vehicle", count="rentals", share="share",
                       weight="_rentals")
    return (mix.withColumn("low_impact", F.coalesce(F.col("vehicle").isin(list(LOW_IMPACT)),
                                                    F.lit(False)))
               .orderBy("region_name", F.col("rentals").desc()))


def guest_profiles(guests: DataFrame, ratings: DataFrame, rentals: DataFrame, towns: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every guest's age, home region, stays, eco ratings, rentals, favourite vehicle and spend.

    Ratings and rentals are each brought to one row per guest before they
    meet, so neither multiplies the other.  Rentals are counted per guest and
    vehicle first; the favourite is the largest count, then the first name.
    """
    eco = F.when(F.col("eco_rating").between(1, 5), F.col("eco_rating"))
    stays = ratings.groupBy("guest_id").agg(F.count(F.lit(1)).alias("_stays"), F.sum("nights").alias("_nights"),
                                            F.sum(eco).alias("_eco"), F.count(eco).alias("_rated"))
    kinds = rentals.groupBy("guest_id", _vehicle().alias("_v")).agg(F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_spend"))
    hires = kinds.groupBy("guest_id").agg(
        F.sum("_n").alias("_rentals"), F.sum(F.when(F.col("_v").isin(list(LOW_IMPACT)), F.col("_n"))).alias("_low"),
        F.min(F.when(F.col("_v").isNotNull(), F.struct(-F.col("_n"), F.col("_v").alias("v")))).v.alias("top_vehicle"),
        F.sum("_spend").alias("_spend"))
    homes = lookup(guests.select("guest_id", "birth_date", "home_city"), towns, match_key("home_city"),
                   match_key("town_name"), "region_name", order_by="town_id")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    born = F.when(F.col("birth_date") <= F.lit(as_of), F.col("birth_date"))
    return homes.join(stays, "guest_id", "left").join(hires, "guest_id", "left").select(
        "guest_id", age_in_years(born, as_of).alias("age"), F.col("region_name").alias("home_region"),
        count("_stays").alias("stays"), count("_nights").alias("nights"),
        from_hundredths(rounded_ratio(F.col("_eco") * 100, F.col("_rated"))).alias("avg_eco_rating"),
        count("_rentals").alias("rentals"), count("_low").alias("low_impact_rentals"), "top_vehicle",
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"))


def clean_rentals(rentals: DataFrame, guests: DataFrame, towns: DataFrame):
    """Split rentals into clean rows and rentals of unknown guests.

    Clean rows carry the normalised vehicle, the town's region and the
    low-impact flag.
    """
    known = guests.select("guest_id")
    kept = rentals.join(known, "guest_id", "left_semi")
    orphans = rentals.join(known, "guest_id", "left_anti")
    vehicle = _vehicle()
    clean = (kept.join(towns.select("town_id", "region_name"), "town_id", "left")
                 .select("rental_id", "guest_id", "town_id", vehicle.alias("vehicle"), "rented_at",
                         "spend", "region_name",
                         F.coalesce(vehicle.isin(list(LOW_IMPACT)), F.lit(False)).alias("low_impact")))
    return clean, orphans
