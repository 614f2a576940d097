"""Hospitality reports as jobs over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from equilens.plans import hospitality
from equilens.sources.tables import read_table


def _rentals(spark, tables_dir):
    return read_table(spark, tables_dir, "vehicle_rentals")


def _towns(spark, tables_dir):
    return read_table(spark, tables_dir, "towns")


def _guests(spark, tables_dir):
    return read_table(spark, tables_dir, "guests")


def count_unique_renters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct guests and rentals per vehicle kind and overall."""
    return hospitality.count_unique_renters(_rentals(spark, tables_dir))


def approx_unique_renters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct guests per vehicle kind and overall, for very large inputs."""
    return hospitality.approx_unique_renters(_rentals(spark, tables_dir))


def guests_missing_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests without a usable home city, except those recorded as unknown on purpose."""
    return hospitality.guests_missing_city(_guests(spark, tables_dir), _towns(spark, tables_dir))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-city values that are not town names, with the nearest town and the kind of fault."""
    return hospitality.city_spelling_variants(_guests(spark, tables_dir), _towns(spark, tables_dir))


def guest_age_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests at or above ages 18, 30, 50 and 65 on 30 June 2024."""
    return hospitality.guest_age_thresholds(_guests(spark, tables_dir))


def rental_spend_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rentals with the lowest and the highest spend."""
    return hospitality.rental_spend_extremes(_rentals(spark, tables_dir))


def micro_rentals_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-mobility rentals spending at least 20, hired in 2024."""
    return hospitality.micro_rentals_filter(_rentals(spark, tables_dir))


def guests_renting_bike_and_scooter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests who rented both a bike and a scooter."""
    return hospitality.guests_renting_bike_and_scooter(_rentals(spark, tables_dir))


def rental_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals and spend per town region and year, vehicles as columns."""
    return hospitality.rental_pivot(_rentals(spark, tables_dir), _towns(spark, tables_dir))


def guest_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guests per age band within each nationality, with each band's share."""
    return hospitality.guest_demographics(_guests(spark, tables_dir))


def town_eco_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns ranked by the mean eco rating of guests' stays."""
    return hospitality.town_eco_rank(read_table(spark, tables_dir, "city_ratings"),
                                     _towns(spark, tables_dir))


def transport_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle choices per town region, with shares and a low-impact flag."""
    return hospitality.transport_mix(_rentals(spark, tables_dir), _towns(spark, tables_dir))


def guest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every guest's age, region, stays, eco ratings, vehicle choices and spend."""
    return hospitality.guest_profiles(_guests(spark, tables_dir), read_table(spark, tables_dir, "city_ratings"),
                                      _rentals(spark, tables_dir), _towns(spark, tables_dir))
