"""Loading raw deliveries into the clean postings without adding known rows.

A clean postings table holds each distinct delivered row once (NULL equal to
NULL) with unknown gender coded 99.  New deliveries are parsed, their good
lines deduplicated, and only rows the table does not hold yet are added.
"Already held" compares the row as delivered, before the gender fill, so
the result equals cleaning the union of everything delivered.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.schemas import POSTING_NAMES

DELIVERED_GENDER = "delivered_gender"


def with_lineage(distinct_rows: DataFrame) -> DataFrame:
    """Fill NULL gender with 99 and keep the delivered gender beside it."""
    return distinct_rows.select(
        *[F.coalesce(F.col(c), F.lit(99).cast("smallint")).alias(c) if c == "gender" else F.col(c)
          for c in POSTING_NAMES],
        F.col("gender").alias(DELIVERED_GENDER))


def as_delivered(clean: DataFrame) -> DataFrame:
    """The delivered form of clean rows, for comparing with new deliveries."""
    return clean.select(*[F.col(DELIVERED_GENDER).alias(c) if c == "gender" else F.col(c)
                          for c in POSTING_NAMES])


def _same_row(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in POSTING_NAMES])


def within_years(held: DataFrame, years) -> DataFrame:
    """Held rows whose ``report_year`` is one of ``years`` (``None`` stands for NULL).

    Only those can equal an incoming row of the same years, so the filter is
    exact.  It reaches the Parquet scan, and the clean table is written
    sorted by year within each file, so row groups of other years are
    skipped.  ``years`` are the distinct years of a delivery: parsed years
    have four digits, so there are at most 10 000 of them.
    """
    known = [y for y in years if y is not None]
    keep = F.col("report_year").isin(known) if known else F.lit(False)
    if len(known) < len(years):
        keep = keep | F.col("report_year").isNull()
    return held.where(keep)


def by_year(clean: DataFrame) -> DataFrame:
    """Rows sorted by report year within each output file (no shuffle)."""
    return clean.sortWithinPartitions("report_year")


def rows_not_held(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """Distinct ``incoming`` rows that ``held`` does not contain (NULL equal to NULL).

    ``held`` is the big side.  It is semi-joined against the incoming rows
    first, which yields at most as many rows as arrive; those are then
    removed from the incoming rows.  Spark broadcasts incoming rows whose
    measured size is under its threshold, and the held table is then not
    shuffled.
    """
    present = held.join(incoming, _same_row(held, incoming), "left_semi")
    return incoming.join(present, _same_row(incoming, present), "left_anti")
