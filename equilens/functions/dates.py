"""Date rules for ages and calendar periods."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def cutoff_for_age(age: int, as_of) -> Column:
    """The latest birth date of someone at least ``age`` years old on ``as_of``.

    ``add_months`` clamps 29 February to 28 February in non-leap years, so a
    person born on 29 February turns a year older on 28 February.
    """
    return F.add_months(_date(as_of), -12 * int(age))


def at_least_age(birth, age: int, as_of) -> Column:
    """True when the person is ``age`` or older on ``as_of``; NULL birth gives NULL."""
    return _col(birth) <= cutoff_for_age(age, as_of)


def age_in_years(birth, as_of) -> Column:
    """Whole years completed on ``as_of`` (the birthday itself counts)."""
    months = F.months_between(_date(as_of), _col(birth), roundOff=False)
    return F.floor(months / 12).cast("int")


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c), "month")


def decade_start(c) -> Column:
    """First year of the half-open decade holding the date's year."""
    return (F.floor(F.year(_col(c)) / 10) * 10).cast("int")


def utc_year(spark, c) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
    return F.year(wall).cast("int")
