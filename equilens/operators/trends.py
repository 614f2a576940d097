"""Period-over-period changes, seasonality and monthly performance.

Windows here always run over aggregated rows (one per period), never over
input rows, so an unpartitioned window stays small at any input size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.dates import month_start
from equilens.functions.exact import percent


def _order(period):
    return F.col(period).asc_nulls_last()


def previous(value: str, period: str, by=()):
    """The value of the previous row in ``period`` order (NULL period last)."""
    window = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return F.lag(value).over(window.orderBy(_order(period)))


def period_change(df: DataFrame, period: str, value: str, name: str, by=(),
                  decimals: int = 2) -> DataFrame:
    """``value`` minus the previous period's value present in the data.

    Periods are ordered ascending with NULL last; the first is NULL, and so is
    any change touching a NULL value.  For two-decimal inputs held as doubles
    the difference is rounded back to two decimals, which removes the binary
    noise of the subtraction (50.00 - 33.33 is 16.67, not 16.670000000000002).
    """
    diff = F.col(value) - previous(value, period, by)
    if decimals is not None and dict(df.dtypes)[value] in ("double", "float"):
        diff = F.round(diff, decimals)
    return df.withColumn(name, diff)


def trend_drops(df: DataFrame, period: str, value: str, min_drop: float,
                previous_name: str = "previous", change: str = "change") -> DataFrame:
    """Periods whose value falls by at least ``min_drop`` right after a rise.

    The previous period's own change must be positive, so the first two
    periods never qualify.
    """
    with_change = period_change(df, period, value, change)
    with_prev = (with_change
                 .withColumn(previous_name, previous(value, period))
                 .withColumn("_prev_change", previous(change, period)))
    return (with_prev.where((F.col(change) <= -abs(min_drop)) & (F.col("_prev_change") > 0))
                     .drop("_prev_change"))


def seasonal_trend(df: DataFrame, date: str, value: str, count: str = "count",
                   total: str = "total", share: str = "share") -> DataFrame:
    """Rows, total value and share of all rows per calendar month across years."""
    monthly = df.groupBy(F.month(date).alias("month")).agg(
        F.count(F.lit(1)).alias(count),
        F.coalesce(F.sum(value), F.lit(0)).alias(total))
    return monthly.withColumn(share, percent(F.col(count), F.sum(count).over(Window.partitionBy(F.lit(0)))))


def money_text(amount, symbol: str = "€"):
    """A two-decimal amount as text: sign, symbol, thousands separators.

    -12345.6 gives '-€12,345.60'.  ``format_number`` on a decimal with two
    decimals does not round, so the text is exact.
    """
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit(symbol), F.format_number(F.abs(amount), 2))


def monthly_performance(df: DataFrame, date: str, value: str, symbol: str = "€",
                        total: str = "total", change: str = "change",
                        formatted: str = "formatted") -> DataFrame:
    """Monthly total, change from the previous month present, formatted text."""
    monthly = df.groupBy(month_start(date).alias("month")).agg(F.sum(value).alias(total))
    return (period_change(monthly, "month", total, change)
            .withColumn(formatted, money_text(F.col(total), symbol)))
