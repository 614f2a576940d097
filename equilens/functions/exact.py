"""Exact ratios rounded half away from zero, computed in integers.

Shares in the reports are ``round(100 * n / d, 2)`` with ``n`` and ``d`` row
counts or decimal sums.  Floating point gets halves wrong (23 / 160 * 100.0 is
14.374999... as a double, the exact answer rounds to 14.38) and Spark's
decimal division keeps only a limited scale once the operands are wide.  So
every ratio here is computed as an integer number of hundredths with integral
division of 38-digit decimals, so that money sums can't overflow, and converted to
a double only at the end, where ``k / 100`` is the double nearest to the
decimal value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator, denominator) -> Column:
    """``round(numerator / denominator)`` to an integer, halves away from zero.

    Both arguments are integral columns.  NULL when either is NULL or the
    denominator is 0.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def percent_hundredths(numerator, denominator) -> Column:
    """``100 * numerator / denominator`` in hundredths of a percent, exact."""
    return rounded_ratio(_col(numerator).cast("decimal(33,0)") * 10000, denominator)


def from_hundredths(hundredths) -> Column:
    """Hundredths (a long) as a double with two decimals."""
    return _col(hundredths).cast("double") / 100.0


def percent(numerator, denominator) -> Column:
    """``round(100 * numerator / denominator, 2)`` as a double, exact.

    NULL when the denominator is 0 or NULL, like ``x / NULLIF(d, 0)``.
    """
    return from_hundredths(percent_hundredths(numerator, denominator))


def to_hundredths(amount) -> Column:
    """A decimal with at most two decimals as a whole number of hundredths."""
    return (_col(amount) * 100).cast("decimal(38,0)")


def mean_hundredths(total, count) -> Column:
    """Mean of two-decimal values in hundredths, from their sum and count."""
    return rounded_ratio(to_hundredths(total), count)


def exact_mean(total, count) -> Column:
    """``round(total / count, 2)`` for a two-decimal sum, as a double.

    This averages the rows as they come (sum over count), unlike Spark's
    decimal ``avg``, which rounds to six places before the final rounding.
    """
    return from_hundredths(mean_hundredths(total, count))


def exact_quotient_key(total, count) -> Column:
    """An orderable exact-enough key for ``total / count`` of integers.

    Decimal division keeps 18 decimal places here, so two different
    fractions with denominators below 10**9 never compare equal and equal
    fractions always do.  Used to rank means without rounding them first.
    """
    return F.try_divide(_col(total).cast("decimal(20,0)"), _col(count).cast("decimal(20,0)"))
