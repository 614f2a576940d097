"""Shares, gaps, distributions and per-category share pivots.

All shares are exact: counts are integers and the percentage is computed in
integer hundredths (see ``equilens.functions.exact``).  ``empty`` decides what
a group with no matching row shows: ``"zero"`` gives 0.00, ``"null"`` gives
NULL (the difference between summing a CASE and summing a FILTER).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.exact import percent

_EMPTY = ("zero", "null")


def _check_empty(empty):
    if empty not in _EMPTY:
        raise ValueError(f"empty must be one of {_EMPTY}, not {empty!r}")


def _share(count_col, total_col, empty):
    value = percent(count_col, total_col)
    return value if empty == "zero" else F.when(count_col > 0, value)


def share_by(df: DataFrame, keys, measures: dict, empty: str = "zero",
             total: str = None) -> DataFrame:
    """Percentage of each group's rows meeting each predicate.

    ``measures`` maps an output name to a boolean Column.  One aggregation
    computes every count, with a partial aggregate in each task, so hot keys
    cost no more than cold ones.  ``total`` optionally keeps the group size.
    """
    _check_empty(empty)
    keys = list(keys)
    names = list(measures)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(pred).alias(f"_m{i}") for i, pred in enumerate(measures.values())]
    counted = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    if total:
        out.append(F.col("_n").alias(total))
    out += [_share(F.col(f"_m{i}"), F.col("_n"), empty).alias(name)
            for i, name in enumerate(names)]
    return counted.select(*out)


def gap_by(df: DataFrame, keys, first: tuple, second: tuple, gap: str = "gender_gap",
           empty: str = "zero") -> DataFrame:
    """Two shares and their difference, ``second - first``, rounded once.

    ``first`` and ``second`` are ``(name, predicate)`` pairs.  The gap is
    ``100 * (count_second - count_first) / rows`` from the unrounded counts,
    so 2/3 - 1/3 gives 33.33 rather than 66.67 - 33.33 = 33.34.  With
    ``empty="null"`` a share is NULL when its count is 0 and the gap is NULL
    when either count is 0.
    """
    _check_empty(empty)
    (first_name, first_pred), (second_name, second_pred) = first, second
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(first_pred).alias("_a"),
        F.count_if(second_pred).alias("_b"))
    a, b, n = F.col("_a"), F.col("_b"), F.col("_n")
    gap_value = percent(b - a, n)
    if empty == "null":
        gap_value = F.when((a > 0) & (b > 0), gap_value)
    return counted.select(*keys, _share(a, n, empty).alias(first_name),
                          _share(b, n, empty).alias(second_name), gap_value.alias(gap))


def share_pivot(df: DataFrame, keys, column: str, categories: dict, predicate,
                empty: str = "null") -> DataFrame:
    """One share column per category, each over that category's own rows.

    ``categories`` maps an output name to a value of ``column``.  A cell is
    NULL when the group has no row of the category, and also (with
    ``empty="null"``) when none of them meets the predicate.  Groups appear
    whenever they hold any row, even of an unlisted category.
    """
    _check_empty(empty)
    aggs = []
    for i, value in enumerate(categories.values()):
        in_cat = F.col(column) == F.lit(value)
        aggs += [F.count_if(in_cat).alias(f"_d{i}"), F.count_if(in_cat & predicate).alias(f"_m{i}")]
    counted = df.groupBy(*keys).agg(*aggs)
    return counted.select(*keys, *[
        _share(F.col(f"_m{i}"), F.col(f"_d{i}"), empty).alias(name)
        for i, name in enumerate(categories)])


def distribution(df: DataFrame, within, category, count: str = "total",
                 share: str = "share", weight: str = None) -> DataFrame:
    """Rows per (``within``, ``category``) and their share of the ``within`` total.

    With ``weight``, each input row stands for that many rows (a count from
    an earlier aggregation).  The window runs over the aggregated rows only,
    never over input rows.
    """
    within = list(within)
    category = [category] if isinstance(category, str) else list(category)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")
    counted = df.groupBy(*within, *category).agg(measure.alias(count))
    window = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    return counted.withColumn(share, percent(F.col(count), F.sum(count).over(window)))


def tier_of(column: str, tiers: dict):
    """The tier name whose code list holds the column's value, else NULL."""
    expr = None
    for name, codes in tiers.items():
        cond = F.col(column).isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def share_by_tier(df: DataFrame, keys, column: str, tiers: dict, measures: dict,
                  tier: str = "tier", total: str = "row_count",
                  empty: str = "zero") -> DataFrame:
    """``share_by`` per caller-defined tier of codes; unlisted codes are dropped."""
    tagged = df.withColumn(tier, tier_of(column, tiers)).where(F.col(tier).isNotNull())
    return share_by(tagged, list(keys) + [tier], measures, empty=empty, total=total)
