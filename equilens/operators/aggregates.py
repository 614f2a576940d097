"""Conditional aggregates, exact means, distinct counts, pivots and bands."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.functions.exact import exact_mean


def _all(predicates):
    return reduce(lambda a, b: a & b, predicates)


def mean_by(df: DataFrame, keys, column: str, name: str) -> DataFrame:
    """Exact mean of a two-decimal column per group, NULLs skipped.

    Each row weighs once; NULL when the group has no value.
    """
    return (df.groupBy(*keys)
              .agg(F.sum(column).alias("_s"), F.count(column).alias("_c"))
              .select(*keys, exact_mean(F.col("_s"), F.col("_c")).alias(name)))


def sum_where(value, predicate, zero=0):
    """Aggregate: sum of ``value`` over rows meeting ``predicate``; ``zero`` if none."""
    total = F.sum(F.when(predicate, value))
    return total if zero is None else F.coalesce(total, F.lit(zero))


def count_where(predicate):
    """Aggregate: rows meeting ``predicate`` (0 if none)."""
    return F.count_if(predicate)


def count_where_all(*predicates):
    """Aggregate: rows meeting every predicate at once; a NULL test fails."""
    return F.count_if(F.coalesce(_all(predicates), F.lit(False)))


def mean_where(value, predicate):
    """Aggregate: exact two-decimal mean of ``value`` over matching rows, NULL if none."""
    return exact_mean(F.sum(F.when(predicate, value)), F.count(F.when(predicate, value)))


def count_unique(df: DataFrame, column: str, keys=(), total_label=None,
                 rows: str = "rows", name: str = "unique") -> DataFrame:
    """Exact number of distinct non-NULL ``column`` values per group.

    With ``total_label`` and one key, a grand-total row is added whose key
    reads ``total_label``; an empty table has that row, too.
    """
    keys = list(keys)
    aggs = [F.count_distinct(F.col(column)).alias(name), F.count(F.lit(1)).alias(rows)]
    return _with_total(df, keys, aggs, total_label)


def approx_count_unique(df: DataFrame, column: str, keys=(), total_label=None,
                        rows: str = "rows", name: str = "approx_unique",
                        relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group.

    Memory per group is fixed by ``relative_sd`` however many values there
    are; the default 1% standard error keeps estimates well within 5%.
    """
    keys = list(keys)
    aggs = [F.approx_count_distinct(F.col(column), rsd=relative_sd).cast("double").alias(name),
            F.count(F.lit(1)).alias(rows)]
    return _with_total(df, keys, aggs, total_label)


def _with_total(df, keys, aggs, total_label):
    if total_label is None or not keys:
        return df.groupBy(*keys).agg(*aggs)
    if len(keys) != 1:
        raise ValueError("a total row needs exactly one key")
    key = keys[0]
    groups = df.groupBy(key).agg(*aggs).withColumn(key, F.col(key).cast("string"))
    return groups.unionByName(df.agg(*aggs).withColumn(key, F.lit(total_label)))


def unique_by_interval(df: DataFrame, interval, identity, rows: str = "rows",
                       name: str = "unique", approx: bool = False,
                       relative_sd: float = 0.01) -> DataFrame:
    """Rows and distinct ``identity`` tuples per interval (a Column).

    Tuples compare with NULL equal to NULL, since a struct of NULLs is itself
    a value.  Spark counts distinct tuples with a two-step aggregation keyed
    by (interval, tuple), so one busy interval does not land in one task.
    """
    tuple_col = F.struct(*[F.col(c) for c in identity])
    # The sketch is fed a 64-bit hash of the tuple rather than a struct built
    # per row.  The hash skips NULL fields, so their places are hashed, too.
    distinct = (F.approx_count_distinct(F.xxhash64(*[F.col(c) for c in identity], *[F.col(c).isNull() for c in identity]),
                                        rsd=relative_sd).cast("double") if approx
                else F.count_distinct(tuple_col))
    return (df.withColumn("_interval", interval)
              .groupBy("_interval")
              .agg(F.count(F.lit(1)).alias(rows), distinct.alias(name)))


def entities_with_all(df: DataFrame, entity: str, column, values: dict) -> DataFrame:
    """Entities having at least one row for every listed value, with the counts.

    ``values`` maps an output count name to a value of ``column`` (a Column).
    Rows of other values are filtered before the shuffle.
    """
    listed = df.where(column.isin(list(values.values())))
    counted = listed.groupBy(entity).agg(*[
        F.count_if(column == F.lit(v)).alias(name) for name, v in values.items()])
    return counted.where(_all([F.col(name) > 0 for name in values]))


def pivot_table(df: DataFrame, rows, column, values: dict, measures: dict,
                fill_counts=()) -> DataFrame:
    """A cross-tab: one row per ``rows`` group, columns per value and measure.

    ``values`` maps a column-name stem to a value of ``column`` (a Column) and
    ``measures`` maps a suffix to an aggregate function of one value-filtered
    Column.  Output columns are ``<stem>_<suffix>``, grouped by measure.
    Measures named in ``fill_counts`` read 0 rather than NULL where empty.
    The values are given up front, so no extra pass discovers them.
    """
    aggs = []
    for suffix, make in measures.items():
        for stem, v in values.items():
            expr = make(column == F.lit(v))
            if suffix in fill_counts:
                expr = F.coalesce(expr, F.lit(0))
            aggs.append(expr.alias(f"{stem}_{suffix}"))
    return df.groupBy(*rows).agg(*aggs)


def flag_bands(value, bands, below=None):
    """Label from threshold rules; lower bounds inclusive.

    ``bands`` is a list of ``(lower_bound, label)`` in ascending order; values
    under the first bound get ``below``; NULL stays NULL.
    """
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for lower, label in reversed(bands):
        expr = expr.when(value >= F.lit(lower), F.lit(label))
    return expr.otherwise(F.lit(below))
