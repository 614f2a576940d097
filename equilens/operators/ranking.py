"""Top-k, per-group winners, modes, extremes, rank and side-by-side compare."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys, order, k: int = 1) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a list of Columns).

    Spark plans this as a per-group limit before the window, so each task
    keeps only ``k`` rows per group.  Give a total order to make it
    deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
              .where(F.col("_rank") <= k).drop("_rank"))


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """Global top ``k`` by ``order``: each task keeps ``k`` rows, no full sort."""
    return df.orderBy(*order).limit(k)


def most_frequent(df: DataFrame, keys, column: str, count: str = "_count") -> DataFrame:
    """The mode of ``column`` per group; ties go to the smallest value.

    Counts are aggregated first, so the window sees one row per
    (group, value), never the input rows.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias(count))
    best = top_per_group(counted, keys, [F.col(count).desc(), F.col(column).asc_nulls_last()])
    return best.drop(count)


def compare_sides(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  key: str, fill=0) -> DataFrame:
    """Full outer join of two per-key results, one merged key, measures filled.

    Keys match only when equal and non-NULL, so a NULL key on each side gives
    two rows.  Every non-key column of either side has NULL replaced by
    ``fill``.  Both inputs are aggregates, so the join is small.
    """
    left_measures = [c for c in left.columns if c != left_key]
    right_measures = [c for c in right.columns if c != right_key]
    a = left.select(F.col(left_key).alias("_left_key"), *left_measures)
    b = right.select(F.col(right_key).alias("_right_key"), *right_measures)
    joined = a.join(b, F.col("_left_key") == F.col("_right_key"), "full")
    return joined.select(F.coalesce(F.col("_left_key"), F.col("_right_key")).alias(key),
                         *[F.coalesce(F.col(c), F.lit(fill)).alias(c)
                           for c in left_measures + right_measures])


def extreme_rows(df: DataFrame, value: str, tie_key: str, columns, which: str = "which") -> DataFrame:
    """The rows with the lowest and with the highest non-NULL ``value``.

    Ties go to the smallest ``tie_key`` (a numeric column).  Both winners come
    from one global aggregation of ``min``/``max`` over structs, which
    combines map-side: no sort and no shuffle of input rows.  No rows when
    no value exists.
    """
    columns = list(columns)
    payload = [F.col(c) for c in columns]
    low = F.min(F.struct(F.col(value).alias("_v"), F.col(tie_key).alias("_t"), *payload))
    high = F.max(F.struct(F.col(value).alias("_v"), (-F.col(tie_key)).alias("_t"), *payload))
    picked = df.where(F.col(value).isNotNull()).agg(low.alias("_min"), high.alias("_max"))
    both = F.array(F.struct(F.lit("min").alias(which), F.col("_min").alias("r")),
                   F.struct(F.lit("max").alias(which), F.col("_max").alias("r")))
    return (picked.where(F.col("_min").isNotNull())
                  .select(F.explode(both).alias("e"))
                  .select(F.col(f"e.{which}").alias(which),
                          *[F.col(f"e.r.{c}").alias(c) for c in columns]))


def dense_rank_by(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Rank without gaps; equal keys share a rank.

    The window is global, so call this on aggregated rows (one per entity).
    """
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
