"""Labelling rows from codebooks and lookup tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table written in code, such as a codebook."""
    names = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(names)
    table = pa.table([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, names)], names=names.names)
    return spark.createDataFrame(table, names)  # planned as a local relation


def decode(df: DataFrame, codebook: DataFrame, column: str, label: str, *,
           code: str = "code", codebook_label: str = None, default=None,
           keep_unmatched: bool = False) -> DataFrame:
    """Attach ``codebook``'s label for ``column`` as a new column ``label``.

    An inner join, like a star join to a dimension: rows whose code is NULL or
    not listed are dropped, unless ``keep_unmatched`` is set, in which case
    they stay with a NULL label.  With ``default``, a NULL code is looked up
    as ``default``.  The codebook is a handful of rows written in code, so it
    is broadcast and the fact side is never shuffled.
    """
    codebook_label = codebook_label or label
    book = codebook.select(F.col(code).alias("_code"), F.col(codebook_label).alias(label))
    key = F.col(column)
    if default is not None:
        key = F.coalesce(key, F.lit(default))
    how = "left" if keep_unmatched else "inner"
    return df.join(F.broadcast(book), key == F.col("_code"), how).drop("_code")


def decode_keep_unmatched(df: DataFrame, codebook: DataFrame, column: str, label: str,
                          **kwargs) -> DataFrame:
    """As ``decode``, but every row stays; unmatched codes get a NULL label."""
    return decode(df, codebook, column, label, keep_unmatched=True, **kwargs)


def first_per_key(table: DataFrame, key, order_by) -> DataFrame:
    """One row per value of ``key`` (a Column): the first by ``order_by``.

    The winner is found with an aggregation of ``min(struct(order, row))``,
    which combines map-side, rather than by sorting each key's rows.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in table.columns if c not in order_by]
    keyed = table.withColumn("_key", key)
    best = keyed.groupBy("_key").agg(
        F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_row"))
    return best.select("_key", *[F.col(f"_row.{c}").alias(c) for c in table.columns])


def lookup(df: DataFrame, table: DataFrame, df_key, table_key, columns, order_by) -> DataFrame:
    """Add ``columns`` of the first matching ``table`` row to every row of ``df``.

    Keys are Columns (for example case-folded text).  When several table rows
    share a key, the first by ``order_by`` wins.  A miss or a NULL key gives
    NULLs; the lookup never adds or drops rows of ``df``.  Spark broadcasts
    the deduplicated table when its estimated size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    best = first_per_key(table, table_key, order_by).select(
        F.col("_key").alias("_lookup_key"), *columns)
    return (df.withColumn("_df_key", df_key)
              .join(best, F.col("_df_key") == F.col("_lookup_key"), "left")
              .drop("_df_key", "_lookup_key"))
