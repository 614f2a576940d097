"""Exact duplicates by radix partitioning on the bytes of the texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.llm.shared import written

FIRST_BYTES = 64
WIDEN = 16  # each pass compares this many times the bytes of the pass before


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _split(rows: DataFrame, ends: int) -> tuple[DataFrame, DataFrame]:
    """Groups of rows equal in part, size and digit: those settled at byte `ends`, and the others numbered anew."""
    groups = rows.groupBy("part", "size", "digit").agg(F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"))
    groups = written(groups.withColumn("next_part", F.monotonically_increasing_id()), "radix-groups")
    settled = (F.col("group_size") == 1) | (F.col("size") <= ends)
    return groups.where(settled).drop("next_part"), groups.where(~settled).drop("group_size", "keep_id")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs` (doc_id, text).

    Texts are equal when they are the same bytes after every run of ASCII
    white space became one space; null counts as empty. The row with the
    smallest doc_id stays. If rows of a group share that doc_id, exactly one
    of them is kept. A null doc_id is larger than any other. Other columns
    are ignored, and an empty table gives an empty result.

    All texts are first split by length and leading bytes. Groups that still
    hold several unfinished texts are split again by the next, longer run of
    bytes, until each group is a single text or at its end. The digest is
    output only and decides nothing. Groups exist as counted keys and joined
    rows, so one with a third of all texts is never in one task's memory.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("rest"))
    rows = rows.withColumn("part", F.lit(0).cast("bigint")).withColumn("digit", F.substring("rest", 1, FIRST_BYTES))
    keys, columns = ["part", "size", "digit"], ["doc_id", "keep_id", "group_size", "text_sha256"]
    heads, found = written(rows.drop("rest"), "radix-heads"), []
    ends = width = FIRST_BYTES
    while True:
        settled, unsettled = _split(heads, ends)
        found.append(heads.join(settled, keys).select(*columns))
        if unsettled.isEmpty():
            break
        rest = rows.join(unsettled, keys).select("doc_id", "size", "text_sha256", F.substring("rest", width + 1, 1 << 30).alias("rest"), F.col("next_part").alias("part"))
        width *= WIDEN
        ends += width
        rows = written(rest.withColumn("digit", F.substring("rest", 1, width)), "radix-rows")
        heads = rows.drop("rest")
    same_id = Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_id) == 1)
    return reduce(DataFrame.unionByName, found).withColumn("kept", kept).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
