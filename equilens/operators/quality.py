"""Cleaning and auditing: duplicates, sentinels, constraints, unlisted codes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, task_rows: int = None) -> DataFrame:
    """Keep one row of each set of rows equal in every column (NULL equals NULL).

    Spark aggregates map-side first, so a row repeated millions of times is
    collapsed inside each task before the shuffle.

    A task keeps the distinct rows of its part of ``df`` in memory, and Spark
    never splits a row group of a file.  With ``task_rows``, parts with more
    distinct rows than that are handled in several classes: equal rows share a
    class, so the result is the same, and ``df`` is read once for each class.
    """
    classes = 1
    if task_rows and _largest_part(df, F.count(F.lit(1))) > task_rows:
        classes = -(-_largest_part(df, F.approx_count_distinct(F.xxhash64(*df.columns))) // task_rows)
    if classes == 1:
        return df.distinct()
    row_class = F.pmod(F.xxhash64(*df.columns), F.lit(classes))
    return reduce(DataFrame.unionByName, [df.where(row_class == i).distinct() for i in range(classes)])


def _largest_part(df, size):
    parts = df.groupBy(F.spark_partition_id()).agg(size.alias("_size"))
    return parts.agg(F.max("_size")).first()[0] or 0


def fill_unknown(df: DataFrame, column: str, code=99) -> DataFrame:
    """Replace NULL in ``column`` by the sentinel ``code``, keeping the type."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(code).cast(dtype)))


def reconcile_counts(raw: DataFrame, clean: DataFrame = None) -> DataFrame:
    """One row: ``raw_record_count`` and ``clean_record_count`` (distinct rows).

    With ``clean`` (the de-duplicated table, already at hand) both tables are
    only counted: a union of per-row markers summed in one global aggregate,
    with no shuffle of either table.  Without it, both counts come from one
    aggregation over all columns of ``raw``, which shuffles it once.  An
    empty table gives (0, 0).
    """
    if clean is not None:
        marks = (raw.select(F.lit(1).alias("_raw"), F.lit(0).alias("_clean"))
                    .unionByName(clean.select(F.lit(0).alias("_raw"), F.lit(1).alias("_clean"))))
        return marks.agg(
            F.coalesce(F.sum("_raw"), F.lit(0)).cast("long").alias("raw_record_count"),
            F.coalesce(F.sum("_clean"), F.lit(0)).cast("long").alias("clean_record_count"))
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return groups.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_record_count"),
        F.count(F.lit(1)).cast("long").alias("clean_record_count"),
    )


def check_constraints(df: DataFrame, key=(), not_null=(), max_length=None) -> DataFrame:
    """Audit a table against key, NOT NULL and length rules.

    Returns ``(rule, column, violations)``: ``not_null`` counts NULLs,
    ``max_length`` counts longer strings, and ``unique`` counts key values
    held by more than one row (plus rows with a NULL key part).  Every rule
    is reported, with 0 when it holds.
    """
    max_length = dict(max_length or {})
    checks = []
    for c in not_null:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, limit in max_length.items():
        checks.append(("max_length", c, F.count_if(F.length(F.col(c)) > limit)))
    aggs = [expr.cast("long").alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)]
    parts = []
    if aggs:
        counted = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column"),
                     F.col(f"_c{i}").alias("violations"))
            for i, (rule, c, _) in enumerate(checks)]))
        parts.append(counted.select(stacked.alias("r")).select("r.*"))
    if key:
        key = list(key)
        key_name = ",".join(key)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                       F.max(any_null.cast("int")).alias("_null"))
        dup = per_key.agg(
            (F.count_if(F.col("_n") > 1) + F.coalesce(F.sum(
                F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0))).cast("long").alias("violations"))
        parts.append(dup.select(F.lit("unique").alias("rule"), F.lit(key_name).alias("column"),
                                "violations"))
    return reduce(DataFrame.unionByName, parts)


def key_faults(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_rows``, and the ``bad_values`` that occur more than once with their ``bad_rows``."""
    return _faults(df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")), column, F.col("_n") > 1)


def reference_faults(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: ``null_rows``, and the ``bad_values`` that ``parent_column`` lacks with their ``bad_rows``.

    Values are counted before they are looked up, so a value that most rows
    refer to is one row of the join.
    """
    known = parent.select(F.col(parent_column).alias("_known")).distinct()
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return _faults(counted.join(known, F.col(column) == F.col("_known"), "left"), column, F.col("_known").isNull())


def _faults(counted, column, bad):
    filled = F.col(column).isNotNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0)).cast("long")
    return counted.agg(rows(~filled).alias("null_rows"), F.count_if(filled & bad).alias("bad_values"),
                       rows(filled & bad).alias("bad_rows"))


def audit_keys(tables: dict, keys, references) -> DataFrame:
    """``(rule, table_name, column_name, null_rows, bad_values, bad_rows)`` for every rule, also without faults.

    ``tables`` maps names to DataFrames, ``keys`` lists (table, column) and
    ``references`` (table, column, parent table, parent column).  Each rule
    reads one column.  Text compares exactly.
    """
    found = [("key", t, c, key_faults(tables[t], c)) for t, c in keys]
    found += [("reference", t, c, reference_faults(tables[t], c, tables[p], pc)) for t, c, p, pc in references]
    return reduce(DataFrame.unionByName, [
        faults.select(F.lit(rule).alias("rule"), F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*")
        for rule, t, c, faults in found])


def audit_codes(df: DataFrame, listed: dict) -> DataFrame:
    """``(column_name, code, row_count)`` for every NULL or unlisted code.

    ``listed`` maps a column to its allowed codes.  These are exactly the rows
    an inner join to the column's codebook drops.  One scan serves all
    columns: each row emits its bad (column, code) pairs, which are counted
    with a map-side combine.
    """
    flagged = F.array(*[
        F.when(~F.coalesce(F.col(c).isin(list(codes)), F.lit(False)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code")))
        for c, codes in listed.items()])
    return (df.select(F.explode(F.array_compact(flagged)).alias("bad"))
              .groupBy("bad.column_name", "bad.code")
              .agg(F.count(F.lit(1)).alias("row_count")))
