"""Finding the nearest known name for misspelt values, exactly and at scale.

Comparing every value with every known name is a cross join.  Instead both
sides are expanded into their deletion neighbourhoods (the string with up to
``k`` characters removed).  Two strings within Levenshtein distance ``k``
always share a member of their neighbourhoods: remove the substituted and
the unmatched characters on each side.  So an equi-join on neighbourhood
members finds every candidate pair within distance ``k``; the exact distance
is then computed for those candidates only.  The join is an ordinary hash
join, so it spreads over the cluster like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.operators.codebooks import first_per_key


def _drop_each(s: Column) -> Column:
    """Every string made by removing one character of ``s``."""
    n = F.length(s)
    return F.when(n > 0, F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n)),
    )).otherwise(F.array().cast("array<string>"))


def deletion_neighbourhood(s: Column, k: int = 2) -> Column:
    """``s`` and every string made by removing up to ``k`` of its characters."""
    level = F.array(s)
    members = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, _drop_each)))
        members = F.concat(members, level)
    return F.array_distinct(members)


def nearest_names(values: DataFrame, value: str, names: DataFrame, name: str,
                  key: str, max_distance: int = 2) -> DataFrame:
    """For each distinct ``value``, the nearest ``name`` within ``max_distance``.

    ``values`` and ``names`` hold the strings to compare in columns ``value``
    and ``key`` (``key`` is the comparable form of ``name``, for example its
    lower case).  Returns ``(value, name, distance)`` for values with a name
    within the distance; ties go to the smallest distance, then the smallest
    name by code points.
    """
    # Strings whose lengths differ by more than max_distance are never that
    # close, so values of no matching length are dropped before the
    # neighbourhood is built (a long garbage value would otherwise expand
    # into hundreds of thousands of deletions).
    lengths = (names.select(F.explode(F.sequence(F.length(key) - max_distance,
                                                 F.length(key) + max_distance)).alias("_len"))
                    .distinct())
    candidates = (values.select(value).distinct()
                        .join(lengths, F.length(F.col(value)) == F.col("_len"), "left_semi"))
    left = candidates.select(value, F.explode(deletion_neighbourhood(F.col(value), max_distance))
                             .alias("_probe"))
    right = (names.select(name, key).distinct()
                  .select(name, key, F.explode(deletion_neighbourhood(F.col(key), max_distance))
                          .alias("_probe")))
    pairs = left.join(right, "_probe").select(value, name, key).distinct()
    scored = (pairs.withColumn("distance", F.levenshtein(F.col(value), F.col(key)))
                   .where(F.col("distance") <= max_distance))
    best = first_per_key(scored.select(value, "distance", name), F.col(value),
                         ["distance", name])
    return best.select(F.col("_key").alias(value), name, "distance")
