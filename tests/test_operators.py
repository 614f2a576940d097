"""Operators and reports without reference SQL, checked by brute force."""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from equilens.jobs import diplomacy, hospitality
from equilens.operators.quality import check_constraints
from equilens.operators.shares import share_by
from equilens.operators.spelling import deletion_neighbourhood, nearest_names
from pyspark.sql import functions as F
from tests.compare import duck_connection


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_neighbourhood_lists_every_removal(spark):
    got = spark.createDataFrame([("abc",)], "s string").select(
        F.sort_array(deletion_neighbourhood(F.col("s"), 2)).alias("n")).first()["n"]
    assert got == sorted({"abc", "bc", "ac", "ab", "a", "b", "c"})


def test_nearest_names_equals_brute_force(spark):
    # Made-up spellings: accents, transpositions, empty and short strings, ties.
    values = ["haneä", "hane", "oslo", "olso", "", "x", "zürich", "zurich", "bergen  ", "aaaa",
              "stockholmm", "qqqqqqqq", "oslo" + "x" * 300]
    names = ["Haenä", "Hae", "Oslo", "Zürich", "Bergen", "aa", "ab", "Stockholm", "Bern"]
    got = nearest_names(
        spark.createDataFrame([(v,) for v in values], "v string"), "v",
        spark.createDataFrame([(n, n.lower()) for n in names], "name string, k string"),
        "name", "k", 2)
    got = {r["v"]: (r["name"], r["distance"]) for r in got.collect()}
    want = {}
    for v in values:
        scored = sorted((_levenshtein(v, n.lower()), n) for n in names)
        if scored[0][0] <= 2:
            want[v] = (scored[0][1], scored[0][0])
    assert got == want


def _exact_and_estimate(exact, estimate, key, exact_col, estimate_col):
    e = {r[key]: r[exact_col] for r in exact.collect()}
    a = {r[key]: r[estimate_col] for r in estimate.collect()}
    assert set(e) == set(a)
    return e, a


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_unique_renters_within_five_percent(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = hospitality.count_unique_renters(spark, folder)
    approx = hospitality.approx_unique_renters(spark, folder)
    e, a = _exact_and_estimate(exact, approx, "vehicle", "unique_renters", "approx_unique_renters")
    for k in e:
        assert abs(a[k] - e[k]) <= 0.05 * e[k], (k, e[k], a[k])
    rentals = {r["vehicle"]: r["rentals"] for r in exact.collect()}
    assert rentals == {r["vehicle"]: r["rentals"] for r in approx.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_unique_postings_within_five_percent(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = diplomacy.unique_postings_by_interval(spark, folder)
    approx = diplomacy.approx_unique_postings_by_interval(spark, folder)
    e, a = _exact_and_estimate(exact, approx, "interval_start", "unique_postings",
                               "approx_unique_postings")
    for k in e:
        assert abs(a[k] - e[k]) <= 0.05 * e[k], (k, e[k], a[k])


def test_preview_shows_ten_input_rows(spark, odd):
    rows = [tuple(r) for r in diplomacy.preview_postings(spark, odd).collect()]
    raw = duck_connection(odd).execute("SELECT * FROM postings").fetchall()
    assert len(rows) == min(10, len(raw))
    assert len(diplomacy.preview_postings(spark, odd).columns) == len(
        pq.read_schema(f"{odd}/postings.parquet"))
    for row in set(rows):
        assert rows.count(row) <= raw.count(row)


def test_check_constraints_counts_every_rule(spark):
    # Made-up rows: a repeated key, a key with a NULL part, a NULL name, an over-long code.
    rows = [(1, "a", "Ann", "AAA"), (1, "a", "Bob", "BB"), (2, None, "Cy", "CCCC"),
            (3, "c", None, "DD"), (4, "d", "Eve", None)]
    df = spark.createDataFrame(rows, "k1 int, k2 string, name string, code string")
    got = {(r["rule"], r["column"]): r["violations"] for r in check_constraints(
        df, key=("k1", "k2"), not_null=("name", "code"), max_length={"code": 3}).collect()}
    assert got == {("not_null", "name"): 1, ("not_null", "code"): 1,
                   ("max_length", "code"): 1, ("unique", "k1,k2"): 2}


def test_share_by_with_a_hot_key_matches_brute_force(spark):
    # Made-up rows: key "hot" holds a third of all rows, the rest spread thinly.
    rows = [("hot", i % 3 == 0) for i in range(3000)]
    rows += [(f"k{i % 60}", i % 7 == 0) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, flag boolean").repartition(8)
    got_df = share_by(df, ["key"], {"pct": F.col("flag")})
    assert "partial_count" in got_df._jdf.queryExecution().executedPlan().toString()
    got = {r["key"]: r["pct"] for r in got_df.collect()}
    want = {}
    for key in {k for k, _ in rows}:
        flags = [f for k, f in rows if k == key]
        share = Decimal(100 * sum(flags)) / Decimal(len(flags))
        want[key] = float(share.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == want
