"""Reports on careers, country repair, place names and change drivers, on rows made up here."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from equilens.jobs.common import clean_postings
from equilens.operators.quality import audit_keys
from equilens.plans.careers import diplomat_promotions_by_gender, unique_diplomats_by_interval
from equilens.plans.country_repair import repair_posting_countries
from equilens.plans.policy import share_change_drivers
from equilens.schemas import COUNTRIES, DIPLOMAT_POSTINGS, POSTING_NAMES, POSTINGS
from equilens.sources.tables import read_table
from tests.compare import spark_rows


def test_one_diplomat_is_new_once(spark):
    rows = [(1, "1968"), (1, "1969"), (1, "1975"), (2, "1971"), (2, None), (3, None), (None, "1968"), (None, None), (1, "1968")]
    entries = spark.createDataFrame(rows, "diplomat_id bigint, y string").withColumn("report_year", F.to_date("y", "yyyy"))
    assert sorted(map(tuple, unique_diplomats_by_interval(entries).collect()), key=str) == sorted(
        [(1960, 4, 1, 1), (1970, 2, 2, 1), (None, 3, 2, 1)], key=str)


def test_careers_follow_the_rules_of_the_first_year(spark):
    year = lambda y: __import__("datetime").date(y, 1, 1)
    careers = {  # made-up careers: (year, title, gender)
        1: [(1990, 1, 1), (1990, 2, 1), (1995, 3, 99)], 2: [(1990, 3, 0), (1985, 98, 0)], 3: [(1990, 96, 0), (1992, 1, 0)],
        4: [(1990, 1, 0), (1991, 97, 1)], 5: [(1990, None, 1)], 6: [(1990, 2, None), (1999, 3, 1), (1994, 3, 1)]}
    rows = [(i, d, year(y), 1, 2, 1, t, g) for i, (d, y, t, g) in enumerate((d, *e) for d, own in careers.items() for e in own)]
    got = spark_rows(diplomat_promotions_by_gender(spark.createDataFrame(rows + rows[:3], DIPLOMAT_POSTINGS)))
    assert got == [("charge", "Male", 1, 0, 0.0, None), ("charge", "Unknown", 1, 1, 100.0, 1.0), ("minister", "Female", 2, 2, 100.0, 4.5)]


def test_conflicting_and_unknown_countries_stay(spark):
    countries = spark.createDataFrame([(1, "Alba", "ALB", 10, 3, 0), (2, "Brava", "BRA", 20, 4, 1)], COUNTRIES)
    blank = dict.fromkeys(POSTING_NAMES)
    side = lambda name, code, alpha3, cow: {"country_sender": name, "country_code_sender": code, "alpha3_code_sender": alpha3, "cow_code_sender": cow}
    sides = [side(" alba ", None, None, None), side("Brava", 2, "??", 99), side("Alba", 2, None, None), side(None, 7, "zz", None), side(None, None, None, None), side(None, None, "bra", 20)]
    p = spark.createDataFrame([tuple({**blank, **s, "sender_region": 9999}[n] for n in POSTING_NAMES) for s in sides + sides[:2]], POSTINGS)
    got = repair_posting_countries(p, countries)
    assert sorted(r.sender_status for r in got.collect()) == ["conflict"] + ["known"] * 5 + ["unknown"] * 2
    assert {(r.country_sender, r.cow_code_sender, r.sender_region) for r in got.where("sender_status = 'known'").collect()} == {("Alba", 10, 3), ("Brava", 20, 4)}
    assert {(r.country_sender, r.country_code_sender, r.sender_region) for r in got.where("sender_status != 'known'").collect()} == {("Alba", 2, 9999), (None, 7, 9999), (None, None, 9999)}


def test_a_second_repair_changes_nothing(spark, sf0001):
    countries = read_table(spark, sf0001, "countries")
    once = repair_posting_countries(clean_postings(spark, sf0001), countries)
    twice = repair_posting_countries(once.select(*POSTING_NAMES), countries)
    assert once.count() == clean_postings(spark, sf0001).count()
    assert once.exceptAll(twice).isEmpty() and once.where("sender_status = 'known'").count() > 0


def test_effects_add_up_to_the_change(spark):
    rng = random.Random(3)
    counts = [(y, g, n, rng.randint(0, n)) for y, g in itertools.product((1990, 1995, 2001, 2002), (None, 1, 2, 3, 4)) if rng.random() < 0.8 for n in [rng.randint(1, 50)]]
    got = share_change_drivers(spark.createDataFrame(counts, "y int, g int, n bigint, f bigint"), "y", "g", "n", "f").collect()
    share = {y: 100 * sum(c[3] for c in counts if c[0] == y) / sum(c[2] for c in counts if c[0] == y) for y in (1990, 1995, 2001, 2002)}
    for before, y in itertools.pairwise(share):
        assert sum(r.rate_effect + r.mix_effect for r in got if r.y == y) == pytest.approx(share[y] - share[before])
        assert {r.g for r in got if r.y == y} == {c[1] for c in counts if c[0] in (before, y)}


def test_faulty_keys_are_counted_by_value_and_row(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a "), (2, None), (None, "A"), (3, "a"), (3, "z"), (3, "z")], "k int, name string")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    got = spark_rows(audit_keys({"child": child, "parent": parent}, [("child", "k"), ("child", "name"), ("parent", "id")], [("child", "k", "parent", "id")]))
    assert got == [("key", "child", "k", 1, 2, 5), ("key", "child", "name", 1, 2, 4), ("key", "parent", "id", 1, 1, 2), ("reference", "child", "k", 1, 2, 4)]
    assert spark_rows(audit_keys({"child": child.limit(0), "parent": parent}, [("child", "k")], [("child", "k", "parent", "id")])) == [("key", "child", "k", 0, 0, 0), ("reference", "child", "k", 0, 0, 0)]
