"""Reports, merges and streams see input tables that changed since the last run."""

import datetime

import pytest
from pyspark.sql import functions as F

from equilens.functions.exact import percent
from equilens.jobs import common
from equilens.jobs.common import materialised
from equilens.jobs.deliveries import merge_posting_lines, stream_posting_lines
from equilens.jobs.diplomacy import posting_dedup_counts
from equilens.operators.aggregates import approx_count_unique, count_unique, unique_by_interval
from equilens.plans.hospitality import age_band
from equilens.sources.publish import publish_table, read_version
from equilens.sources.tables import read_table


@pytest.fixture
def tables(spark, sf0001, tmp_path):
    """A folder whose postings and delivery lines a test can replace."""
    def put(name, df):
        df.write.mode("overwrite").parquet(f"{tmp_path}/in/{name}.parquet")
    postings = spark.read.parquet(f"{sf0001}/postings.parquet")
    lines = spark.read.parquet(f"{sf0001}/posting_lines.parquet")
    return str(tmp_path / "in"), put, postings, lines


def _rows(df):
    return sorted(map(str, df.collect()))


def test_counts_follow_changed_postings(spark, tables):
    folder, put, postings, _ = tables
    put("postings", postings)
    before = posting_dedup_counts(spark, folder).first()
    put("postings", postings.limit(1000))
    after = posting_dedup_counts(spark, folder).first()
    assert before.raw_record_count == postings.count() and after.raw_record_count == 1000
    assert after.clean_record_count <= 1000


def test_cleaning_tasks_scan_few_files(spark, tables):
    folder, put, postings, _ = tables
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    files = 16 * spark.sparkContext.defaultParallelism
    put("postings", postings.limit(10 * files).repartition(files))
    scan = materialised(spark, folder, "postings", "parts", lambda session: read_table(
        session, folder, "postings").select(F.input_file_name().alias("file"), F.spark_partition_id().alias("task")))
    assert scan.count() == 10 * files
    assert max(r.n for r in scan.groupBy("task").agg(F.count_distinct("file").alias("n")).collect()) <= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == size


def test_cleaning_has_more_partitions_for_more_rows(spark, tables, monkeypatch):
    folder, put, _, _ = tables
    monkeypatch.setattr(common, "DISTINCT_ROWS", 100)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before, parts = spark.conf.get(merge), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(merge, "false")  # these partitions are so small that Spark would merge them
    try:
        for rows in (1000, 6000):
            put("postings", spark.range(rows).select(F.col("id").cast("int").alias("country_code_sender")))
            clean = materialised(spark, folder, "postings", "distinct", lambda session: read_table(
                session, folder, "postings").select("country_code_sender").distinct().withColumn("task", F.spark_partition_id()))
            assert clean.count() == rows
            assert max(r["count"] for r in clean.groupBy("task").count().collect()) <= 200
    finally:
        spark.conf.set(merge, before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == parts


def test_cleaning_holds_few_rows_of_a_large_row_group(spark, tables, monkeypatch):
    folder, put, _, _ = tables
    monkeypatch.setattr(common, "DISTINCT_ROWS", 500)
    ids = spark.range(6000).select(F.when(F.col("id") > 0, F.col("id")).cast("int").alias("country_code_sender"))
    put("postings", ids.union(ids.limit(2000)).coalesce(1))
    held, frame, distinct = [], type(ids), type(ids).distinct

    def watched(df):
        held.extend(r["count"] for r in distinct(df).groupBy().count().collect())
        return distinct(df)

    monkeypatch.setattr(frame, "distinct", watched)
    clean = common.clean_postings(spark, folder)
    assert sorted(r[0] or 0 for r in clean.select("country_code_sender").collect()) == list(range(6000))
    assert sum(held) == 6000 and max(held) <= 1200


def test_cleaning_reads_repeated_rows_once(spark, tables, monkeypatch):
    folder, put, _, _ = tables
    monkeypatch.setattr(common, "DISTINCT_ROWS", 500)
    put("postings", spark.range(6000).select((F.col("id") % 7).cast("int").alias("country_code_sender")).coalesce(1))
    calls, frame, distinct = [], type(spark.range(0)), type(spark.range(0)).distinct
    monkeypatch.setattr(frame, "distinct", lambda df: calls.append(1) or distinct(df))
    assert common.clean_postings(spark, folder).count() == 7
    assert len(calls) == 1


def test_merge_follows_changed_postings_and_lines(spark, tables, tmp_path):
    folder, put, postings, lines = tables
    put("postings", postings.limit(1000))
    put("posting_lines", lines.where("line_id % 2 = 0"))
    merge_posting_lines(spark, folder, str(tmp_path / "a")).count()
    put("postings", postings)
    merge_posting_lines(spark, folder, str(tmp_path / "a")).count()
    put("posting_lines", lines)
    grown = _rows(merge_posting_lines(spark, folder, str(tmp_path / "a")))
    assert grown == _rows(merge_posting_lines(spark, folder, str(tmp_path / "b")))


def test_stream_reads_a_rewritten_file_again(spark, tables, tmp_path):
    folder, put, _, lines = tables
    put("posting_lines", lines.where("line_id % 2 = 0").coalesce(1))
    stream_posting_lines(spark, folder, str(tmp_path / "a")).count()
    put("posting_lines", lines.coalesce(1))
    again = _rows(stream_posting_lines(spark, folder, str(tmp_path / "a")))
    assert again == _rows(stream_posting_lines(spark, folder, str(tmp_path / "b")))


def test_unfinished_batches_are_not_served(spark, tmp_path):
    version = publish_table(spark.range(3), str(tmp_path / "t"))
    spark.range(5).write.parquet(f"{version}/batch=stopped")
    (tmp_path / "t" / version.rsplit("/", 1)[1] / "batch=stopped" / "_SUCCESS").unlink()
    assert read_version(spark, version).count() == 3


def test_percent_of_large_sums_is_exact(spark):
    row = spark.sql("select cast(5000000000000.01 as decimal(38,2)) a, cast(20000000000000.04 as decimal(38,2)) b").select(percent(F.col("a") * 100, F.col("b") * 100)).first()
    assert row[0] == 25.0


def test_empty_tables_have_a_total_row(spark):
    empty = spark.createDataFrame([], "kind string, who bigint")
    for count in (count_unique, approx_count_unique):
        assert [tuple(r)[0] for r in count(empty, "who", ["kind"], total_label="all").collect()] == ["all"]


def test_a_birth_after_the_reference_day_is_in_the_youngest_band(spark):
    late = spark.createDataFrame([(datetime.date(2024, 12, 1),)], "born date")
    assert late.select(age_band("born")).first()[0] == "under_25"


def test_estimates_tell_apart_where_a_null_stands(spark):
    rows = spark.createDataFrame([(None, "A", 3), ("A", None, 3)], "a string, b string, c int")
    assert unique_by_interval(rows, F.lit(1), ["a", "b", "c"], approx=True).first()["unique"] == 2
