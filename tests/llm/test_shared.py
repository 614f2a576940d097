"""Tables that corpus jobs keep between their steps."""

from pyspark.sql import functions as F

from equilens.llm.shared import KeyedTable, written

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    statuses = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses
    shuffles = lambda: set(statuses().keys().mkString(",").split(",")) - {""}
    df, option = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), spark.conf.get(CLEANUP)
    before = shuffles()
    df.write.parquet(str(tmp_path / "plain"))
    plain = shuffles()
    assert plain - before
    table = written(df, "counts")
    assert not shuffles() - plain
    assert table.count() == 7 and df.count() == 7 and spark.conf.get(CLEANUP) == option


def test_a_keyed_table_is_joined_where_it_lies(spark):
    names, option = {t.name for t in spark.catalog.listTables()}, spark.conf.get(CLEANUP)
    with KeyedTable(spark, "squares", "k bigint, v bigint", "k") as kept:
        for start in (0, 500):
            kept.add(spark.range(start, start + 500).selectExpr("id AS k", "id * id AS v"))
        table = kept.read()
    assert {t.name for t in spark.catalog.listTables()} == names and spark.conf.get(CLEANUP) == option
    found = spark.range(0, 2000, 2).join(table.hint("merge"), F.col("id") == table["k"], "left")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.count() == 1000 and found.where("v = id * id").count() == 500
