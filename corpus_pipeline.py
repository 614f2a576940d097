"""A corpus from raw documents to training tokens, in stages that are written one by one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm import bpe, decontamination, exact_duplicates, language, near_duplicates
from equilens.llm.shared import written
from equilens.sources.storage import storage_root

LEAST_CERTAIN = 0.4  # share of a language over all positions below which a text counts as no language


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a dominant language."""
    model = language.train_language_model(docs)
    held = docs.select(F.struct(*docs.columns).alias("row"), "text")  # apart from the columns that are added
    found = language.identify_languages(held, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)).select("row.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of equal texts."""
    groups = exact_duplicates.exact_duplicate_groups(docs)
    kept = groups.where("kept").select("doc_id", "text_sha256")
    keyed = docs.withColumn("text_sha256", F.sha2(exact_duplicates.normalised(F.col("text")), 256))
    matches = keyed.doc_id.eqNullSafe(kept.doc_id) & (keyed.text_sha256 == kept.text_sha256)
    return keyed.join(kept, matches, "left_semi").dropDuplicates(["doc_id", "text_sha256"]).select(*docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents under a row number, and (doc_id, text) with that number as doc_id.

    Documents that repeat a doc_id, or have none, are then told apart. The
    number has the order of doc_id, and is written before it is used twice.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1)
    if repeated.isEmpty():
        numbered = rows.withColumn("number", F.col("row.doc_id"))
    else:
        ordered = rows.repartitionByRange("row.doc_id").sortWithinPartitions("row.doc_id")
        numbered = written(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered")
    return numbered, numbered.select(F.col("number").alias("doc_id"), "row.text")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group tied by near copies."""
    numbered, texts = _numbered(docs)
    dropped = near_duplicates.near_duplicate_groups(texts).where("doc_id != component_id").select(F.col("doc_id").alias("number"))
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    numbered, texts = _numbered(docs)
    found = decontamination.find_benchmark_items(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return numbered.join(found.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("row.*")


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and their number."""
    encoder = bpe.read_encoder()
    coded = bpe.encode(docs.select("doc_id", "text"), encoder, bpe.share_lexicon(docs, encoder))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_copies),
    ("decontamination", without_benchmark_items),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of `sf_dir`.

    Each stage is written as Parquet in the shared folder and read back by
    the next, so a lost executor never repeats an earlier stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
