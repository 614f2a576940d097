"""Each operator applied to the whole table it is made for.

Every job takes the session and the folder of `<table>.parquet` tables and
returns a lazy DataFrame. Models learn from a fixed share of the documents,
told apart by a checksum of doc_id, so that results on the rest show how
well they generalise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm import (
    bpe, decontamination, exact_duplicates, fill_in_middle, html_text, language, language_model, near_duplicates, quality, secrets, token_files, toxicity)
from equilens.sources.storage import storage_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def share(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of `folds` equal shares."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per rule, a digest of the rule spans, and all spans."""
    docs = _documents(spark, tables_dir)
    model = secrets.train_secret_model(secrets.label_findings(docs))
    found = secrets.find_secrets(docs, model).drop("text")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(shown(F.filter("secrets", lambda s: s.kind != "model")), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"), count("model"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = _documents(spark, tables_dir)
    model = language_model.train(docs.where(~share(10, 0)))
    scored = language_model.score(docs, model)
    return scored.select("doc_id", share(10, 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    model = language.train_language_model(read_table(spark, tables_dir, "documents").where(~share(4, 2)))
    found = language.identify_languages(_documents(spark, tables_dir), model)
    return found.select("doc_id", share(4, 2).alias("held_out"), "lang_pred", "score")


def encode_bpe(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, of every document.

    `vocabulary` is a tokenizer file, by default word_bpe_49k.json in the
    folder named by TOKENIZER_DIR.
    """
    docs = _documents(spark, tables_dir)
    encoder = bpe.read_encoder(vocabulary)
    coded = bpe.encode(docs, encoder, bpe.share_lexicon(docs, encoder))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates.exact_duplicate_groups(_documents(spark, tables_dir))


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~share(3, 1))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labelled ones."""
    docs = _documents(spark, tables_dir)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, _labels(spark, tables_dir)))
    return scored.select("doc_id", share(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = html_text.extract_text(pages, html_text.train_block_labeller(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_benchmark_items(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its number of shingles and the group that near copies tie it to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, learned from two thirds of the labelled ones."""
    docs = _documents(spark, tables_dir)
    model = quality.train_quality_model(docs, _labels(spark, tables_dir))
    return quality.score_quality(docs, model).select("doc_id", share(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def index_token_files(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's ids to token files, and read back where each document stands in them.

    `vocabulary` is a tokenizer file, by default byte_bpe_50k.json in the
    folder named by TOKENIZER_DIR. Each run writes a new folder.
    """
    path = f"{storage_root(spark)}/llm/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, tables_dir), path, vocabulary)
    return token_files.document_index(spark, path)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document is cut for infilling, with digests of its new form and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_documents(spark, tables_dir))
    back = fill_in_middle.restored(F.col("form"), F.col("output"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
