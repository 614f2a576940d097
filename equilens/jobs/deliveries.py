"""Jobs for raw postings deliveries: parse with quarantine, merge, and stream.

Parsed lines are written once, partitioned by ``status`` ('good' or
'quarantine'); the typed rows and the quarantine are those two parts.
Tables live under the shared storage folder (see
``equilens.jobs.preparation.table_location``).
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.jobs.common import clean_postings_with_lineage, input_namespace
from equilens.jobs.preparation import table_location
from equilens.plans import deliveries
from equilens.schemas import POSTING_LINES, POSTING_NAMES, POSTINGS
from equilens.sources.delivery_lines import GOOD, parse_delivery_lines, read_delivery_folder, with_status
from equilens.sources.publish import (
    current_version_path,
    new_version,
    path_exists,
    publish_table,
    read_version,
    write_batch,
)
from equilens.sources.storage import file_states, input_fingerprint, read_text, storage_root, write_text
from equilens.sources.tables import table_path, typed_scan
from equilens.streaming.delivery_stream import run_delivery_stream

PARSED_COLUMNS = ["line_id", *POSTING_NAMES, "failed_columns"]


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lines with every field read as text, under the declared schema."""
    return typed_scan(spark, table_path(tables_dir, "posting_lines"), POSTING_LINES)


def ingest_posting_lines(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Parse delivery lines into typed postings; failing lines go to a quarantine.

    One pass writes every parsed line (source file, line id, typed fields,
    failed fields) partitioned by status: ``status=good`` holds the typed
    rows and ``status=quarantine`` the lines with a failed field.  Returns
    every line: line_id, the 19 typed fields and failed_columns.
    """
    parsed = with_status(parse_delivery_lines(read_lines(spark, tables_dir),
                                              keep=("line_id", "source_file")))
    version = publish_table(parsed, table_location(spark, tables_dir, "posting_lines_parsed", root),
                            partition_by=("status",))
    # The schema is given so that an empty delivery (no data files) reads back.
    return read_version(spark, version, schema=parsed.schema).select(*PARSED_COLUMNS)


def _file_contents(lines: DataFrame) -> DataFrame:
    """One row per delivery file: its number of lines and a checksum of them, in any order."""
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*POSTING_NAMES).cast("decimal(38,0)")).cast("string").alias("content"))


def _batch_name(files: DataFrame) -> str:
    """A name that is the same for the same files with the same lines, whatever their order."""
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("source_file", "n", "content").cast("decimal(38,0)")).alias("h")).first()
    if not row["n"]:
        return None
    return f"load-{row['n']}-{int(row['h']) % (1 << 64):016x}"


def _merge_base(spark: SparkSession, tables_dir: str, name: str, root: str = None) -> str:
    """The version that deliveries are merged into, started anew when ``postings`` has changed."""
    location = table_location(spark, tables_dir, name, root)
    state = input_fingerprint(spark, table_path(tables_dir, "postings"))
    version = current_version_path(spark, location)
    if version is None or read_text(spark, f"{version}/_postings") != state:
        version = publish_table(deliveries.by_year(clean_postings_with_lineage(spark, tables_dir)), location)
        write_text(spark, f"{version}/_postings", state)
    return version


def _same_file(left: DataFrame, right: DataFrame):
    return left["source_file"].eqNullSafe(right["source_file"])


def _load(spark: SparkSession, lines: DataFrame, version: str) -> None:
    """Add the good rows of new or changed delivery files to a version of the clean postings.

    Files whose lines are all in the load log are skipped, so a rerun changes
    nothing; a file with new or changed lines is read again as a whole, which
    is harmless because rows already held are not added.  The files' lines are
    parsed into ``_incoming/batch=<name>``, where the name depends only on the
    files and their lines, and their good rows not yet held go into the
    table's batch of the same name.  A rerun after a stop rewrites that same
    batch and compares against every other batch, so nothing is lost or
    doubled.  The load log is written last.  Files of one load count in the
    order of their names: a row is credited to the first file that holds it.
    Only held rows of the delivered report years are read for the comparison
    (the years are a small bounded set; see ``within_years``).
    """
    log_path, seen_path = f"{version}/_loads", f"{version}/_files/{new_version()}"
    _file_contents(lines).write.parquet(seen_path)
    files = spark.read.parquet(seen_path)
    if path_exists(spark, log_path):
        loaded = spark.read.parquet(log_path).select("source_file", "n", "content")
        files = files.join(loaded, _same_file(files, loaded) & (files["n"] == loaded["n"])
                           & (files["content"] == loaded["content"]), "left_anti")
    batch = _batch_name(files)
    if batch is None:
        return
    staged = f"{version}/_incoming/batch={batch}"
    chosen = lines.join(files, _same_file(lines, files), "left_semi")
    with_status(parse_delivery_lines(chosen, keep=("line_id", "source_file"))) \
        .write.mode("overwrite").partitionBy("status").parquet(staged)
    parsed, good = spark.read.parquet(staged), f"{staged}/status={GOOD}"
    distinct, new = f"{version}/_distinct/batch={batch}", f"{version}/_new/batch={batch}"
    if path_exists(spark, good):
        first = spark.read.parquet(good).groupBy(*POSTING_NAMES).agg(F.min("source_file").alias("source_file"))
        first.write.mode("overwrite").parquet(distinct)
        incoming = spark.read.parquet(distinct)
    else:
        # Every new line failed to parse: nothing to add, but the files
        # are still logged as loaded.
        incoming = spark.createDataFrame([], POSTINGS).withColumn("source_file", F.lit(None).cast("string"))
    years = [r[0] for r in incoming.select("report_year").distinct().collect()]
    held = deliveries.within_years(
        deliveries.as_delivered(read_version(spark, version, exclude_batch=batch)), years)
    deliveries.rows_not_held(incoming, held).write.mode("overwrite").parquet(new)
    added = spark.read.schema(incoming.schema).parquet(new)
    write_batch(deliveries.by_year(deliveries.with_lineage(added)), version, batch)
    failed = (F.col("status") != GOOD).cast("int")
    counts = (parsed.select("source_file", failed.alias("failed"), F.lit(0).alias("new"))
              .unionByName(added.select("source_file", F.lit(0).alias("failed"), F.lit(1).alias("new")))
              .groupBy("source_file").agg(F.sum("failed").alias("failed_lines"), F.sum("new").alias("new_rows")))
    (files.join(counts, _same_file(files, counts), "left")
          .select(files["source_file"], "n", "content", "failed_lines", "new_rows", F.lit(batch).alias("batch"),
                  F.current_timestamp().alias("loaded_at"))
          .write.mode("overwrite").parquet(f"{log_path}/load={batch}"))


def merge_posting_lines(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Add newly delivered good lines to the clean postings, once.

    The merged table starts from the clean ``postings`` and is started anew
    when those change.  Returns the clean postings after the merge.
    """
    version = _merge_base(spark, tables_dir, "merged_postings", root)
    _load(spark, read_lines(spark, tables_dir), version)
    return read_version(spark, version).select(*POSTING_NAMES)


CSV_TABLE = "postings_with_csv_deliveries"


def load_csv_deliveries(spark: SparkSession, tables_dir: str, folder: str, root: str = None) -> DataFrame:
    """Load a folder of CSV delivery files into the clean postings, and report what each file brought.

    ``folder`` has one subfolder of CSV files per delivery (see
    ``read_delivery_folder``).  Failed records go to a quarantine, and the good
    ones are merged into a published table that starts from the clean
    ``postings``.  Returns source_file, lines, failed_lines and new_rows, the
    distinct rows that neither the table nor an earlier file held.  Loading the
    same files again adds nothing and reports the same.
    """
    version = _merge_base(spark, tables_dir, CSV_TABLE, root)
    _load(spark, read_delivery_folder(spark, folder), version)
    if not path_exists(spark, f"{version}/_loads"):
        return spark.createDataFrame([], "source_file string, lines bigint, failed_lines bigint, new_rows bigint")
    log = spark.read.parquet(f"{version}/_loads")
    return log.groupBy("source_file").agg(
        F.max_by("n", "loaded_at").alias("lines"), F.max_by("failed_lines", "loaded_at").alias("failed_lines"),
        F.sum("new_rows").alias("new_rows")).orderBy("source_file")


def delivery_files(tables_dir: str) -> str:
    """Pattern of the delivery files in a folder: the table and later drops beside it.

    A streaming file source needs a folder or a pattern; files matching
    ``posting_lines*.parquet`` (files or folders of part files) are picked up
    in order of arrival.
    """
    return f"{tables_dir.rstrip('/')}/posting_lines*.parquet"


def stream_posting_lines(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Ingest delivery lines as a stream; each distinct good posting kept once.

    The stream and its checkpoints live under the shared storage folder, so
    running the job again resumes after the last committed batch: lines
    already processed are neither lost nor counted twice.  A file source reads
    each path once, so when a file that was read has changed since, a new
    stream reads everything again.
    """
    streams = f"{storage_root(spark, root)}/streams/{input_namespace(tables_dir)}"
    files = file_states(spark, delivery_files(tables_dir))
    current = json.loads(read_text(spark, f"{streams}/current.json") or "{}")
    seen = current.get("files", {})
    if not current or any(files.get(path) != state for path, state in seen.items()):
        current = {"folder": f"posting_lines-{new_version()}"}
    write_text(spark, f"{streams}/current.json", json.dumps(current | {"files": files}))
    return run_delivery_stream(spark, delivery_files(tables_dir), f"{streams}/{current['folder']}")
