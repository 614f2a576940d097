"""Shared inputs of the jobs, materialised once per state of the input files.

Every appointment report reads the clean postings, and producing them is
the one fact-sized shuffle of the study (removing whole-row duplicates over
all 19 columns).  The clean table is therefore written once as Parquet under
the checkpoint folder and read back by every report and every later
application.  Its folder is named by the sizes and modification times of the
input files, so changed postings are cleaned anew.  Reading it back as
Parquet, rather than caching or checkpointing an RDD, keeps column pruning,
filter pushdown and file statistics for the reports, and a lost executor
costs nothing.  Without a checkpoint folder the clean table stays a lazy plan
and is recomputed per report.

Every task before that shuffle collects the distinct rows of the files it
scans, at some twenty times their compressed size, and every task after it
the distinct rows of its partition.  So the scan is cut into small parts, and
the number of partitions grows with the rows, whatever the session has set for
the reports.  Row groups of many million rows can't be cut, so their rows are
cleaned class by class.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from equilens.operators.quality import deduplicate
from equilens.plans import deliveries
from equilens.schemas import POSTING_NAMES
from equilens.sources.publish import finished_versions, new_version
from equilens.sources.storage import checkpoint_dir, input_fingerprint, small_task_session, storage_root
from equilens.sources.tables import read_table, table_path

DISTINCT_SCAN = 16 << 20  # bytes of files, about a million postings
DISTINCT_SHUFFLE = 64 << 20  # bytes of shuffled rows up to which small partitions are merged
DISTINCT_ROWS = 1 << 20  # rows of the table for each partition of the shuffle


def input_namespace(tables_dir: str) -> str:
    """A folder name that identifies an input folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"in-{digest}"


def materialised(spark: SparkSession, tables_dir: str, table: str, name: str, build) -> DataFrame:
    """``build(session)``, which reads only ``table``, written once per state of that table's files.

    Every attempt writes to a folder of its own, so one that failed part-way
    never blocks or mixes with another; any finished one serves.
    """
    if checkpoint_dir(spark) is None:
        return build(spark)
    state = input_fingerprint(spark, table_path(tables_dir, table))
    folder = f"{storage_root(spark)}/shared/{input_namespace(tables_dir)}/{name}-{state}"
    done = finished_versions(spark, folder)
    path = f"{folder}/v={done[-1] if done else new_version()}"
    if not done:
        parts = -(-read_table(spark, tables_dir, table).count() // DISTINCT_ROWS)
        session = small_task_session(spark, DISTINCT_SCAN, DISTINCT_SHUFFLE, parts)
        build(session).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clean_postings_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean postings plus the gender as delivered (before the fill).

    This is the one de-duplication of the raw postings: the
    reports, the published clean table and the row reconciliation all read it.
    """
    return materialised(
        spark, tables_dir, "postings", "clean_postings",
        lambda session: deliveries.with_lineage(
            deduplicate(read_table(session, tables_dir, "postings").select(*POSTING_NAMES), 2 * DISTINCT_ROWS)))


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean postings of ``tables_dir`` (duplicates removed, gender filled)."""
    return clean_postings_with_lineage(spark, tables_dir).select(*POSTING_NAMES)
