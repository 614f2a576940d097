"""Continuous ingestion of postings deliveries as files arrive.

Two streaming queries form a small pipeline:

1. ``parse`` reads the landing location, oldest files first, parses every
   line and appends it to a Parquet file sink partitioned by status
   ('good' or 'quarantine').  The file sink's commit log makes each line
   land exactly once; its ``status=quarantine`` part is the quarantine.
2. ``postings`` streams the committed good lines back from that sink and
   keeps, in Spark's state store, the smallest line id per distinct content
   (NULL equal to NULL).  In update mode each micro-batch emits the contents
   that are new or whose smallest line id fell, and ``foreachBatch`` writes
   them to ``epoch=<batch id>``, overwriting that folder on a replay.

No watermark is set: a line counts however late its ``received_at`` is, so
the state grows with the number of distinct postings; use the RocksDB state
store provider for large inputs.  Both queries checkpoint next to their
sinks, so a restart resumes after the last committed batch without losing
or repeating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from equilens.schemas import POSTING_LINES, POSTING_NAMES, POSTINGS
from equilens.sources.delivery_lines import GOOD, QUARANTINE, parse_delivery_lines, with_status
from equilens.sources.publish import path_exists

PARSED_KEEP = ("line_id", "source_file", "received_at")

# Files per micro-batch.  The result does not depend on it (the smallest line
# id per content is the same however files are grouped); larger batches
# spread the fixed cost of a batch and its state commit over more files.
FILES_PER_BATCH = 1000


def stream_folders(folder: str) -> dict:
    """Where the sinks and checkpoints of one ingestion stream live."""
    return {
        "parsed": f"{folder}/parsed",
        "parsed_checkpoint": f"{folder}/_checkpoints/parsed",
        "postings": f"{folder}/postings",
        "postings_checkpoint": f"{folder}/_checkpoints/postings",
    }


def _parsed_schema() -> StructType:
    keep = [POSTING_LINES[c] for c in PARSED_KEEP]
    return StructType(keep + list(POSTINGS.fields)
                      + [StructField("failed_columns", ArrayType(StringType())),
                         StructField("status", StringType())])


def _write_epoch(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
    return write


def start_parse(spark: SparkSession, source: str, folder: str, trigger: dict,
                max_files_per_trigger: int = FILES_PER_BATCH):
    """Parse arriving files into the status-partitioned file sink."""
    where = stream_folders(folder)
    lines = (spark.readStream.schema(POSTING_LINES)
                  .option("maxFilesPerTrigger", max_files_per_trigger)
                  .option("latestFirst", "false")
                  .parquet(source))
    parsed = with_status(parse_delivery_lines(lines, keep=PARSED_KEEP))
    return (parsed.writeStream.format("parquet").partitionBy("status")
            .option("path", where["parsed"])
            .option("checkpointLocation", where["parsed_checkpoint"])
            .outputMode("append").trigger(**trigger).start())


def start_postings(spark: SparkSession, folder: str, trigger: dict):
    """Keep the smallest line id per distinct good posting, from the parsed sink."""
    where = stream_folders(folder)
    good = (spark.readStream.schema(_parsed_schema()).parquet(where["parsed"])
                 .where(F.col("status") == GOOD))
    firsts = good.groupBy(*POSTING_NAMES).agg(F.min("line_id").alias("first_line_id"))
    return (firsts.select("first_line_id", *POSTING_NAMES).writeStream
            .foreachBatch(_write_epoch(where["postings"]))
            .option("checkpointLocation", where["postings_checkpoint"])
            .outputMode("update").trigger(**trigger).start())


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_delivery_stream(spark: SparkSession, source: str, folder: str,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every file available under ``source``; return the postings so far.

    Both queries run with an available-now trigger: each processes what has
    arrived, in as many micro-batches as the file limit requires, and stops.
    """
    trigger = {"availableNow": True}
    _finish(start_parse(spark, source, folder, trigger, max_files_per_trigger))
    _finish(start_postings(spark, folder, trigger))
    return read_stream_postings(spark, folder)


def read_stream_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct good posting seen so far, with its smallest line id.

    A content appears again in the sink only when a later batch lowered its
    smallest line id, so the minimum over the sink is its current value.
    """
    sink = stream_folders(folder)["postings"]
    columns = ["first_line_id", *POSTING_NAMES]
    if not path_exists(spark, sink):
        schema = StructType([StructField("first_line_id", LongType())] + list(POSTINGS.fields))
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", sink).parquet(f"{sink}/epoch=*")
    return (rows.groupBy(*POSTING_NAMES).agg(F.min("first_line_id").alias("first_line_id"))
                .select(*columns))


def read_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a failed field seen so far (committed micro-batches only)."""
    parsed = stream_folders(folder)["parsed"]
    return spark.read.schema(_parsed_schema()).parquet(parsed).where(F.col("status") == QUARANTINE)
