"""Raw text deliveries of postings: parsing, quarantine and typed rows.

Deliveries arrive as text lines whose 19 fields are still strings (years as
'2015' or '01/01/2015', shares as '12.50%', codes as ' 1' or '1.0').  Each
line is parsed field by field with the rules of
``equilens.functions.parsing``; a line whose field matches no rule keeps a
NULL there and names the field in ``failed_columns``.  Parsing is a pure
projection, so it runs inside whole-stage code generation with no shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from equilens.functions import parsing
from equilens.schemas import POSTING_COLUMNS, POSTING_NAMES

# Longest accepted text per text field.
TEXT_LIMITS = {
    "country_sender": 80,
    "receiver_country": 80,
    "alpha3_code_sender": 3,
    "alpha3_code_receiver": 3,
}


def _rule(name, dtype, t):
    if name == "report_year":
        return parsing.parse_year(t)
    if name == "female_parliament_share":
        return parsing.parse_share(t)
    if name in TEXT_LIMITS:
        return parsing.parse_text(t, TEXT_LIMITS[name])
    return parsing.parse_integer(t, dtype.simpleString())


def parse_delivery_lines(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Typed postings per line, plus ``failed_columns`` (sorted, empty if none).

    ``keep`` lists line columns carried through in front of the typed fields.
    The work is staged: each field is trimmed once, then typed once, then the
    failures are gathered, so no rule repeats another's string work.
    """
    keep = list(keep)
    trimmed = lines.select(*keep, *[parsing.cleaned(n).alias(n) for n in POSTING_NAMES])
    typed_cols, flags = [], []
    for name, dtype in POSTING_COLUMNS:
        value, failed = _rule(name, dtype, F.col(name))
        typed_cols.append(value.cast(dtype).alias(name))
        flags.append(failed.alias(f"_failed_{name}"))
    typed = trimmed.select(*keep, *typed_cols, *[
        F.col(n).isNotNull().alias(f"_text_{n}") for n in POSTING_NAMES])
    # Names in sorted order joined with commas (NULLs skipped), then split:
    # a sorted list without higher-order functions, so it stays in codegen.
    failures = [F.when(F.col(f"_text_{n}") & F.col(n).isNull(), F.lit(n))
                for n in sorted(POSTING_NAMES)]
    joined = F.concat_ws(",", *failures)
    failed_columns = F.when(joined == "", F.array().cast("array<string>")).otherwise(
        F.split(joined, ","))
    return typed.select(*keep, *POSTING_NAMES, failed_columns.alias("failed_columns"))


# CSV in which any text comes back as it was: quotes are doubled, and line
# breaks and outer spaces stay.  Only NULL and the empty text become the same.
CSV_TEXT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
LINE_FIELDS = ["line_id", *POSTING_NAMES]


def write_delivery_csv(lines: DataFrame, folder: str, file_lines: int = 500_000) -> None:
    """Write delivery lines as CSV files, in one subfolder per ``source_file``.

    Rows are spread by file name; Spark splits a delivery that holds many of
    them, and a file has at most ``file_lines`` records, since a CSV file with
    line breaks inside fields is read by one task.
    """
    fields = [F.col(n).cast("string").alias(n) for n in LINE_FIELDS]
    (lines.select(*fields, "source_file").hint("rebalance", "source_file")
          .write.partitionBy("source_file").option("maxRecordsPerFile", file_lines)
          .options(**CSV_TEXT, quoteAll="true").csv(folder))


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines from a folder that ``write_delivery_csv`` or another sender filled.

    All fields are declared as text, so nothing is lost to a failed cast
    before parsing.  ``source_file`` is the name of the subfolder.
    """
    text = StructType([StructField(n, StringType()) for n in (*LINE_FIELDS, "source_file")])
    return (spark.read.schema(text).options(**CSV_TEXT, multiLine="true", mode="PERMISSIVE").csv(folder)
                 .withColumn("line_id", F.col("line_id").try_cast("bigint")))


def read_delivery_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Delivery lines from CSV files whose columns are the 19 posting fields.

    Every field is read as text, so nothing is lost to a failed cast before
    parsing; the header row is skipped and fields match by position.  Each
    line carries its file (``source_file``), the file's modification time
    (``received_at``) and a ``line_id`` unique within the load.  ``options``
    go to the CSV reader (for example ``sep`` or ``encoding``).
    """
    text = StructType([StructField(n, StringType()) for n in POSTING_NAMES])
    reader = spark.read.schema(text).option("header", "true").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    lines = reader.csv(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"),
                        F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("received_at"),
                        *POSTING_NAMES)


def with_status(parsed: DataFrame) -> DataFrame:
    """Tag each parsed line 'good' or 'quarantine'.

    Jobs write parsed lines partitioned by this column and read each part
    back, instead of filtering on ``failed_columns`` directly: a filter would
    be pushed below the parsing and repeat all of its string work.
    """
    status = F.when(F.size("failed_columns") == 0, F.lit(GOOD)).otherwise(F.lit(QUARANTINE))
    return parsed.withColumn("status", status)


GOOD = "good"
QUARANTINE = "quarantine"
