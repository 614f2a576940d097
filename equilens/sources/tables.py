"""Typed scans of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from equilens import schemas


def typed_scan(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               **options) -> DataFrame:
    """Scan ``path`` with a declared schema; nothing is inferred.

    Column pruning and filter pushdown reach the scan, so later projections
    read only the columns they use.
    """
    reader = spark.read.schema(schema).format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return typed_scan(spark, table_path(tables_dir, name), schemas.TABLES[name])
