"""Publishing tables so that readers never see a half-written one.

A published table is a folder of versions, ``<location>/v=<version>``.  A new
version is written next to the old ones and becomes current only when Spark's
output committer has finished it and left ``_SUCCESS``; readers always take
the newest finished version.  Old versions are kept, so the previous table
stays readable while a new one is written and a failed write changes
nothing.  Within a version, data may be split into ``batch=<id>`` partitions
so that an incremental load can rewrite exactly its own batch on a retry.
"""

import datetime as _dt
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession

BASE_BATCH = "base"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str):
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{_uuid.uuid4().hex[:8]}"


def finished_versions(spark: SparkSession, location: str):
    """Names of the completely written versions, oldest first."""
    names = sorted(n for n in _children(spark, location) if n.startswith("v="))
    return [n[2:] for n in names if path_exists(spark, f"{location}/{n}/_SUCCESS")]


def current_version_path(spark: SparkSession, location: str):
    """Folder of the newest finished version, or None if nothing is published."""
    versions = finished_versions(spark, location)
    return f"{location}/v={versions[-1]}" if versions else None


def publish_table(df: DataFrame, location: str, batch: str = BASE_BATCH,
                  partition_by=()) -> str:
    """Write ``df`` as a new version of the table at ``location``.

    The rows go to ``<location>/v=<new>/batch=<batch>``.  The version becomes
    current only once the write has committed, so the earlier version keeps
    serving readers until then.  Returns the new version's folder.
    """
    version_path = f"{location}/v={new_version()}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(
        f"{version_path}/batch={batch}")
    _touch_success(df.sparkSession, version_path)
    return version_path


def _touch_success(spark: SparkSession, version_path: str) -> None:
    fs, hpath = _hadoop_path(spark, f"{version_path}/_SUCCESS")
    fs.create(hpath, True).close()


def write_batch(df: DataFrame, version_path: str, batch: str) -> None:
    """Write (or rewrite, on a retry) one batch of a published version."""
    df.write.mode("overwrite").parquet(f"{version_path}/batch={batch}")


def batches(spark: SparkSession, version_path: str):
    """Names of the completely written batches of a version."""
    return sorted(n[len("batch="):] for n in _children(spark, version_path)
                  if n.startswith("batch=") and path_exists(spark, f"{version_path}/{n}/_SUCCESS"))


def read_version(spark: SparkSession, version_path: str, schema=None,
                 exclude_batch: str = None) -> DataFrame:
    """The batches of one version, optionally all but one; the batch is not a column."""
    names = [b for b in batches(spark, version_path) if b != exclude_batch]
    reader = spark.read.option("basePath", version_path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*[f"{version_path}/batch={b}" for b in names])
    return df.drop("batch") if "batch" in df.columns else df


def read_published(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """The current version of a published table."""
    version_path = current_version_path(spark, location)
    if version_path is None:
        raise FileNotFoundError(f"no finished version of a table at {location}")
    return read_version(spark, version_path, schema)
