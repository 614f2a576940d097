"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Published tables, quarantines, load logs and stream checkpoints all live under
the folder the session names in ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Nothing is written to machine-local temporary
folders.
"""

import hashlib
import json

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession):
    """The shared checkpoint folder, or None when none is configured.

    The configured ``spark.checkpoint.dir`` comes first: it is the same for
    every application, so tables and stream checkpoints written under it
    outlive one run.  The context's folder (which Spark suffixes with a
    per-application id) is the fallback.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    return found or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the context if needed."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
    except Exception:
        pass
    return found


def storage_root(spark: SparkSession, root: str = None) -> str:
    """Folder for tables written by jobs: ``root`` or ``<checkpoint dir>/equilens``."""
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/equilens"


def small_task_session(spark: SparkSession, scan_bytes: int, shuffle_bytes: int, parts: int) -> SparkSession:
    """A session with the options of ``spark`` that cuts scans and shuffles into small parts.

    A task scans at most ``scan_bytes`` of files, but row groups stay whole.
    Shuffles have at least ``parts`` partitions, and Spark merges small ones
    up to ``shuffle_bytes`` at most.  A task reads one side of a union, not the
    matching partitions of all.  The options of ``spark`` don't change.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    read_size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in (("spark.sql.files.maxPartitionBytes", scan_bytes),
                      ("spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffle_bytes)):
        session.conf.set(key, str(min(read_size(spark.conf.get(key)), most)))
    shuffle = "spark.sql.shuffle.partitions"
    for key in (shuffle, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"):
        session.conf.set(key, str(max(int(spark.conf.get(key, None) or spark.conf.get(shuffle)), parts)))
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    return session


def file_states(spark: SparkSession, pattern: str) -> dict:
    """Size and modification time of every data file under the paths that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for top in files.globStatus(path) or []:
        rest = files.listFiles(top.getPath(), True)
        while rest.hasNext():
            state = rest.next()
            if state.getPath().getName()[0] not in "_.":
                found[state.getPath().toString()] = [state.getLen(), state.getModificationTime()]
    return found


def input_fingerprint(spark: SparkSession, pattern: str) -> str:
    """A short name that changes whenever a file under ``pattern`` is added, removed or rewritten."""
    states = json.dumps(file_states(spark, pattern), sort_keys=True)
    return hashlib.sha1(states.encode("utf-8")).hexdigest()[:16]


def read_text(spark: SparkSession, path: str):
    """The text of a small file in shared storage, or None if there is none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    return "".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small text file in shared storage."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(place, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
