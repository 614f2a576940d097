"""Tables that a job keeps between its steps, and array sums over a whole corpus."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equilens.sources.storage import storage_root

BLOCK = 1 << 16  # array elements in one row of a partial sum


_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "64",  # so that bucketed files keep the order of their rows
}
_lock, _open = threading.Lock(), []  # the options' own values, once for each write under way


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of what runs inside as soon as it ends, not when the driver collects garbage."""
    with _lock:
        _open.append(_open[0] if _open else {key: spark.conf.get(key) for key in _WHILE_WRITING})
        for key, value in _WHILE_WRITING.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            before = _open.pop()
            if not _open:
                for key, value in before.items():
                    spark.conf.set(key, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in the shared folder and read back.

    Later steps read the files, so a lost executor never repeats the work
    behind them. Every call takes a new folder. The shuffles behind `df` do
    not stay on the executors' disks.
    """
    path = f"{storage_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class KeyedTable:
    """A table in the shared folder whose files are dealt by `key`, so that joins on it shuffle only the other side.

    It has as many buckets as the session has shuffle partitions when it is
    made. In a `with` statement it stands in the catalog until the end, and
    what was read from it stays readable afterwards.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str, key: str) -> None:
        self.spark, self.name = spark, f"{name}_{uuid.uuid4().hex}"
        buckets, path = spark.conf.get("spark.sql.shuffle.partitions"), f"{storage_root(spark)}/llm/{self.name}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.name} ({schema}) USING parquet OPTIONS (compression 'zstd') CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")

    def __enter__(self) -> KeyedTable:
        return self

    def __exit__(self, *error) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")  # only the name; the files stay

    def add(self, df: DataFrame) -> None:
        """Write the rows of `df`; the shuffles behind it do not stay on the executors' disks."""
        with shuffles_removed(self.spark):
            df.write.insertInto(self.name)

    def read(self) -> DataFrame:
        """The rows of the table, with those that are added later."""
        return self.spark.table(self.name)


def blocks(total: np.ndarray) -> pa.RecordBatch:
    """The non-zero blocks of a flat array as rows (block, part)."""
    parts = [(i, total[i * BLOCK : (i + 1) * BLOCK]) for i in range(-(-len(total) // BLOCK))]
    parts = [(i, part.tobytes()) for i, part in parts if part.any()]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())], names=["block", "part"])


def add_blocks(partial: DataFrame, length: int, dtype: str) -> np.ndarray:
    """Sum rows (block, part) on the executors and return the flat array.

    A task holds one running block at a time for each block number it was
    dealt, whatever the number of partial sums. `length` is a fixed
    parameter of the caller, so what reaches the driver does not grow with
    the data.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(part.as_buffer(), dtype)
                if block in sums:
                    sums[block] += values
                else:
                    sums[block] = values.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "part"])

    n = -(-length // BLOCK)
    added = partial.repartition(min(n, 64), "block").mapInArrow(add, "block int, part binary")
    out = np.zeros(length, dtype)
    for block, part in added.toLocalIterator():
        out[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(part, dtype)
    return out


def corpus_sum(df: DataFrame, count: Callable[[np.ndarray, pa.RecordBatch], None], length: int, dtype: str) -> np.ndarray:
    """Let every task call `count(total, batch)` on its rows, then add up all the totals."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype)
        for batch in batches:
            count(total, batch)
        yield blocks(total)

    return add_blocks(df.mapInArrow(partial, "block int, part binary"), length, dtype)


def balanced_sample(df: DataFrame, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, or all of a rarer one, chosen by a hash of doc_id."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    chance = F.lit(0)
    for value, n in sorted(counts.items()):
        chance = F.when(F.col(label) == F.lit(value), F.lit(min(1_000_000, int(1_000_000 * per_label / n)))).otherwise(chance)
    return df.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < chance)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, text, label) for about `per_label` documents of each label 0 and 1, or all of a rarer one.

    `docs` has doc_id and text, `labels` doc_id and `label`. The labels are
    sampled first, so that only the chosen ids, a bounded number, are sent to
    the tasks that read the texts. If rows repeat a doc_id, it has its
    smallest text and largest label. Rows without a doc_id are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias(label))
    chosen = balanced_sample(known, label, per_label).groupBy("doc_id").agg(F.max(label).alias(label))
    found = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.max(label).alias(label))


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of `df` followed by the fields of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
