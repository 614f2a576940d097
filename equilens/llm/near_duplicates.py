"""Near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold. Candidates come from signatures in the
prefix of each set: every rare shingle of the prefix is a signature of its
own, while frequent shingles are indexed by pairs, and the prefix is extended
until any document similar enough must share a stated number of signatures.
Every surviving candidate is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilens.llm.components import connected_components
from equilens.llm.shared import add_blocks, blocks, written
from equilens.llm.tokens import mix, shingles, words

SLOTS = 1 << 20  # shingle frequencies are counted in this many slots
SMALL = 50  # rows of a signature up to which it is joined with itself
BLOCK_NODES = 500
_SEEN = 1 << 23  # bits of the filter on documents whose sets are needed
_RECENT = 1 << 16  # sets that a task remembers, to give the signatures of copies once


def misses(n: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles of an n-set that a set at `percent` similarity can lack."""
    return n - -(-n * percent // 100)


def misses_of_smaller(n: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles of an n-set that a set at `percent` similarity and no smaller can lack."""
    return n - -(-2 * n * percent // (100 + percent))


def required(n: np.ndarray) -> np.ndarray:
    """Signatures that a linked document must share with an n-set."""
    return 1 + n // 25


def _band(n: np.ndarray, percent: int) -> np.ndarray:
    """Size band; the sizes of linked sets are at most one band apart."""
    return np.floor(np.log(np.maximum(n, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)


def signatures(row: np.ndarray, value: np.ndarray, n_rows: int, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, signature, early) of shingle sets given as (row, value), ordered by both.

    `frequent` flags the slots of frequent shingles. Shingles are taken in a
    common order: rare ones first, then frequent ones by class. A rare
    shingle covers one miss. A class of p frequent shingles, indexed by all
    its pairs, covers p - 1 misses. The prefix ends where misses(n) +
    required(n) are covered. There are at most 0.625 n classes, so a whole
    set always covers enough; small sets have one class.

    The smaller of two linked sets can lack fewer shingles than the larger,
    so a shorter part of its prefix is enough. Its signatures are `early`: of
    those that two linked sets share, required(n) are early in the smaller.
    """
    n = np.bincount(row, minlength=n_rows)
    need, soon = misses(n, percent) + required(n), misses_of_smaller(n, percent) + required(n)
    often = frequent[value & np.uint64(SLOTS - 1)]
    rare = np.bincount(row[~often], minlength=n_rows)
    r, v = row[~often], value[~often]
    place = np.arange(len(r)) - (np.cumsum(rare) - rare)[r]
    kept = place < need[r]
    out = [(r[kept], v[kept], (place < soon[r])[kept])]
    more = often & (rare < need)[row]
    r, v = row[more], value[more]
    for step in (0, 1) if len(r) else ():
        band = _band(n, percent) + step
        size = (100 / percent) ** band
        classes = np.where(size < 16, 1, size // 2).astype(np.uint64)
        kind = (mix(v) >> np.uint64(20)) % classes[r]
        order = np.lexsort((v, kind, r))
        u, x, kind = r[order], v[order], kind[order]
        same = np.zeros(len(u), bool)
        same[1:] = (u[1:] == u[:-1]) & (kind[1:] == kind[:-1])
        begin = np.flatnonzero(np.concatenate([[True], u[1:] != u[:-1]]))
        covered = np.cumsum(same)
        before = np.repeat(covered[begin] - same[begin], np.diff(np.append(begin, len(u))))
        spent = covered - same - before + rare[u]
        keep = spent < need[u]
        u, x, kind, early = u[keep], x[keep], kind[keep], (spent < soon[u])[keep]
        salt = mix(band.astype(np.uint64) + np.uint64(1))
        lag = 1
        while lag < len(u):
            pair = (u[lag:] == u[:-lag]) & (kind[lag:] == kind[:-lag])
            if not pair.any():
                break
            out.append((u[lag:][pair], mix(x[lag:][pair] * np.uint64(3) + mix(x[:-lag][pair]) + salt[u[lag:][pair]]), early[lag:][pair]))
            lag += 1
    return tuple(map(np.concatenate, zip(*out)))


def _set_ids(row: np.ndarray, value: np.ndarray, n_rows: int) -> np.ndarray:
    """A 64-bit id per row that equal shingle sets share."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value))])
    end = np.cumsum(np.bincount(row, minlength=n_rows))
    start = np.concatenate([[0], end[:-1]])
    return mix(total[end] - total[start] + (end - start).astype(np.uint64)).view(np.int64)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=list(columns))


def _profile(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_shingles, node) per document, and the slots of frequent shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int32)
        for batch in batches:
            for found in words(batch.column(1)):
                row, value = shingles(found, size)
                seen += np.bincount(value & np.uint64(SLOTS - 1), minlength=SLOTS).astype(np.int32)
                n = found.n_rows
                yield _batch(
                    doc_id=batch.column(0).slice(found.first_row, n), n_shingles=np.bincount(row, minlength=n),
                    node=_set_ids(row, value, n), block=pa.nulls(n, pa.int32()), part=pa.nulls(n, pa.binary()),
                )
        counts = blocks(seen)
        k = len(counts)
        yield _batch(doc_id=pa.nulls(k, pa.int64()), n_shingles=pa.nulls(k, pa.int64()), node=pa.nulls(k, pa.int64()), block=counts.column(0), part=counts.column(1))

    both = written(docs.mapInArrow(read, "doc_id bigint, n_shingles bigint, node bigint, block int, part binary"), "shingle-sets")
    seen = add_blocks(both.where("block is not null").select("block", "part"), SLOTS, "int32")
    usual = float(np.median(seen))
    return both.where("block is null").select("doc_id", "n_shingles", "node"), seen > usual + 6 * usual**0.5 + 30


def _unseen(node: np.ndarray, recent: np.ndarray) -> np.ndarray:
    """Which nodes are new to a task, as far as its table of recent ones tells; they are added to it."""
    new = np.zeros(len(node), bool)
    new[np.unique(node, return_index=True)[1]] = True
    new &= recent[node & (_RECENT - 1)] != node
    recent[node & (_RECENT - 1)] = node
    return new


def _signature_table(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(signature, node, n, early) of every node; a task mostly leaves out copies of texts it has had."""
    flags = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(flags.value).astype(bool)
        recent = np.zeros(_RECENT, np.int64)
        for batch in batches:
            for found in words(batch.column(1)):
                row, value = shingles(found, size)
                node = _set_ids(row, value, found.n_rows)
                new = _unseen(node, recent)
                row, value = row[new[row]], value[new[row]]
                r, signature, early = signatures(row, value, found.n_rows, often, percent)
                n = np.bincount(row, minlength=found.n_rows).astype(np.int32)
                yield _batch(signature=signature.view(np.int64), node=node[r], n=n[r], early=early)

    return docs.mapInArrow(read, "signature bigint, node bigint, n int, early boolean")


def _sets(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(node, items) for the nodes in `wanted` (doc_id, node), read from the document named there.

    A fixed-size bit filter on doc_id spares most other documents the work;
    the join removes those that pass it by chance, or that have the same
    doc_id but another text.
    """
    place = lambda ids: mix(ids.fill_null(-1).to_numpy().view(np.uint64)) % np.uint64(_SEEN)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(_SEEN // 32, np.int32)
        for batch in batches:
            at = place(batch.column(0))
            np.bitwise_or.at(bits, at >> np.uint64(5), (np.uint64(1) << (at & np.uint64(31))).astype(np.uint32).view(np.int32))
        flags = np.unpackbits(bits.view(np.uint8), bitorder="little")
        yield blocks(flags)

    flags = add_blocks(wanted.select("doc_id").mapInArrow(note, "block int, part binary"), _SEEN, "uint8") > 0
    seen = docs.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.unpackbits(seen.value).astype(bool)
        recent = np.zeros(_RECENT, np.int64)
        for batch in batches:
            batch = batch.filter(pa.array(filled[place(batch.column(0))]))
            for found in words(batch.column(1)):
                row, value = shingles(found, size)
                end = np.cumsum(np.bincount(row, minlength=found.n_rows))
                items = pa.ListArray.from_arrays(np.concatenate([[0], end]).astype(np.int32), value.view(np.int64))
                node = _set_ids(row, value, found.n_rows)
                named = mix(node.view(np.uint64) ^ mix(place(batch.column(0).slice(found.first_row, found.n_rows)))).view(np.int64)
                part = _batch(found_id=batch.column(0).slice(found.first_row, found.n_rows), found_node=node, items=items)
                yield part.filter(pa.array(_unseen(named, recent)))

    found = docs.mapInArrow(read, "found_id bigint, found_node bigint, items array<bigint>")
    same = (F.col("found_node") == F.col("node")) & F.col("found_id").eqNullSafe(F.col("doc_id"))
    return found.join(wanted.hint("merge"), same).select("node", "items")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; sorted joins, since both sides grow with the corpus."""
    x, y = (sets.select(F.col("node").alias(node), F.col("items").alias(items)).hint("merge") for node, items in ("ax", "by"))
    both = pairs.join(x, "a").join(y, "b")
    same = F.size(F.array_intersect("x", "y"))
    return both.where(100 * same >= percent * (F.size("x") + F.size("y") - same)).select("a", "b")


def _links_within(around: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join components among the nodes around each centre.

    `around` has centre, nodes (how many there are), node, component and
    items. Nodes are dealt to blocks
    of about BLOCK_NODES by a hash, and every pair of blocks is a group of
    its own, so no group grows with the number of nodes. Within a group, a
    component found to be linked with another is merged with it at once.
    """
    dealt = around.withColumn("blocks", F.ceil(F.col("nodes") / BLOCK_NODES).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("centre", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "component", "items")

    def compare(group: pa.Table) -> pa.Table:
        node, component = group.column("node").to_numpy(), group.column("component").to_numpy().copy()
        items = group.column("items").combine_chunks()
        flat, ends = items.flatten().to_numpy(), np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())])
        size, (_, flat) = np.diff(ends), np.unique(flat, return_inverse=True)
        marked, found = np.zeros(len(flat) + 1, np.int32), []
        for i in range(len(node) - 1):
            rest = np.flatnonzero((component[i + 1 :] != component[i]) & (100 * np.minimum(size[i + 1 :], size[i]) >= percent * np.maximum(size[i + 1 :], size[i]))) + i + 1
            if len(rest):
                marked[flat[ends[i] : ends[i + 1]]] = 1
                length = size[rest]
                begin = np.cumsum(length) - length
                same = np.add.reduceat(marked[flat[np.arange(length.sum()) + np.repeat(ends[rest] - begin, length)]], begin)
                marked[flat[ends[i] : ends[i + 1]]] = 0
                for j in rest[100 * same >= percent * (length + size[i] - same)].tolist():
                    if component[j] != component[i]:
                        found.append((node[i], node[j]))
                        component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("centre", "one", "two").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer than `size` words has one shingle, a null
    or blank text none, and such a text is linked with nothing. The
    component_id is the smallest doc_id that links reach. Rows that repeat a
    doc_id are allowed; other columns are ignored; an empty table gives an
    empty result.

    Texts with equal sets are one node of the graph, so copies cost nothing
    beyond their own row. Nodes are first compared with the centre of each
    signature they have, the node that shares most with others: for near
    copies, mostly the original. Then only nodes that are still in different
    components are compared. Signatures of few nodes are joined, and a pair
    must share enough of them, early ones of the smaller set. The nodes of frequent signatures are gathered
    around their centres, where two nodes with a common signature always
    meet, and compared in blocks. No link between components is lost.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    profile, frequent = _profile(docs, size)
    found = written(_signature_table(docs, size, percent, frequent), "signatures")
    shared = found.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"), F.bool_or("early").alias("any"))
    members = found.join(shared.where("any and low < high").select("signature", "size").hint("merge"), "signature").distinct()
    members = written(members.withColumn("weight", F.sum("size").over(Window.partitionBy("node"))), "members")
    least = 1 + F.floor(F.col("n") / 25)

    def sets(*nodes: DataFrame) -> DataFrame:
        wanted = reduce(DataFrame.unionByName, [x.toDF("node") for x in nodes]).distinct()
        return written(_sets(docs, size, written(profile.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "wanted")), "sets")

    centre = members.groupBy("signature").agg(F.max(F.struct("weight", "node")).node.alias("centre"))
    around = members.join(centre, "signature").groupBy("node", "n", "centre").agg(F.count("*").alias("count"), F.max("size").alias("size"))
    around = written(around, "around")
    near = around.where((F.col("count") >= least) & (F.col("node") != F.col("centre")))
    near = written(near.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct(), "near")
    tied = written(connected_components(_verified(near, sets(near.select("a"), near.select("b")), percent)), "tied")

    small = members.where(F.col("size") <= SMALL).select("signature", "node", "n", "early").join(tied, "node", "left").withColumn("component", F.coalesce("component", "node"))
    a, b = (small.select("signature", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "early", "component"))) for side in "ab")
    fits = F.col("a_early") & (F.col("a_n") <= F.col("b_n")) & (100 * F.col("a_n") >= percent * F.col("b_n"))
    once = (F.col("a_n") < F.col("b_n")) | (F.col("a_node") < F.col("b_node"))
    cross = a.join(b, "signature").where(fits & once & (F.col("a_component") != F.col("b_component")))
    cross = cross.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_n").groupBy("a", "b").agg(F.count("*").alias("count"), F.first("a_n").alias("n"))
    cross = written(cross.where(F.col("count") >= least).select("a", "b"), "cross")
    large = around.where(F.col("size") > SMALL).join(tied, "node", "left").select("centre", "node", F.coalesce("component", "node").alias("component"))
    busy = members.groupBy("node", "n").count().where(F.col("count") >= least).select("node")
    large = large.join(busy, "node", "left_semi")
    apart = large.groupBy("centre").agg(F.count("*").alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    large = written(large.join(apart.select("centre", "nodes"), "centre"), "large")
    items = sets(cross.select("a"), cross.select("b"), large.select("node"))
    second = _verified(cross, items, percent).unionByName(_links_within(large.join(items, "node"), percent))

    tied = tied.select(F.col("node").alias("a"), F.col("component").alias("b"))
    component = connected_components(tied.unionByName(second))
    placed = written(profile.join(component, "node", "left").withColumn("component", F.coalesce("component", "node")), "near-groups")
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
