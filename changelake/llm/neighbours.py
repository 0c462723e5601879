"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves the vectors again and again at random hyperplanes, so that near vectors
mostly end in the same leaf. The trees are built on a bounded sample; then every vector is
placed in its leaf of every tree. A search walks all trees with one priority queue, nearest
hyperplane first, and takes the leaves that come up first in any tree. All vectors in these leaves are
compared exactly.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cosines that a task holds at a time.
SCORES = 1 << 22


@dataclass(frozen=True)
class Forest:
    """trees: how many. sample: vectors that shape them, about. leaves: of each tree, about; a leaf keeps 100 sampled vectors
    if there are as many. probes: leaves that a search opens. block: vectors of a leaf compared in one task, about.

    Each vector is moved once for each tree, and each query once for each leaf that it opens.
    """

    trees: int = 3
    sample: int = 20000
    leaves: int = 32
    probes: int = 44
    block: int = 100000
    seed: int = 11


@dataclass(frozen=True)
class Tree:
    """normals and offsets of the nodes' hyperplanes; below: the nodes on both sides, or minus the leaf's number."""

    normals: np.ndarray
    offsets: np.ndarray
    below: np.ndarray

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        node = np.zeros(len(unit), np.int64)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", unit[inner], self.normals[at]) > self.offsets[at]
            node[inner] = self.below[at, side.astype(np.int64)]
        return -node


def grow(unit: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """Halve ``unit`` at random hyperplanes until no part holds more than ``leaf``, or its vectors are alike."""
    normals, offsets, below, leaves = [np.zeros(unit.shape[1])], [np.inf], [[-1, -1]], 1
    waiting = [(np.arange(len(unit)), 0, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        one, other = unit[rng.choice(rows, 2)] if len(rows) > leaf else (unit[:1], unit[:1])
        far = unit[rows] @ (one - other) if len(rows) > leaf else np.zeros(0)
        upper = far > (border := np.median(far)) if len(far) else np.zeros(0, bool)
        if not upper.any():
            below[parent][side] = -leaves
            leaves += 1
            continue
        normals.append(one - other)
        offsets.append(border)
        below.append([-1, -1])
        below[parent][side] = len(below) - 1
        waiting += [(rows[~upper], len(below) - 1, 0), (rows[upper], len(below) - 1, 1)]
    return Tree(np.array(normals), np.array(offsets), np.array(below))


def search(trees: list[Tree], unit: np.ndarray, probes: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs to open for one vector: those behind the fewest and nearest hyperplanes."""
    sides = [t.normals @ unit - t.offsets for t in trees]
    queue, found = [(0.0, k, 0) for k in range(len(trees))], []
    while queue and len(found) < probes:
        cost, k, node = heapq.heappop(queue)
        while node >= 0:
            over = int(sides[k][node] > 0)
            if np.isfinite(sides[k][node]):
                heapq.heappush(queue, (max(cost, abs(sides[k][node])), k, int(trees[k].below[node, 1 - over])))
            node = int(trees[k].below[node, over])
        found.append((k, -node))
    return found


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows with a finite vector other than zero, of the length that most have; numbers as precise as given."""
    v, precise = F.col("vector"), "array<float>" if vectors.select(vector).dtypes[0][1] == "array<float>" else "array<double>"
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast(precise).alias("vector")).where(whole & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes[0] if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", forest: Forest = Forest()) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``queries``, a condition on ``id``, holds, the ``k`` nearest other rows found.

    score is the cosine of the original vectors, in double precision; of equals the smaller id comes
    first. Vectors that are null or zero, or have null or infinite parts, take no part. Rows that share an id are
    one candidate, at its best score.
    """
    rows = usable(vectors, key, vector)
    total = rows.count()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, forest.sample / max(1, total)) * (1 << 30))
    sample = np.array([r.vector for r in rows.where(part).select("vector").collect()] or [[1.0]])
    sample /= _length(sample)[:, None]
    rng = np.random.default_rng(forest.seed)
    trees = [grow(sample, max(100, -(-len(sample) // forest.leaves)), rng) for _ in range(forest.trees)]
    # A leaf with more vectors than usual, as the sample shows, is dealt over several blocks.
    most = min(forest.block, max(1000, 2 * total // forest.leaves))
    sizes = [np.bincount(t.leaves(sample), minlength=1 - t.below.min()) * (total / len(sample)) for t in trees]
    blocks = [np.maximum(1, np.ceil(n / most)).astype(np.int64) for n in sizes]
    firsts = np.split(np.cumsum(np.concatenate([[0], *blocks]))[:-1], np.cumsum([len(n) for n in blocks])[:-1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("vector"))
            unit, ids = x / _length(x)[:, None], batch.column("id")
            mixed = (ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for tree, first, parts in zip(trees, firsts, blocks, strict=True):
                leaf = tree.leaves(unit)
                block = pa.array(first[leaf] + mixed % parts[leaf])
                yield pa.RecordBatch.from_arrays([block, pa.array(np.zeros(len(x), bool)), ids, batch.column("vector")], names=names)
            for i in np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False)):
                opened = np.concatenate([firsts[t][leaf] + np.arange(blocks[t][leaf]) for t, leaf in search(trees, unit[i], forest.probes)])
                same = pa.array(np.full(len(opened), i))
                columns = [pa.array(opened), pa.array(np.ones(len(opened), bool)), ids.take(same), batch.column("vector").take(same)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asked = table.column("query").to_numpy()
        ids, x = table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks())
        size = _length(x)
        q, v = np.flatnonzero(asked), np.flatnonzero(~asked)
        v = v[np.argsort(ids[v], kind="stable")]
        others, step = (x[v] / size[v, None]).T, max(1, SCORES // max(1, len(v)))
        out: list[tuple[np.ndarray, ...]] = []
        for some in [q[n : n + step] for n in range(0, len(q), step)] if len(v) else []:
            rough = (x[some] / size[some, None]) @ others
            for i, row, own, after in zip(some, rough, np.searchsorted(ids[v], ids[some]), np.searchsorted(ids[v], ids[some], "right"), strict=True):
                row[own:after] = -np.inf
                # All that may be among the nearest, whatever the rounding.
                least = np.partition(row, -k)[-k] - 1e-9 if len(row) > k else -2
                mine = v[np.flatnonzero(row >= max(least, -2))]
                score = (x[mine] * x[i]).sum(axis=1) / (size[mine] * size[i])
                best = np.argsort(-score, kind="stable")[:k]
                out.append((np.full(len(best), ids[i]), ids[mine[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    names = ["block", "query", "id", "vector"]
    marked = rows.withColumn("query", F.coalesce(queries, F.lit(False)))
    placed = marked.mapInArrow(place, f"block long, query boolean, id long, vector {dict(rows.dtypes)['vector']}")
    found = placed.groupBy("block").applyInArrow(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id, among all."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
