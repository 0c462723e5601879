"""Rank all documents for many text queries at once, by shared parts of the queries.

The score of a document for a query is a sum over the query's terms. Queries share many terms, so the sums
are planned together: pairs of terms that stand together in several queries become a node of their own,
pairs of nodes again, until each query is one node. In this graph a partial sum that several queries
need exists once. Each task adds it up once for each of its documents, a whole node at a time, and
keeps the best documents of every query; the tasks' best ones are then ranked together.

Queries are handled in blocks, so any number of them fits into a task.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.common import byte_slices, documents, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST = 50
#: Terms, counted for each query, that one block of queries holds, about.
BLOCK_TERMS = 100_000
#: Bytes of text, and partial sums, that a task holds at a time.
BATCH_BYTES, SUMS = 4 << 20, 1 << 20
#: Stands for a missing doc_id, behind all others.
NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all other characters, with A-Z in lower case. In UTF-8 all bytes
# of the others are above 127, so a table of bytes does both: separators become spaces.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(FOLDED).split() if text else []


@dataclass
class Plan:
    """A graph of sums. The first nodes are terms; node ``len(terms) + i`` adds nodes ``left[i]`` and ``right[i]``.

    ``levels`` are the ends of runs of nodes that only need earlier runs. ``roots`` has each query's node.
    """

    terms: list[bytes]
    left: np.ndarray
    right: np.ndarray
    levels: list[int]
    roots: np.ndarray


def shared_plan(queries: list[list[bytes]]) -> Plan:
    """Sums for ``queries`` (different terms of each), in which pairs that several queries hold are added once.

    Terms stand in order of frequency, so that frequent sets are neighbours in all queries that have them. In each
    round the neighbours that most queries share are joined first, then those left over.
    """
    frequency = Counter(term for query in queries for term in query)
    order = sorted(frequency, key=lambda term: (-frequency[term], term))
    place = {term: i for i, term in enumerate(order)}
    rows = [sorted(place[term] for term in query) for query in queries]
    left, right, levels = [], [], []
    while any(len(row) > 1 for row in rows):
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        made: dict[tuple[int, int], int] = {}
        for n, row in enumerate(rows):
            free = [True] * len(row)
            into: dict[int, int] = {}
            for i in sorted(range(len(row) - 1), key=lambda i: (-pairs[row[i], row[i + 1]], row[i])):
                if free[i] and free[i + 1]:
                    free[i] = free[i + 1] = False
                    pair = (row[i], row[i + 1])
                    if pair not in made:
                        made[pair] = len(order) + len(left)
                        left.append(pair[0])
                        right.append(pair[1])
                    into[i] = made[pair]
            rows[n] = [into.get(i, row[i]) for i in range(len(row)) if free[i] or i in into]
        levels.append(len(order) + len(left))
    return Plan(order, np.array(left, np.int64), np.array(right, np.int64), levels, np.array([row[0] for row in rows], np.int64))


def add_up(plan: Plan, sums: np.ndarray) -> np.ndarray:
    """Fill all nodes of ``sums`` (node, document) from those of the terms; returns each query's row."""
    first = start = len(plan.terms)
    for end in plan.levels:
        np.add(sums[plan.left[start - first : end - first]], sums[plan.right[start - first : end - first]], out=sums[start:end])
        start = end
    return sums[plan.roots]


def occurrences(texts: list[bytes | None], places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms in each text; then text, place and number for each term of ``places`` that a text holds."""
    found = [terms(text) for text in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    at = np.array([places.get(term, -1) for words in found for term in words], np.int64)
    keys = (np.repeat(np.arange(len(found)), sizes) * len(places) + at)[at >= 0]
    keys, times = np.unique(keys, return_counts=True)
    return sizes, keys // len(places), keys % len(places), times


class Best:
    """The highest-scored documents of each query so far; equal scores go to the smaller doc_id."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.rows = [np.empty(0, np.int64)] * 3
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n = 0
        self.least, self.last = np.zeros(queries, np.int64), np.full(queries, -1, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.least[:, None]
        query, doc = np.nonzero((scores > least) | ((scores == least) & (ids < self.last[:, None])))
        self.waiting.append((query, scores[query, doc], ids[doc]))
        self.n += len(query)
        if self.n > SUMS // 4:
            self.cut()

    def cut(self) -> None:
        query, score, doc = (np.concatenate(parts) for parts in zip(self.rows, *self.waiting))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.size
        full = rank == self.size - 1
        self.least[query[full]], self.last[query[full]] = score[full], doc[full]
        self.rows, self.waiting, self.n = [query[kept], score[kept], doc[kept]], [], 0


def _statistics(docs: DataFrame, places: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and for each term of ``places`` the documents that hold it."""
    n = len(places)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n + 2, np.int64)
        for batch in byte_slices(batches, "text", BATCH_BYTES):
            sizes, _, place, _ = occurrences(batch.column("text").to_pylist(), places)
            counts[:n] += np.bincount(place, minlength=n)
            counts[n:] += (np.count_nonzero(sizes), sizes.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 2)), pa.array(counts)], ["place", "n"])

    found = docs.select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n + 2, np.int64)
    counts[found["place"]] = found["n"]
    return int(counts[n]), int(counts[n + 1]), counts[:n]


def _ranked_block(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], best: int) -> DataFrame:
    plan = shared_plan([found for _, found in items])
    names = pa.array([item_id for item_id, _ in items], pa.int64())
    places = {term: i for i, term in enumerate(plan.terms)}
    n_docs, n_terms, holding = _statistics(docs, places)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    nodes = len(plan.terms) + len(plan.left)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Best(len(items), best)
        width = max(1, SUMS // nodes)
        sums = np.zeros((nodes, width), np.int64)
        for batch in byte_slices(batches, "text", BATCH_BYTES):
            sizes, text, place, times = occurrences(batch.column("text").to_pylist(), places)
            length = 50 + 50 * sizes * n_docs // max(n_terms, 1)
            parts = weights[place] * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for start in range(0, len(ids), width):
                here = slice(*np.searchsorted(text, (start, start + width)))
                sums[: len(places)] = 0
                sums[place[here], text[here] - start] = parts[here]
                found.add(add_up(plan, sums)[:, : len(ids) - start], ids[start : start + width])
        found.cut()
        query, score, doc = found.rows
        doc = pa.array(doc, mask=doc == NO_ID)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(query)), doc, pa.array(score)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(scored, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` highest-scored rows of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id, score. Equal scores go by doc_id, a missing one last. Scores weigh a term by its rarity
    and level off with its repeats, earlier in short texts; all but the logarithm is whole-number arithmetic. Only scores
    above 0 count, so items without a term, or with terms that no document holds, give no rows, nor do null
    texts. Rows of ``items`` with one id form one item with the terms of all of them. Repeated rows of ``docs`` are ranked one by one.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", BATCH_BYTES):
            found = [sorted(set(terms(text))) for text in batch.column("text").to_pylist()]
            ids = batch.column("item_id").take(pa.array(np.repeat(np.arange(len(found)), [len(words) for words in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array([word for words in found for word in words], pa.binary())], ["item_id", "term"])

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    held = stored(texts.mapInArrow(split, "item_id long, term binary").distinct(), "queries")
    blocks = held.count() // block_terms + 1
    held = held.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        queries = held.where(F.col("block") == block).groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
        rows = [(row.item_id, [bytes(term) for term in row.terms]) for row in queries.collect()]
        if rows:
            found = found.union(stored(_ranked_block(docs, rows, best), "ranked"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to find benchmark text in a training corpus."""
    return ranked_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
