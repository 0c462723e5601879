"""Remove long passages that an earlier document already holds, to the byte.

Texts are parsed prefix-free. A rolling hash over every 20 bytes picks triggers: within each window
of ``LENGTH`` bytes the 20 bytes with the smallest hash. Where a window's trigger lies depends on the window
alone, so equal passages are cut alike wherever they stand. The windows around one trigger form a
phrase. Highly repetitive text has few different phrases, and these are what is
compared across the corpus:

1. A phrase that an earlier document holds whole is repeated, with all of its windows.
2. Of a phrase whose trigger also stands in other surroundings, only a part may be repeated. The suffixes
   of such phrases are compared one by one, to the depth of a window. Equal suffixes to that depth are
   neighbours in the suffix order, so sorting them by hash finds the same groups as the order itself.

Hashes travel between tasks as packed arrays, and each task first settles what its own documents show,
so a passage that is in very many documents reaches the others once for each task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 50
TRIGGER = 20
#: Longer texts are hashed in stretches of this many bytes, which overlap by a window.
STRETCH = 1 << 20
#: Bytes of text behind one group of packed hashes, about.
GROUP_BYTES = 16 << 20
#: Stands for a missing doc_id, behind all others.
NO_ID = 2**63 - 1
WHOLE, PART = 0, 1
PACKED = "bucket int, settled boolean, a binary, b binary, doc binary"
MARKS = "doc_id long, kind int, key long"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Rolling:
    """Hashes of any stretch of bytes from running sums, as a polynomial over random values of the bytes."""

    def __init__(self, seed: int, base: int):
        self.values = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        powers = lambda x: np.concatenate([[np.uint64(1)], np.cumprod(np.full(STRETCH + LENGTH, x, np.uint64))])
        self.up, self.down = powers(np.uint64(base)), powers(np.uint64(pow(base, -1, 2**64)))

    def sums(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * self.up[: len(codes)], out=out[1:])
        return out


class Parser:
    def __init__(self) -> None:
        self.one, self.two = Rolling(1, 0x9E3779B97F4A7C15), Rolling(2, 0xD6E8FEB86659FD93)

    def stretches(self, raw: bytes) -> Iterator[tuple[int, np.ndarray]]:
        codes = np.frombuffer(raw, np.uint8)
        for start in range(0, len(codes) - LENGTH + 1, STRETCH):
            yield start, codes[start : start + STRETCH + LENGTH - 1]

    def phrases(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """First window, last window and two hashes of each phrase; the upper 48 bits of the first are its trigger's."""
        s, t = self.one.sums(codes), self.two.sums(codes)
        hashes = mix((s[TRIGGER:] - s[:-TRIGGER]) * self.one.down[: len(codes) - TRIGGER + 1])
        low = np.uint64((1 << 24) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # of equals the first
        window, span = LENGTH - TRIGGER + 1, 1
        while 2 * span <= window:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < window:
            least = np.minimum(least[: span - window], least[window - span :])
        at = (least & low).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        last = np.concatenate([first[1:] - 1, [len(at) - 1]])
        at = at[first]
        place = (at - first).astype(np.uint64)
        a = mix((s[last + LENGTH] - s[first]) * self.one.down[first] + place)
        b = mix((t[last + LENGTH] - t[first]) * self.two.down[first] + place)
        return first, last, (hashes[at] & ~np.uint64(0xFFFF)) | (a >> np.uint64(48)), (b >> np.uint64(32)).astype(np.uint32)

    def suffixes(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of the window from each of ``starts``."""
        found = []
        for rolling in (self.one, self.two):
            s = rolling.sums(codes)
            found.append(mix((s[starts + LENGTH] - s[starts]) * rolling.down[starts]))
        return found[0], (found[1] >> np.uint64(32)).astype(np.uint32)


def key_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a + b.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _firsts(a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by hash and document; the groups of equal hashes in it; and which rows are in a later document."""
    order = np.lexsort((doc, b, a))
    a, b, doc = a[order], b[order], doc[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    starts = np.flatnonzero(new)
    return order, new, doc > np.repeat(doc[starts], np.diff(np.append(starts, len(a))))


def pack(found: list[tuple[np.ndarray, np.ndarray, int]], buckets: int, turn: int) -> Iterator[tuple]:
    """Rows of PACKED: repeats within ``found`` (a, b, doc) as settled, and the first document of each hash by bucket."""
    if not found:
        return
    a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    doc = np.repeat(np.array([f[2] for f in found], np.int64), [len(f[0]) for f in found])
    order, new, later = _firsts(a, b, doc)
    a, b, doc = a[order], b[order], doc[order]
    if later.any():
        yield turn % buckets, True, a[later].tobytes(), b[later].tobytes(), doc[later].tobytes()
    a, b, doc = a[new], b[new], doc[new]
    bucket = ((a >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((doc, bucket))
    a, b, doc, bucket = a[order], b[order], doc[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        if hi > lo:
            yield int(bucket[lo]), False, a[lo:hi].tobytes(), b[lo:hi].tobytes(), doc[lo:hi].tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["bucket", "settled", "a", "b", "doc"])


def settle(packed: DataFrame, parts: bool) -> DataFrame:
    """Rows of MARKS: hashes that an earlier document has (WHOLE); with ``parts`` also phrases whose trigger has others (PART)."""

    def one(table: pa.Table) -> pa.Table:
        flags = table.column("settled").to_pylist()
        read = lambda name, kind, want: np.concatenate(
            [np.frombuffer(x.as_buffer(), kind) for x, f in zip(table.column(name), flags, strict=True) if f == want] or [np.empty(0, kind)]
        )
        done = [read(n, t, True) for n, t in (("a", np.uint64), ("b", np.uint32), ("doc", np.int64))]
        a, b, doc = (read(n, t, False) for n, t in (("a", np.uint64), ("b", np.uint32), ("doc", np.int64)))
        order, new, later = _firsts(a, b, doc)
        a, b, doc = a[order], b[order], doc[order]
        keys, docs, kinds = [key_of(*done[:2]), key_of(a[later], b[later])], [done[2], doc[later]], [WHOLE, WHOLE]
        if parts and len(a):
            trigger = a >> np.uint64(16)
            starts = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
            several = np.repeat(np.add.reduceat(new.astype(np.int64), starts) > 1, np.diff(np.append(starts, len(a))))
            some = several & ~later
            keys, docs, kinds = [*keys, key_of(a[some], b[some])], [*docs, doc[some]], [*kinds, PART]
        kind = np.repeat(np.array(kinds, np.int32), [len(k) for k in keys])
        return pa.table({"doc_id": np.concatenate(docs), "kind": kind, "key": np.concatenate(keys)})

    return packed.groupBy("bucket").applyInArrow(one, MARKS)


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the keys that each document has among ``marks``."""
    keys = marks.groupBy(F.col("doc_id").alias("__of")).agg(F.collect_list("key").alias("keys"))
    return docs.join(keys.hint("shuffle_hash"), F.col("doc_id") == F.col("__of"), "left").drop("__of")


def _keys(cell: pa.Scalar) -> np.ndarray:
    return cell.values.to_numpy() if cell.is_valid else np.empty(0, np.int64)


def _raw(cell: pa.Scalar) -> bytes:
    return cell.as_buffer().to_pybytes() if cell.is_valid else b""


def drop_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` is the UTF-8 text without every byte that lies in LENGTH bytes which also start in a document
    with a smaller doc_id. Repeats are judged on the whole input. n_spans counts the removed runs.
    A null text counts as empty. Rows with the same doc_id are not compared with each other.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(12, size // GROUP_BYTES)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for turn, batch in enumerate(batches):
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found += [(*parser.phrases(codes)[2:], doc) for _, codes in parser.stretches(_raw(text))]
            yield _batch(list(pack(found, buckets, turn + (found[0][2] if found else 0))))

    marks = stored(settle(docs.mapInArrow(parse, PACKED), parts=True), "phrase-marks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for turn, batch in enumerate(batches):
            found = []
            for doc, text, keys in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                wanted = _keys(keys)
                for _, codes in parser.stretches(_raw(text)) if len(wanted) else ():
                    first, last, a, b = parser.phrases(codes)
                    some = np.isin(key_of(a, b), wanted)
                    if some.any():
                        found.append((*parser.suffixes(codes, _runs(first[some], last[some])), doc))
            yield _batch(list(pack(found, buckets, turn + (found[0][2] if found else 0))))

    parts = _with_marks(docs, marks.where(F.col("kind") == PART))
    # Not stored: within one plan, Spark moves the texts to their marks once and reads them there twice.
    suffixes = settle(parts.mapInArrow(compare, PACKED), parts=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for batch in batches:
            rows = [_cut(parser, _raw(text), _keys(keys)) for text, keys in zip(batch.column(1), batch.column(2), strict=True)]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeated = _with_marks(docs, marks.where(F.col("kind") == WHOLE).union(suffixes))
    found = repeated.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _runs(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``."""
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _cut(parser: Parser, raw: bytes, keys: np.ndarray) -> tuple[int, int, int, bytes]:
    if not len(keys):
        return len(raw), 0, 0, raw
    edges = np.zeros(len(raw) + 1, np.int64)  # +1 where a repeated window starts, -1 after its end
    for start, codes in parser.stretches(raw):
        first, last, a, b = parser.phrases(codes)
        whole = np.isin(key_of(a, b), keys)
        rest = _runs(first[~whole], last[~whole])
        single = rest[np.isin(key_of(*parser.suffixes(codes, rest)), keys)]
        np.add.at(edges, start + np.concatenate([first[whole], single]), 1)
        np.add.at(edges, start + np.concatenate([last[whole], single]) + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
    return len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, and a digest of what is left."""
    cut = drop_repeats(documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
