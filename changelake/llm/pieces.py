"""Encode texts into the ids of a SentencePiece BPE model, and decode them again.

BPE merges the best-scored pair of neighbours again and again. The same result follows from
a search: take the longest piece that starts at a position, check that it can stand after the
piece before it, and go back to a shorter one where it cannot. Two pieces can stand
together exactly when merging their joined text gives these two again. Positions from which
no sequence of pieces reaches the end are marked, so none is tried twice and the work
stays linear, also for very long runs without a space.

An Aho-Corasick automaton over the pieces gives the longest one at a position. Pieces hold a space only in front, and none joins a letter to a full stop after it,
so a text falls into short parts that are encoded apart, and frequent ones only once.
"""

from __future__ import annotations

import codecs
import os
import re
import string
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words, and pairs of pieces, that a task remembers.
WORDS, PAIRS = 1 << 18, 1 << 17
#: Longer words are not remembered, which bounds the memory that remembering takes.
LONG_WORD = 64


@dataclass(frozen=True)
class Vocabulary:
    """pieces: text to (id, score) of pieces that merging can make. raw: id of each byte. end: the end id. size: number of ids.
    alone: characters that no piece joins to another. after: those that no piece joins to a letter before them."""

    pieces: dict[str, tuple[int, float]]
    raw: tuple[int, ...]
    end: int
    size: int
    alone: frozenset[str]
    after: frozenset[str]


def separate_marks(pieces: Iterable[str]) -> tuple[frozenset[str], frozenset[str]]:
    """The ASCII characters that no piece joins to another, and those that none joins to an ASCII letter before them.

    Spaces in front of a piece do not count.
    """
    pairs = {pair for piece in pieces for pair in pairwise(piece.lstrip(SPACE))}
    joined = {c for pair in pairs for c in pair}
    follow = {b for a, b in pairs if a in string.ascii_letters}
    ascii_ones = set(map(chr, range(128)))
    return frozenset(ascii_ones - joined), frozenset((ascii_ones & joined) - follow)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback that leaves texts as they are but for spaces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    raw = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("a piece holds a space after another character; words cannot be encoded apart")
    if len(raw) != 256:
        raise ValueError("the model has no byte fallback")
    return Vocabulary(pieces, tuple(raw[f"<0x{b:02X}>"] for b in range(256)), model.eos_id(), model.vocab_size(), *separate_marks(pieces))


class Codes(dict[str, bytes]):
    """The ids of each piece as 32-bit numbers; a character outside the vocabulary has those of its bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__((piece, np.int32(i).tobytes()) for piece, (i, _) in vocabulary.pieces.items())
        self.raw = vocabulary.raw

    def __missing__(self, character: str) -> bytes:
        return np.array([self.raw[b] for b in character.encode()], np.int32).tobytes()


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.codes, self.end = vocabulary.pieces, Codes(vocabulary), np.int32(vocabulary.end).tobytes()
        self.starts = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.pieces:
            self.starts.add_word(piece)
        self.starts.make_automaton()
        self.widest = max(map(len, self.pieces))
        # A class may not be empty; no text holds a lone surrogate.
        alone, after = (re.escape("".join(sorted(c))) or "\ud800" for c in (vocabulary.alone, vocabulary.after))
        joined = f"[^{SPACE}{alone}]"
        self.parts = re.compile(f"{SPACE}*+(?:{joined}*?[A-Za-z](?=[{after}])|{joined}+|[{alone}]+)|{SPACE}+")
        self.fits = lru_cache(PAIRS)(self._fits)
        self.short_word = lru_cache(WORDS)(self.word)

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored pair of neighbours, the first of equals, until none is a piece."""
        parts, pieces = list(text), self.pieces
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        """True when ``piece`` stays whole and apart after ``before`` (nothing, at the start)."""
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def longest(self, text: str, at: int) -> int:
        """The length of the longest piece from ``at`` on, or 1 for a character outside the vocabulary."""
        for last, length in self.starts.iter_long(text, at, min(len(text), at + self.widest)):
            return length if last - length + 1 == at else 1
        return 1

    def split(self, text: str) -> list[str]:
        """The pieces of a text; a character outside the vocabulary stands alone."""
        n, pieces, fits, longest = len(text), self.pieces, self.fits, self.longest
        failed, out, at = bytearray(n + 1), [], 0
        # Often the longest pieces one after another are right as they are.
        for last, length in self.starts.iter_long(text):
            piece = text[at : last + 1]
            if len(piece) != length or not fits(out[-1] if out else "", piece):
                break
            out.append(piece)
            at = last + 1
        size = longest(text, at) if at < n else 0
        while at < n:
            piece = text[at : at + size]
            if not failed[at + size] and fits(out[-1] if out else "", piece):
                out.append(piece)
                at += size
                size = longest(text, at) if at < n else 0
                continue
            size -= 1
            while size > 1 and text[at : at + size] not in pieces:
                size -= 1
            if size == 0:
                failed[at] = 1
                size = len(out.pop())
                at -= size
        return out

    def word(self, text: str) -> bytes:
        """The ids of a word as 32-bit numbers."""
        return b"".join(map(self.codes.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """All ids of a text with the end id, as 32-bit numbers."""
        if not text:
            return self.end
        found = self.parts.findall(SPACE + text.replace(" ", SPACE))
        short, word = self.short_word, self.word
        return b"".join([short(w) if len(w) <= LONG_WORD else word(w) for w in found]) + self.end


def _one_mark_a_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.bytes = [b""] * vocabulary.size
        for piece, (i, _) in vocabulary.pieces.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(vocabulary.raw):
            self.bytes[i] = bytes([b])
        self.spaced = [b.startswith(b" ") for b in self.bytes]
        self.spaced[vocabulary.raw[32]] = False
        codecs.register_error("one-mark-a-byte", _one_mark_a_byte)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts in front; broken bytes become U+FFFD each."""
        # Begin, end and unknown ids part the bytes beside them; a whole text has only its end id.
        texts, start = [], 0
        for at in [i for i, x in enumerate(ids) if not self.bytes[x]] + [len(ids)]:
            texts.append(b"".join(map(self.bytes.__getitem__, ids[start:at])).decode("utf-8", "one-mark-a-byte"))
            start = at + 1
        first = next((x for x in ids if self.bytes[x]), None)
        text = "".join(texts)
        return text[1:] if first is not None and self.spaced[first] else text


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids``, the ids of each whole text and the end id. A null text counts as empty.

    Rows are independent. A column already named like ``ids`` is replaced.
    """
    columns = [c for c in docs.columns if c != ids]
    kept = docs.select(*columns)
    schema = kept.withColumn(ids, F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            found = [encoder.encode(t.as_py() or "") for t in batch.column(columns.index(text))]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*columns, ids])

    return kept.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with ``text``, the text of each row's ids. Null ids count as none."""
    columns = [c for c in docs.columns if c != text]
    kept = docs.select(*columns)
    schema = kept.withColumn(text, F.lit("").cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            rows = batch.column(columns.index(ids))
            texts = [decoder.decode(r.values.to_numpy(zero_copy_only=False).tolist() if r.is_valid else []) for r in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*columns, text])

    return kept.mapInArrow(decode, schema)


def tokenizer_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and of the decoded text."""
    vocabulary = load_vocabulary(tokenizer_path())
    encoded = encode_texts(documents(spark, data_dir).select("doc_id", "text"), vocabulary).drop("text")
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
