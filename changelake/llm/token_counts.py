"""Count the tokens of texts without keeping the tokens.

Texts are handled in batches of about equal bytes, and long ones in stretches. They are split before white space that
follows another character: the byte-level tokenizer never joins a token across such a place, so the
counts of the pieces add up to the text's. Most pieces are words seen before, whose counts each task
remembers. The new ones of a batch go to the tokenizer together, and only their lengths come back.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import byte_slices, documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that a model takes in at once.
LIMIT = 1024
#: Bytes, or characters of a long text, handled at a time.
BATCH = 4 << 20
#: Pieces that a task remembers, and the length up to which it does.
REMEMBERED, SHORT = 400_000, 64

# White space as Unicode has it; Python's own class adds four control characters.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECE = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")
GAP = re.compile(f"(?<={OTHER})(?={SPACE})")
#: A run without white space can be split where a letter and a digit meet, or an ideograph and a full stop.
INNER_GAP = re.compile("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[一-鿿])(?=[、。！，？])")


def stretches(text: str, size: int = BATCH) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, split where no token can lie across."""
    start = 0
    while len(text) - start > size:
        gap = GAP.search(text, start + size)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


class TokenCounter:
    """Counts tokens with ``lengths``, a function from pieces of text to their numbers of tokens."""

    def __init__(self, lengths: Callable[[list[str]], list[int]]):
        self.lengths = lengths
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        pieces = [PIECE.findall(text) for text in texts]
        new = set().union(*pieces).difference(self.known)
        long = {piece: INNER_GAP.split(piece) for piece in new if len(piece) > SHORT}
        parts = list(new.difference(long).union(*long.values()))
        known = self.known
        known.update(zip(parts, self.lengths(parts)))
        known.update({piece: sum(map(known.__getitem__, inner)) for piece, inner in long.items()})
        counts = [sum(map(known.__getitem__, found)) for found in pieces]
        for piece in [*long, *(part for part in parts if len(part) > SHORT)]:
            known.pop(piece, None)
        if len(known) > REMEMBERED:  # words met first are the frequent ones
            self.known = dict(islice(known.items(), REMEMBERED // 2))
        return counts


def library_lengths(tokenizer_json: str) -> Callable[[list[str]], list[int]]:
    """The number of tokens that the tokenizer's library gives each text, without added, cut or padded ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_bytes, n_tokens: sizes of each whole text in UTF-8 bytes and in tokens.

    A null or empty text has none of both. Every row gives a row, repeated ones too. The string of a special
    token inside a text counts as that token, which is the library's default.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(library_lengths(tokenizer_json))
        for batch in byte_slices(batches, "text", BATCH):
            texts = batch.column("text").to_pylist()
            if len(texts) == 1:
                counts = [sum(counter.count([part])[0] for part in stretches(texts[0] or ""))]
            else:
                counts = counter.count([text or "" for text in texts])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for a model to take in at once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        counts = count_tokens(documents(spark, data_dir), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
