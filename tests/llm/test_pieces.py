"""Encoding and decoding against the tokenizer's own library."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from changelake.llm.pieces import Decoder, Encoder, decode_ids, encode_texts, load_vocabulary, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path())


def texts_of(library):
    rng = random.Random(4)
    odd = [" ", "  ", "   ", "\n", "\t", "a", "é", "中", "😀", "▁", "<s>", "<0x0A>", "\x00", "ﬁ", "　", "=", "====", "0", "the", "th", ".", "�"]
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    for n in range(4000):
        yield "".join(rng.choice(odd if n % 3 == 0 else pieces) for _ in range(rng.randint(0, 12)))
    yield from ["", " ", "ab" * 20000, " " * 5000, "thing" * 3000 + " end", "=" * 5000, "x y " * 10000]


def test_encodes_and_decodes_as_the_library(library, vocabulary):
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
    for text in texts_of(library):
        want = library.encode(text, add_eos=True)
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == want, repr(text)[:200]
        assert decoder.decode(want) == library.decode(want), repr(text)[:200]


def test_decodes_any_ids_as_the_library(library, vocabulary):
    rng, decoder = random.Random(6), Decoder(vocabulary)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, vocabulary.size), 1, 2]) for _ in range(rng.randint(0, 8))]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_rows(spark, library, vocabulary):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (3, "", "y")], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert [(r.doc_id, r.ids, r.decoded) for r in rows] == [(1, library.encode("a b", add_eos=True), "a b")] * 2 + [(2, [2], ""), (3, [2], "")]
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
