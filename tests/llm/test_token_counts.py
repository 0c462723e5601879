"""Token counts against whole texts encoded by the tokenizer's own library."""

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from changelake.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_tokens, library_lengths, stretches


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_equal_whole_texts(tokenizer_json, library):
    rng = random.Random(3)
    # Every character that Python or Unicode takes for white space, and parts that a tokenizer treats specially.
    spaces = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    parts = [*spaces, " ", " ", "  ", "\n", "the", " the", "'s", "'", "ll", "12", "½", "Ⅷ", "٣", "é", "中文", "。", "!", "\x00", "​", "᠎"]
    parts += ["\U0001f600", "<|endoftext|>", "<|endo", "ftext|>", "é", "Hello", "́"]
    counter = TokenCounter(library_lengths(tokenizer_json))
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]
    assert counter.count(texts) == [library(text) for text in texts]
    long = ["ab1" * 9000, "中文。" * 9000, "x" * 20_000, "!" * 9000, " " * 9000, "one two\n " * 9000, "<|endoftext|>" * 900, "it's12's" * 900]
    assert [sum(counter.count([part])[0] for part in stretches(text, 1000)) for text in long] == [library(text) for text in long]
    assert all("".join(stretches(text, 1000)) == text for text in long)


def test_rows(spark, tokenizer_json, library):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (3, "", "y"), (None, "é", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = count_tokens(docs, tokenizer_json).collect()
    assert [tuple(r) for r in found] == [(i, len((t or "").encode()), library(t or "")) for i, t, _ in rows]
    assert count_tokens(docs.limit(0), tokenizer_json).collect() == []
