"""Text measures against plain Python, and verdicts against held-out labels."""

import random
import re
from collections import Counter

from changelake.llm.quality_rules import judge_documents, text_measures
from changelake.llm.votes import fit_votes

SPACE = " \t\n\x0b\x0c\r"


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    seen = Counter(grams)
    covered = {i + j for i, g in enumerate(grams) if seen[g] > 1 for j in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    parts = ["a", "b", "b", "é", " ", "x#", "<|>", "\n", "\n\n", "\t", " \r ", "😀"]
    texts = [None, "", " \n ", "a", "a b", "a a a", "a a a a"] + [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += ["long " * 30000, "\n".join("line %d" % (i % 7) for i in range(5000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_measures(docs).collect()}
    for i, t in enumerate(texts):
        assert got[i] == plain(t), repr(t)[:100]


def test_verdicts_match_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in judge_documents(docs).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in rows if labels[r.doc_id] == 1]
    bad = [r.kept for r in rows if labels[r.doc_id] == 0]
    assert sum(good) / len(good) >= 0.98
    assert not bad or sum(bad) / len(bad) <= 0.2


def test_odd_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert [(r.base_failed, r.kept) for r in judge_documents(docs).collect()] == [(True, False)] * 3
    assert judge_documents(docs.limit(0)).count() == 0


def test_kinds_of_fault_are_told_from_chance():
    """Rules 0 and 1 find one fault, 2 and 3 another; each now and then fires without one, or abstains."""
    rng, counts = random.Random(2), Counter()
    for _ in range(20000):
        fault = rng.choice([None] * 8 + [0, 2])
        counts[tuple(
            0 if rng.random() < 0.1 else -1 if rng.random() < (0.9 if fault is not None and k in (fault, fault + 1) else 0.01) else 1 for k in range(4)
        )] += 1
    model = fit_votes(counts, 4)
    assert model.good((1, 1, 1, 1)) > 0.95 and model.good((0, 0, 1, 1)) > 0.5
    assert max(model.good(f) for f in ((-1, -1, 1, 1), (1, 1, -1, -1), (-1, -1, 0, 0))) < 0.1
