"""Spelling variants against a comparison of all pairs of words."""

import re
import zlib
from collections import Counter

from changelake.llm.spelling import counted_words, variant_groups


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_counts(rows) -> dict[str, int]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    around = {w: sorted((-counts[v], v) for v in counts if near(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 2 * counts[w] else None for w, v in around.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(around[w]), counts[form[w]] if form[w] else None))
    return rows


def test_variants_equal_comparison_of_all_pairs(spark):
    # Made-up texts: a few words and their slips, in different numbers, with capitals, accents and long runs.
    texts = [
        "letter letters lettter leter LETTER lettre better bitter butter, batter " * 3,
        "letter letter letter letters better aaaaa aaaaaa aaaaaaa baaaa aaaab " * 4,
        "école écoles ECOLE ÉCOLE Écoles ÿÿÿÿÿ ÿÿÿÿÿÿ ×÷×÷× " * 5,
        None,
        "",
        "abcde abcdf abcef zbcde abcdee abbcde ab12cde " * 3,
        "word" * 60 + " " + "word" * 60 + "s " + "word" * 30 + "x" + "word" * 30,
    ]
    rows = [(i, texts[i % len(texts)]) for i in range(260)]
    counts = plain_counts(rows)
    found = counted_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.word, r.n) for r in found.collect()} == set(counts.items())
    groups = variant_groups(found).collect()
    assert len(groups) == len(counts)
    assert {tuple(r) for r in groups} == plain_groups(counts)


def test_variants_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = plain_counts([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert {tuple(r) for r in variant_groups(counted_words(docs)).collect()} == plain_groups(counts)


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert variant_groups(counted_words(empty)).collect() == []
    blank = spark.createDataFrame([(1, None), (None, " 12 "), (2, "once upon")], "doc_id long, text string")
    assert variant_groups(counted_words(blank)).collect() == []
