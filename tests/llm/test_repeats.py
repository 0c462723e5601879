"""Removed passages against a plain search for every 50 bytes, on texts that the test builds."""

import random

from changelake.llm import repeats
from changelake.llm.repeats import drop_repeats


def plain(docs):
    first = {}
    raws = {k: (t or "").encode() for k, t in docs}
    for k in sorted(raws):
        for p in range(len(raws[k]) - 49):
            first.setdefault(raws[k][p : p + 50], k)
    out = {}
    for k, raw in raws.items():
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < k:
                gone[p : p + 50] = b"\1" * 50
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out[k] = (len(raw), sum(gone), spans, bytes(c for c, g in zip(raw, gone, strict=True) if not g))
    return out


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 700)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (9, 10, 11, 12, 30, 200)] + ["ab" * 40, "x" * 60, "\n" * 49, "é" * 25]
    docs = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 6)):
            p = rng.choice(passages)
            at = rng.randrange(len(p))
            parts.append(rng.choice([word(), p, p[at:], p[:at]]))
        docs.append((i, rng.choice(["", " "]).join(parts)))
    docs += [(500, None), (501, "x" * 3000), (502, "x" * 3000), (503, docs[3][1])]
    rng.shuffle(docs)
    df = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, key int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeats(df).collect()}
    assert got == plain(docs)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab" * 50), (1, "ab" * 50), (2, "ab" * 25), (None, "ab" * 30)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in drop_repeats(docs).collect()} == {(1, 0), (2, 50), (None, 60)}
    assert drop_repeats(docs).count() == 4
    assert drop_repeats(docs.limit(0)).count() == 0
