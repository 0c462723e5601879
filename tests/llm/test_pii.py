"""Personal-data spans against plain Python patterns, on texts made up for the test."""

import hashlib
import random
import re

from changelake.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def base_spans(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = pii.find_spans(docs).collect()
    return {r.doc_id: [(s.start, s.order, s.kind, s.end) for s in r.spans if s.kind in pii.BASE_KINDS] for r in rows}


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["1.2.3.4", "256.1.1.1", "4539 1488 0343 6467", "4539148803436467", "+1 (269) 555-3296", "a.b@c.de", "x@y..z", "@", ".", "-", " ",
             "_", "é", "😀", "0", "12", "777", "+", "(", "a", "b.c", "\n", "0000000001.2.3.4", "a@b.c_d@e.f", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    texts += [None, "", " ", "1 " * 5000, "a" * 50000, "a." * 20000 + "@b.c", "a@" + "b." * 20000, "1." * 20000, "9" * 30000]
    got = base_spans(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == expected(t), repr(t)[:200]


def test_checksums_and_context_add_kinds(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "ssn 123-45-6789 here", "part 123-45-6789 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_spans(docs).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["id_number"], 3: []}


def test_digest_columns(spark, tmp_path):
    docs = spark.createDataFrame([(1, "mail a@b.cd"), (2, None), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pii.document_spans(spark, str(tmp_path)).collect()}
    assert rows[1].spans == "email:5:11" and rows[1].n_email == 1
    assert rows[1].base_sha256 == hashlib.sha256(b"email:5:11").hexdigest()
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_rows(spark):
    assert pii.find_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
