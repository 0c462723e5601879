"""Ranked search against scores computed for each document and item by itself."""

import math
import random
import re
from collections import Counter

import numpy as np

from changelake.llm import search
from changelake.llm.search import add_up, ranked_documents, shared_plan


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in found]


def plain_ranks(docs, items, best):
    held = [(i, Counter(plain_terms(text))) for i, text in docs]
    n_docs = sum(1 for _, tf in held if tf)
    total = sum(sum(tf.values()) for _, tf in held)
    df = Counter(term for _, tf in held for term in tf)
    rows = []
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(plain_terms(text))
    for item, wanted in asked.items():
        scores = []
        for i, tf in held:
            m = 50 + 50 * sum(tf.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in wanted if tf[t])
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, n, i, -score) for n, (score, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


def test_shared_sums_equal_plain_sums():
    rng = random.Random(1)
    queries = [[b"%d" % t for t in rng.sample(range(40), rng.randint(1, 25))] for _ in range(60)]
    queries += queries[:5]
    plan = shared_plan(queries)
    # Sharing needs fewer additions than adding each query's terms up by itself.
    assert len(plan.left) < sum(len(query) - 1 for query in queries)
    sums = np.zeros((len(plan.terms) + len(plan.left), 3), np.int64)
    sums[: len(plan.terms)] = np.random.default_rng(2).integers(0, 1000, (len(plan.terms), 3))
    value = dict(zip(plan.terms, sums.copy()))
    assert add_up(plan, sums).tolist() == [sum(value[t] for t in query).tolist() for query in queries]


def test_ranks_equal_plain_scores(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(30)] + ["The", "the", "É", "é", "x_y", "中文", "a-b", "10"]
    docs = [(n, " ".join(rng.choice(words[: rng.randint(2, 38)]) for _ in range(rng.randint(0, 60)))) for n in range(400)]
    docs += [(1000 + n, "the same words again w1 w2") for n in range(90)]
    docs += [(7, "w1 w2"), (7, "w1 w2"), (None, "w1 w2 w3"), (None, "w1 w2 w3"), (2000, None), (2001, " .,; "), (2002, "w29 " * 5000)]
    rng.shuffle(docs)
    items = [(n, " ".join(rng.sample(words, rng.randint(1, 12)))) for n in range(25)]
    items += [(50, None), (51, ""), (52, "unheard"), (None, "w1 w3"), (3, "w5 w6 w7"), (4, items[4][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranks(docs, items, 10)
    assert sorted(map(tuple, ranked_documents(table, asked, 10).collect()), key=str) == want
    # In several blocks of items.
    assert sorted(map(tuple, ranked_documents(table, asked, 10, block_terms=60).collect()), key=str) == want


def test_many_ties_in_small_batches():
    found = search.Best(2, 3)
    for start in range(0, 30, 5):
        ids = np.arange(30 - start, 25 - start, -1)
        found.add(np.array([[7] * 5, [0] * 5]), ids)
        found.cut()
    assert [part.tolist() for part in found.rows] == [[0, 0, 0], [7, 7, 7], [1, 2, 3]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []
    assert ranked_documents(docs, items).count() == 1
