"""Nearest neighbours against comparing all vectors."""

import numpy as np
from pyspark.sql import functions as F

from changelake.llm.neighbours import nearest


def brute(rows, asked, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    unit = x / np.sqrt((x * x).sum(axis=1))[:, None]
    out = {}
    for i in asked:
        score = unit @ unit[ids == i][0]
        order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def test_recall_on_the_vector_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and None not in r.embedding]
    want = brute(rows, [i for i, _ in rows if i % 50 == 0])
    got = {}
    for r in nearest(table, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_ties_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(1, 9)] + [(50, [2.0, 4.0]), (60, [2.0, -1.0]), (61, None), (62, [0.0, 0.0]), (63, [nan, 1.0]), (64, [1.0, None]), (65, [inf, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(50, n, n) for n in range(1, 6)]
    few = nearest(table.where("vec_id >= 50"), F.col("id") % 50 == 0).collect()
    assert [(r.vec_id, abs(r.score) < 1e-12) for r in few] == [(60, True)]
    assert nearest(table.limit(0), F.col("id") % 50 == 0).count() == 0
