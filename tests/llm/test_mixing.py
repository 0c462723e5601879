"""Source targets against a plain loop, and the copies that systematic sampling takes."""

import random

from changelake.llm.mixing import Mix, mix_sources, mixed_documents

SCHEMA = "doc_id long, source string, text string, rank int"


def plain_targets(sizes, weights=(5, 2, 1), budget=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = budget * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


def rows_of(spark):
    rng = random.Random(3)
    names = ["a", "B", "é", None, "zz", "hot", "😀"]
    rows = [(i, rng.choice(names + ["hot"] * 5), "w " * rng.randint(0, 200), i) for i in range(4000)]
    rows += [(5000, "tiny", "one", 0), (5001, "blank", " \n", 0), (5002, "blank", None, 0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_copies_and_totals(spark):
    rows, docs = rows_of(spark)
    sizes = {}
    for _, s, t, _ in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = plain_targets(sizes)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    taken = {}
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= min(2, int(rate) + 1)
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for s in sizes:
        if s not in ("tiny", "blank"):
            assert abs(taken[s] - want[s]) <= 0.01 * want[s] + 5, s
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in got}


def test_mixed_documents_repeat_rows(spark):
    _, docs = rows_of(spark)
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {k: n for k, n in copies.items() if n}


def test_no_rows_and_other_weights(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, None, "a b", 0), (1, None, "a b", 0)], SCHEMA)
    assert [r.copies for r in mix_sources(one, mix=Mix(weights=(1,), budget=2)).collect()] == [2, 2]
