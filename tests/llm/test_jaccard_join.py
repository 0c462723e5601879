"""Groups of similar documents against comparing all pairs, on texts that the test builds."""

import random
import re

import pytest

from changelake.llm.jaccard_join import Similar, first_of_each_group, similar_groups


def plain(docs, like):
    sets = {}
    for key, text in docs:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[key] = {tuple(w[i : i + like.words]) for i in range(max(1, len(w) - like.words + 1))} if w else set()
    first = {k: k for k in sets}

    def find(k):
        while first[k] != k:
            k = first[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= like.percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                first[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [rng.choice(["new%d" % rng.randrange(99999), "the"])] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("like", [Similar(3, 90), Similar(5, 80)])
def test_equals_all_pairs(spark, like):
    rng = random.Random(like.words)
    docs, line = [], "a line that very many of the documents begin with for no reason"
    for size in (4, 8, 11, 12, 20, 22, 24, 40, 150, 400):
        for _ in range(3):
            base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(30)) for _ in range(size)]
            docs += [edited(rng, base, rng.randint(0, 1 + size // 12)) for _ in range(14)]
    docs += [line + "\n" + " ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(60)]
    docs += [None, "", " \n", "one", "One", "one two", "long words " * 4000, "x" * 50000]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    df = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, n int")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df, like).collect()} == plain(docs, like)


@pytest.mark.parametrize("like", [Similar(3, 90), Similar(5, 80)])
def test_lone_pairs_across_the_border_of_light_and_heavy_sets(spark, like):
    docs = []
    for pair in range(40):
        for less, more in ((1, 0), (1, 1), (2, 0)):
            text = [f"w{len(docs)}x{i}" for i in range(like.heavy + more + like.words - 1)]
            docs += [" ".join(text[: like.heavy - less + like.words - 1]), " ".join(text)]
    docs = list(enumerate(docs))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df, like).collect()} == plain(docs, like)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "A b c"), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 0, 3)]
    assert sorted(r.doc_id for r in first_of_each_group(docs).collect()) == [1, 3]
    assert similar_groups(docs.limit(0)).count() == 0
