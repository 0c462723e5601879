"""Line runs against a plain scan, on small documents that the test builds."""

import random

import pytest

from changelake.llm.line_dedup import drop_repeated_lines


def plain(docs, min_words):
    """doc_id to text, after deleting every run with enough words that stands at an earlier place."""
    places = []
    for key, text in sorted((k, t) for k, t in docs if t is not None):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        places += [(key, p, full, lines) for p in range(len(full))]
    first, gone = {}, {}
    for key, p, full, lines in places:
        for n in range(1, len(full) - p + 1):
            run = tuple(lines[i] for i in full[p : p + n])
            if sum(len(x.split()) for x in run) >= min_words:
                at = first.setdefault(run, (key, p))
                if at != (key, p) and (at[0] != key or p >= at[1] + n):
                    gone.setdefault(key, set()).update(range(full[p], full[p + n - 1] + 1))
    return {k: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone.get(k, ())) for k, t in docs}


@pytest.mark.parametrize("min_words", [1, 3, 10])
def test_equals_a_plain_scan(spark, min_words):
    rng = random.Random(min_words)
    lines = ["a", "b c", "d e f", "", " ", "one two three four five six seven eight nine ten eleven", "é"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "x\n" * 300), (103, "unique line\nb c\nd e f\nb c\nd e f\nb c\nd e f\nb c")]
    df = spark.createDataFrame([(k, t, 5) for k, t in docs], "doc_id long, text string, line int")
    out = drop_repeated_lines(df, min_words)
    assert out.columns == df.columns
    assert {r.doc_id: r.text for r in out.collect()} == plain(docs, min_words)


def test_a_repeated_run_goes_to_its_last_line(spark):
    run = "one two three four five six seven eight nine ten eleven\n\none two three four five six\nseven eight nine ten\n\nthe end"
    docs = spark.createDataFrame([(1, run), (2, run), (3, f"before\n{run}\nafter")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: run, 2: "", 3: "before\nafter"}


def test_copies_of_a_row_and_no_rows(spark):
    text = "one two three four five six\nseven eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()) == [(1, text), (1, text), (2, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
