"""The classifier against labels that it never saw, and on odd rows."""

import tracemalloc

from changelake.llm.classifier import TRIGRAMS, document_quality, fit, good_documents, score_documents, training_sample


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, folder).collect() if r.doc_id in labels]
    good = [r.kept for r in rows if labels[r.doc_id] == 1]
    bad = [r.kept for r in rows if labels[r.doc_id] == 0]
    assert sum(good) / len(good) >= 0.99
    assert sum(bad) / len(bad) <= 0.05


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, " \n", None), (4, "é", "c"), (4, "é", "c")], "doc_id long, text string, quality string")
    scored = {r.doc_id: r.quality for r in score_documents(docs, fit(docs)).collect()}
    assert scored[1] == scored[2] == scored[3] == 0 < scored[4]
    assert good_documents(docs).columns == docs.columns
    assert good_documents(docs.limit(0)).count() == 0


def test_copies_are_sampled_like_other_rows(spark):
    copies = spark.range(4000).selectExpr("id AS key", "concat('text ', id % 4) AS text")
    assert all(300 < training_sample(copies.where(f"key % 4 = {i}"), 0.4).count() < 500 for i in range(4))


def test_training_holds_its_matrix_once(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat('A text about number ', id, ', made up for this test.') AS text")
    tracemalloc.start()
    try:
        fit(docs)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * 1000 * TRIGRAMS * 4
    finally:
        tracemalloc.stop()
