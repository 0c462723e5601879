"""The stages from documents to token ids, on a small table and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline

# Column names that the stages might use themselves.
CLASHING = ["key", "of", "n", "line", "lines", "copies", "quality", "component_id", "ids", "decoded", "hash", "position"]


def test_stages_keep_their_columns_and_drop_copies(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf0001)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        assert name == "source mix" or 0 < docs.count() <= before
    ids = corpus_pipeline.encode(spark, docs, sf0001)
    assert ids.where("exact").count() == ids.count() == docs.count()


def test_every_stage_takes_odd_rows(spark, sf0001):
    plain = spark.read.parquet(f"{sf0001}/documents.parquet").where("text IS NOT NULL").orderBy("doc_id").limit(40)
    blank = plain.limit(4)
    odd = [
        plain,
        plain.limit(3),
        blank.withColumns({"doc_id": F.col("doc_id") + 10_000_000, "text": F.lit(None).cast("string"), "source": F.lit(None).cast("string")}),
        blank.withColumns({"doc_id": F.col("doc_id") + 20_000_000, "text": F.lit("")}),
        blank.withColumns({"doc_id": F.col("doc_id") + 30_000_000, "text": F.lit(" \n\t\n ")}),
        blank.withColumns({"doc_id": F.lit(None).cast("bigint"), "lang": F.lit(None).cast("string")}),
        plain.limit(1).withColumns({"doc_id": F.lit(40_000_000).cast("bigint"), "text": F.repeat("text", F.lit(300))}),
    ]
    docs = odd[0]
    for more in odd[1:]:
        docs = docs.unionByName(more)
    docs = docs.withColumns({name: F.lit(name) for name in CLASHING})
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            got = stage(spark, rows, sf0001)
            assert name == "token ids" or got.columns == docs.columns, name
            found = got.collect()
            assert {r.doc_id for r in found} <= known and (rows is docs) == bool(found), name
            assert name == "token ids" or all(r[c] == c for r in found for c in CLASHING), name
