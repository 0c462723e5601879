"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and works on all rows that the one before kept.
``run`` writes every stage's result to the session's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.classifier import good_documents
from changelake.llm.common import documents, has_word, stored
from changelake.llm.jaccard_join import first_of_each_group
from changelake.llm.line_dedup import drop_repeated_lines
from changelake.llm.mixing import mixed_documents
from changelake.llm.pieces import decode_ids, encode_texts, load_vocabulary, tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    return good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; one that holds nothing else goes."""
    left = drop_repeated_lines(docs).where(has_word(F.col("text")))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares 80 percent of its five-word shingles."""
    return first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and whether decoding them gives its text again."""
    vocabulary = load_vocabulary(tokenizer_path())
    decoded = decode_ids(encode_texts(docs.select("doc_id", "source", "text"), vocabulary), vocabulary)
    exact = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
