"""Mix sources towards target weights by systematic sampling.

Every source gets a target number of words: its share by weight of a total
budget, capped at a multiple of what it holds, with the excess shared again
among the others. Within a source each document expects ``target / size`` copies.
The expected copies are summed along the source's documents in order of size,
one random offset is added, and a document is taken once for each whole number
that its stretch of the sum crosses. So a document is taken floor or ceiling of
its expected copies, never more than the cap.

Order by size makes neighbours on the sum alike, so the words taken miss the
target by about one large document at most. The offset depends only on the seed and the
source, so reruns agree, and no document is favoured: over all seeds each is
taken as often as it expects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents, positioned, stored, words


@dataclass(frozen=True)
class Mix:
    """weights: given to the sources in code-point order (null last), repeating. budget: words to
    take, as a multiple of all words. most: copies of a source at most. seed: of the offsets."""

    weights: tuple[float, ...] = (5, 2, 1)
    budget: float = 1.5
    most: float = 2
    seed: int = 7


def source_targets(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, its first document's place and its target.

    All targets are ``level * weight``, cut at the cap. Each pass raises the level by what
    the capped sources left over, until no further source is cut; only sums reach the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = positioned(totals, [F.col("source").asc_nulls_last()], "rank")
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    weight = F.element_at(weights, (F.col("rank") % len(mix.weights) + 1).cast("int"))
    ranked = stored(ranked.withColumns({"weight": weight, "cap": F.col("source_size") * float(mix.most)}), "source-weights")
    whole = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = F.col("cap") <= F.col("weight") * level
        n, held, free = ranked.agg(
            F.count_if(over), F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, max(0.0, mix.budget * whole - (held or 0)) / free
    return ranked.withColumn("target", F.least("cap", F.col("weight") * level)).drop("rank", "weight", "cap")


def mix_sources(docs: DataFrame, key: str = "doc_id", mix: Mix = Mix()) -> DataFrame:
    """For each row of ``docs`` (key, source, text): size, source_size, target and copies to take.

    A null or blank text has size 0. Rows that share a key are mixed as separate documents.
    No rows give no rows. Other columns of ``docs`` are not looked at.
    """
    sizes = docs.select(F.col(key).alias("key"), "source", F.size(words(F.col("text"))).cast("bigint").alias("size"))
    # Sorting reads its input twice; stored sizes spare it the texts.
    placed = stored(positioned(stored(sizes, "document-sizes"), [F.col("source").asc_nulls_last(), F.col("size"), F.col("key")]), "sizes")
    firsts = placed.groupBy(F.col("source").alias("of")).agg(F.min("position").alias("first"))
    targets = source_targets(placed, mix).join(firsts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("rate", rate).withColumnRenamed("source", "of"), "targets")
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    place = F.col("position") - F.col("first")

    offset = F.pmod(F.xxhash64(F.lit(mix.seed), F.coalesce("source", F.lit(""))), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor((place + 1) * F.col("rate") + offset) - F.floor(place * F.col("rate") + offset)
    return rows.select(F.col("key").alias(key), "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (columns unchanged)."""
    takes = mix_sources(docs, mix=mix).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    rows = docs.join(takes.hint("shuffle_hash").withColumnRenamed("doc_id", "__of"), F.col("doc_id").eqNullSafe(F.col("__of")))
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the standard mix takes, repeats counted."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))
