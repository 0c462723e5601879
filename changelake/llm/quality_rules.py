"""Judge documents by rules that vote, weighted by how reliable they prove on the corpus.

Instead of rejecting a document as soon as one rule fails, each rule votes for or
against it or abstains. The rules' accuracies are estimated from how they agree over the
whole corpus (see votes.py), and a document stays when it is probably good.
Two plain failures reject outright: under 50 words, or over half of the words in
repeated three-word windows.

Everything that touches a document is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import ALL, BLANKS, documents, has_word, stored, windows, words
from changelake.llm.votes import count_votes, fit_votes

SYMBOLS = "#*$%&|<>"
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
CAPITALS = "".join(map(chr, range(65, 91)))
MIN_WORDS = 50
KEEP_PROBABILITY = 0.5


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and words.

    n_repeat_words counts the words within three-word windows that occur twice or more in
    the text. A null or blank text has zeros. Each step below is used more than once by the next,
    so Spark evaluates it once for a row.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n", -1), has_word)
    rows = docs.select(
        F.col(key),
        _without(t, BLANKS).alias("word_chars"),
        (F.length(t) - _without(t, SYMBOLS)).alias("n_symbols"),
        (F.length(t) - _without(t, CAPITALS)).alias("n_capitals"),
        (F.length(t) - _without(t, MARKS)).alias("n_marks"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        words(t).alias("__words"),
    )
    rows = rows.withColumns({"n_words": F.size("__words"), "__hash": F.transform("__words", lambda w: F.xxhash64(w))})
    # Equal windows become neighbours, so those that repeat show without comparing all pairs.
    rows = rows.withColumn("__sorted", F.sort_array(F.transform(windows("__hash", 3), lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    same = F.zip_with("__sorted", F.slice("__sorted", 2, ALL), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    starts = F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull())))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    rows = rows.withColumn("n_repeat_words", F.size(covered)).withColumn("n_distinct", F.size(F.array_distinct("__hash"))).drop("__words", "__hash", "__sorted")
    return rows.select(key, *[F.col(c).cast("bigint") for c in rows.columns if c != key])


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, as votes on the measures of a document. Each fault shows to more than one of them."""
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    mean = F.col("word_chars") / n
    return {
        "vote_word_size": _vote((mean < 2.5) | (mean > 14), mean.between(3.5, 10)),
        "vote_symbols": _vote(F.col("n_symbols") > 0.1 * n, F.col("n_symbols") <= 0.01 * n),
        "vote_marks": _vote(F.col("n_marks") > 0.11 * chars, F.col("n_marks") < 0.05 * chars),
        "vote_capitals": _vote(F.col("n_capitals") > 0.3 * chars, F.col("n_capitals") < 0.1 * chars),
        "vote_lines": _vote(F.col("n_dup_lines") > 0.03 * n, F.col("n_dup_lines") <= 0.005 * n),
        "vote_repeats": _vote(F.col("n_repeat_words") > 0.4 * n, F.col("n_repeat_words") < 0.15 * n),
        "vote_variety": _vote(F.col("n_distinct") < 0.2 * n, F.col("n_distinct") > 0.35 * n),
    }


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures of every row with base_failed, the probability of being good, and kept.

    Rows are judged independently, repeated ones alike; no rows give no rows.
    """
    votes = rule_votes()
    rows = stored(text_measures(docs, key, text).withColumns(votes), "quality-measures")
    model = fit_votes(count_votes(rows, list(votes)), len(votes))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "quality": model.probability([F.col(v) for v in votes])})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_PROBABILITY))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind each verdict."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judge_documents(documents(spark, data_dir)).select("doc_id", *columns)
