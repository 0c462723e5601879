"""Delete runs of lines that the corpus already holds.

A run counts as repeated when it holds at least ``min_words`` words and the same lines stand
together at an earlier place. The earlier place keeps them, later copies go.

Runs are named by prefix doubling over the documents' line hashes, as in building a suffix array:
names of single lines give names of pairs, these of four lines and so on, and any run
is named by the two doubled names that cover it. Places whose runs have equal names are one
interval of the suffix order, with the run as their common prefix. Three kinds of run are looked up:
single lines with enough words, and the shortest run of several lines with enough words that starts
at a line or ends there. Together they cover every longer repeated run: where too few words
follow a line for a run to start there, the run that ends with the last line reaches back over it. Runs
of several lines also cover the lines without words in between.
Names are hashes, so each round needs no global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.common import documents, has_word, stored, words

MIN_WORDS = 10


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The runs to look up, each once: first line and its place, length, names and last line."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).where(has_word(F.col("line")))
    named = F.struct(
        F.xxhash64("line").alias("a0"), F.xxhash64(F.lit(1), "line").alias("b0"), F.size(words(F.col("line"))).alias("n_words")
    )
    lines = lines.select("doc_id", "line_no", named.alias("of")).repartition("doc_id")
    lines = lines.groupBy("doc_id", "line_no").agg(F.min("of").alias("of")).select("doc_id", "line_no", "of.*")
    along = Window.partitionBy("doc_id").orderBy("line_no")
    ahead = lambda column, n: F.lead(column, n).over(along) if n else F.col(column)
    lines = lines.withColumn("place", F.row_number().over(along))
    # A line with words has one at least, so a run of several never needs more lines than this.
    most = max(2, min_words)
    level, width = 0, 1
    while 2 * width <= most:
        lines = lines.withColumns({f"{x}{level + 1}": F.xxhash64(f"{x}{level}", ahead(f"{x}{level}", width)) for x in "ab"})
        level, width = level + 1, 2 * width
    onward = back = F.lit(None)
    after = before = F.col("n_words")
    for n in range(2, most + 1):
        after, before = after + ahead("n_words", n - 1), before + ahead("n_words", 1 - n)
        onward = F.coalesce(onward, F.when(after >= min_words, n))
        # 0: the run is also the shortest from its first line.
        new = F.when(before - F.col("n_words") >= min_words, n).otherwise(0) if n > 2 else F.lit(0)
        back = F.coalesce(back, F.when(before >= min_words, new))
    lines = lines.withColumns({"onward": onward, "back": back})

    def run(n: int, start: int) -> Column:
        """The run of ``n`` lines from the one ``start`` lines ahead."""
        k = n.bit_length() - 1
        name = lambda x: F.xxhash64(F.lit(n), ahead(f"{x}{k}", start), ahead(f"{x}{k}", start + n - (1 << k)))
        return F.struct(
            ahead("line_no", start).alias("line_no"), (F.col("place") + start).alias("place"), F.lit(n).alias("length"),
            name("a").alias("run_a"), name("b").alias("run_b"), ahead("line_no", start + n - 1).alias("last_line"),
        )

    several = range(2, most + 1)
    found = [
        F.when(F.col("n_words") >= min_words, run(1, 0)),
        F.coalesce(*[F.when(F.col("onward") == n, run(n, 0)) for n in several]),
        F.coalesce(*[F.when(F.col("back") == n, run(n, 1 - n)) for n in several]),
    ]
    runs = lines.select("doc_id", F.array_compact(F.array(*found)).alias("runs"))
    return runs.select("doc_id", F.explode("runs").alias("run")).select("doc_id", "run.*")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, lines): the numbers, from 0, of the lines to delete; only documents with any."""
    runs = stored(_runs(docs, min_words), "line-runs")
    place = F.struct("doc_id", "place")
    first = runs.groupBy("run_a", "run_b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = stored(first.where("copies > 1").drop("copies"), "repeated-runs")
    # A copy that overlaps the first one would eat into it.
    apart = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("place") >= F.col("first.place") + F.col("length"))
    copies = runs.join(first, ["run_a", "run_b"]).where((place > F.col("first")) & apart)
    gone = copies.select("doc_id", F.explode(F.sequence("line_no", "last_line")).alias("line"))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text``; ``removed`` names a column for their number.

    Places are ordered by doc_id and line. Lines without a word never start a run, but go when a
    deleted run encloses them. A null text stays null; one that loses all its lines becomes empty.
    Rows that share a doc_id are taken for copies of one document and lose the same lines.
    """
    gone = repeated_lines(docs.select("doc_id", "text"), min_words).select(F.col("doc_id").alias("__of"), F.col("lines").alias("__lines"))
    rows = docs.join(gone.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__of")), "left")
    # One character for each line up to the last deleted one: 1 deletes it.
    before = F.concat(F.array(F.lit(-1)), "__lines")
    step = lambda line, last: F.when(line.isNull(), "").otherwise(F.concat(F.repeat(F.lit("0"), line - last - 1), F.lit("1")))
    marks = F.split(F.array_join(F.zip_with("__lines", before, step), ""), "")
    left = F.filter(F.zip_with(F.split("text", "\n", -1), marks, lambda x, m: F.when(F.coalesce(m, F.lit("0")) != "1", x)), lambda x: x.isNotNull())
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != removed]
    return rows.select(*columns, *([F.coalesce(F.size("__lines"), F.lit(0)).cast("bigint").alias(removed)] if removed else []))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier place already holds."""
    return drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"), removed="n_removed_lines")
