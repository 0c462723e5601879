"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

All words of the corpus form a trie, kept as a distributed table of edges. The search moves states
(word, position, node, edits) through it by joins:

1. Two words one edit apart share at least half of the shorter one, at its start or at its end. So every
   word is entered as it is and reversed, and the edit is looked for only behind that half, where few edges leave a node.
2. A word's own prefixes are its states without an edit, for all levels at once. Joined with the edges that
   leave their nodes, they spend the edit: another letter in place of the next one, or an additional letter.
3. States that have spent it may only follow the word's next letter, one level a join. A node with a single
   word below it ends the walk, and that word is compared with the searched one.

Each length of words has a trie of its own, so a state never walks towards words of a wrong length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents, stored

#: Code points that a word needs, and occurrences in the corpus.
MIN_LENGTH = 5
MIN_COUNT = 3
#: One in this many occurrences loses a letter, chosen by the checksum of document id and word.
SLIP = 97
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def counted_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, slip: int = SLIP) -> DataFrame:
    """(word, n): how often each word occurs in the texts of ``docs`` (doc_id, text).

    Words are runs of Latin letters with A-Z in lower case. Every ``slip``-th occurrence by checksum is taken with one
    letter left out, as a typing slip would leave it. A null text has no words; a null doc_id counts as an empty one.
    """
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(text, F.lit(r"([a-zÀ-ÿ]{%d,})" % min_length), F.lit(1))
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(runs).alias("run"))
    found = found.withColumn("sum", F.crc32(F.concat("doc_id", F.lit(":"), "run")))
    at = (F.col("sum") % F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("sum") % slip == 0, short).otherwise(F.col("run"))
    counts = found.select(word.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def _node(size: Column, depth: Column) -> Column:
    """The trie node that the first ``depth`` letters reach, among words of ``size`` letters."""
    return F.xxhash64("back", size, F.substring("text", F.lit(1), depth))


def _letter(depth: Column) -> Column:
    return F.substring("text", depth + 1, F.lit(1))


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word as it is and reversed (``back``), with its length."""
    entered = words.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
    return entered.withColumn("text", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))).withColumn("size", F.length("word"))


def trie_edges(words: DataFrame) -> DataFrame:
    """(node, letter, child, below, near, near_n): edges behind the first half of each word.

    ``below`` counts the words under ``child``; ``near`` is one of them.
    """
    size = F.col("size")
    steps = _both_ways(words).withColumn("depth", F.explode(F.sequence(F.floor((size - 1) / 2).cast("int"), size - 1)))
    steps = steps.select(
        _node(size, F.col("depth")).alias("node"), _letter(F.col("depth")).alias("letter"), _node(size, F.col("depth") + 1).alias("child"), "word", "n"
    )
    return steps.groupBy("node", "letter").agg(
        F.min("child").alias("child"), F.count(F.lit(1)).alias("below"), F.min("word").alias("near"), F.min_by("n", "word").alias("near_n")
    )


def _unspent(words: DataFrame) -> DataFrame:
    """States that still have their edit: each word at every node of its second half, among words as long or one longer."""
    size = F.col("size")
    states = _both_ways(words).withColumn("depth", F.explode(F.sequence(F.floor(size / 2).cast("int"), size)))
    states = states.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).where((F.col("longer") == 1) | (F.col("depth") < size))
    return states.select(
        "word", "n", "back", "depth", "longer", _letter(F.col("depth")).alias("next"), _node(size + F.col("longer"), F.col("depth")).alias("node")
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for words of ``words`` (word, n) that differ by one letter, each pair in both directions.

    A pair can come twice, when it shares half a word at both ends.
    """
    edges = stored(trie_edges(words), "edges")
    spend = F.when(F.col("longer") == 1, F.col("letter") != F.col("next")).otherwise(F.col("letter") > F.col("next"))
    # An additional letter leaves the word's next letter to be read, another letter takes its place.
    position = F.col("depth") + 1 - F.col("longer")
    states = _unspent(words).join(edges, "node").where(spend).select(
        "word", "n", "back", position.alias("position"), F.col("child").alias("node"), "below", "near", "near_n"
    )
    found = []
    while True:
        last = F.col("below") == 1
        states = stored(states.where(~last | (F.levenshtein("word", "near", 1) == 1)), "states")
        found.append(states.where(last).select("word", "n", "near", "near_n"))
        open_states = states.where(~last)
        if open_states.isEmpty():
            break
        text = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))
        reading = open_states.select("word", "n", "back", "position", "node", F.substring(text, F.col("position") + 1, F.lit(1)).alias("letter"))
        states = reading.join(edges, ["node", "letter"]).select(
            "word", "n", "back", (F.col("position") + 1).alias("position"), F.col("child").alias("node"), "below", "near", "near_n"
        )
    pairs = reduce(DataFrame.union, found)
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, for the words of ``forms`` (word, form) that have one.

    Every round doubles the way that a word has gone along its chain. A form is at least
    twice as frequent as its word, so chains have no circles and at most 63 links.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(ends.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        ends = moved.drop("moved")


def variant_groups(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (word, n) with the form that it is probably a slip of.

    Returns word, form, root, n, n_near, form_n. ``form`` is the most frequent near word (the first in code point order
    among equals) if it occurs at least twice as often as the word, else null. ``root`` is the last form of the
    word's chain, or the word itself. ``n_near`` counts its near words. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    # A word has at most some hundred near words for each of its letters, so the set is small.
    around = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("order"), "near")).alias("around"))
    first = F.array_min("around")
    around = around.select("word", F.size("around").cast("long").alias("n_near"), first["near"].alias("form"), (-first["order"]).alias("form_n"))
    likely = F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False))
    judged = words.join(around, "word", "left").select(
        "word", F.when(likely, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("form_n")).alias("form_n")
    )
    judged = stored(judged, "forms")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents."""
    return variant_groups(counted_words(documents(spark, data_dir)))
