"""Group documents whose sets of word shingles are nearly equal, without comparing all pairs.

A join in two parts, by the size of the sets:

* Light sets are so small that at most one shingle may be missing. Each gives itself and its
  subsets with one shingle left out as keys; two sets are similar exactly when they share such a subset
  and their sizes allow it.
* Heavy sets would have too many subsets. Their shingles form inverted lists, rarest first,
  and a set enters only the lists of as many shingles as another may lack, plus one: similar sets meet
  in one of these. The border lies where subsets become dearer than lists: where a second
  shingle may be missing, keys grow from n to n * n / 2.

Equal sets are taken together before anything else, so copies cost nothing. Most documents have
no partner; a fixed share of their shingles, chosen by hash alike everywhere, already shows that too
many occur in no other document. In an inverted list, sets are first compared with one of
them. Those found similar are one group and need no comparison with each other; only sets outside
that group are then compared with the list. No link is lost, because links within a group
cannot change it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents, stored, windows, words
from changelake.llm.graph import components

LETTERS = "".join(map(chr, range(65, 91)))


@dataclass(frozen=True)
class Similar:
    """words: in a shingle. percent: of the union that the intersection of two linked sets must reach."""

    words: int = 5
    percent: int = 80

    def missing(self, size: Column) -> Column:
        """Shingles of a set that a linked one may lack, at most."""
        return F.floor(size * (100 - self.percent) / 100)

    @property
    def heavy(self) -> int:
        """The smallest size at which two shingles may be missing."""
        return -(-200 // (100 - self.percent))

    def linked(self, common: Column, a: Column, b: Column) -> Column:
        return 100 * common >= self.percent * (a + b - common)


def _mix(x: Column) -> Column:
    return F.xxhash64(F.lit(1), x)


def _names(shingles: str) -> list[Column]:
    """Size and two hashes of a set; leaving out an element changes them by that element alone."""
    whole = lambda f: F.aggregate(shingles, F.lit(0).cast("bigint"), lambda a, x: a.bitwiseXOR(f(x)))
    return [F.size(shingles).alias("n"), whole(lambda x: x).alias("xa"), whole(_mix).alias("xb")]


def shingle_sets(docs: DataFrame, like: Similar) -> DataFrame:
    """(doc_id, shingles): each text's distinct shingles as hashes; a shorter text is one shingle, a blank one has none."""
    lower = F.translate("text", LETTERS, LETTERS.lower())
    rows = docs.select("doc_id", F.transform(words(lower), lambda w: F.xxhash64(w)).alias("__hash"))
    n = F.size("__hash")
    found = F.when(n >= like.words, F.array_distinct(windows("__hash", like.words))).when(n > 0, F.array(F.xxhash64("__hash")))
    return rows.select("doc_id", F.coalesce(found, F.array().cast("array<bigint>")).alias("shingles"))


def _light_links(sets: DataFrame, like: Similar) -> DataFrame:
    """Links between sets that share a subset with at most one element left out."""
    whole = sets.select("doc_id", "n", F.col("n").alias("k"), "xa", "xb")
    without = sets.select("doc_id", "n", (F.col("n") - 1).alias("k"), "xa", "xb", F.explode("part").alias("x")).where("k > 0")
    without = without.select("doc_id", "n", "k", F.col("xa").bitwiseXOR(F.col("x")).alias("xa"), F.col("xb").bitwiseXOR(_mix(F.col("x"))).alias("xb"))
    keys = stored(whole.union(without), "subsets")
    k = F.col("k")
    # Sets of k + 1 elements with a common subset of k are all linked, or only with the set that equals it.
    among = like.linked(k, k + 1, k + 1)
    centre = F.when(among, F.min("doc_id")).when(like.linked(k, k, k + 1), F.min(F.when(F.col("n") == k, F.col("doc_id"))))
    stars = keys.groupBy("k", "xa", "xb").agg(F.count(F.lit(1)).alias("sets"), centre.alias("a")).where("sets > 1 AND a IS NOT NULL")
    return keys.join(stored(stars.drop("sets"), "stars"), ["k", "xa", "xb"]).select("a", F.col("doc_id").alias("b")).where("a != b")


def _shared(rows: DataFrame) -> DataFrame:
    """(x, df) of the shingles that several of ``rows`` (doc_id, x) have."""
    return rows.groupBy("x").agg(F.count(F.lit(1)).alias("df")).where("df > 1")


def _partnered(sets: DataFrame, like: Similar) -> DataFrame:
    """The heavy sets that may have a partner: few enough of their chosen shingles occur nowhere else."""
    chosen = sets.select("doc_id", F.explode("part").alias("x"))
    shared = chosen.join(_shared(chosen).select("x"), "x").groupBy("doc_id").agg(F.count(F.lit(1)).alias("shared"))
    rows = sets.select("doc_id", "n", F.size("part").alias("chosen")).join(shared, "doc_id", "left")
    return rows.where(F.col("chosen") - F.coalesce("shared", F.lit(0)) <= like.missing(F.col("n"))).select("doc_id")


def _similar(pairs: DataFrame, sets: DataFrame, like: Similar) -> DataFrame:
    """The ``pairs`` (a, b) that are linked, by their whole sets."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}"))
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(like.linked(common, F.size("of_a"), F.size("of_b"))).select("a", "b")


def _heavy_links(sets: DataFrame, like: Similar) -> DataFrame:
    """Links between ``sets`` (doc_id, shingles), from inverted lists of their rarest shingles."""
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("x"))
    ranked = rows.join(stored(_shared(rows), "shared-shingles"), "x").groupBy("doc_id", "n")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("df", "x"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    entered = F.slice("shared", 1, F.greatest(F.lit(0), like.missing(F.col("n")) + 1 - alone).cast("int"))
    lists = ranked.select("doc_id", "n", alone.alias("alone"), F.posexplode(entered).alias("at", "of"))
    lists = stored(lists.select("doc_id", "n", (F.col("alone") + F.col("at")).alias("at"), F.col("of.x").alias("x")), "inverted-lists")
    # The set in which a list's shingle comes first has fewest shingles of its own: most like the others.
    heads = lists.groupBy("x").agg(F.min(F.struct("at", "doc_id")).alias("head"), F.count(F.lit(1)).alias("sets"))
    heads = stored(heads.where("sets > 1").select("x", F.col("head.doc_id").alias("head")), "list-heads")
    lists = stored(lists.join(heads, "x"), "shared-lists")
    near = stored(_similar(lists.select(F.col("head").alias("a"), F.col("doc_id").alias("b")).where("a != b"), sets, like), "links")
    groups = components(near)
    named = lambda column, name: groups.select(F.col("node").alias(column), F.col("component").alias(name))
    lists = lists.join(named("doc_id", "group"), "doc_id", "left").join(named("head", "head_group"), "head", "left")
    group, head_group = F.coalesce("group", "doc_id"), F.coalesce("head_group", "head")
    lists = stored(lists.select("x", "doc_id", "n", "at", group.alias("group"), (group != head_group).alias("outside")), "grouped-lists")
    one, other = lists.where("outside").alias("one"), lists.alias("other")
    n, m = F.col("one.n"), F.col("other.n")
    # Before the list's shingle the two sets have nothing in common.
    most = F.least(n - F.col("one.at"), m - F.col("other.at"), n, m)
    once = ~F.col("other.outside") | (F.col("one.doc_id") < F.col("other.doc_id"))
    meet = (F.col("one.x") == F.col("other.x")) & (F.col("one.group") != F.col("other.group")) & once & like.linked(most, n, m)
    pairs = one.join(other, meet).select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
    return near.union(_similar(pairs, sets, like))


def similar_groups(docs: DataFrame, like: Similar = Similar()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach, itself included. A null or blank text has no
    shingles and no links. Rows that share a doc_id each count; they are one document in the groups.
    """
    share = int(min(1.0, 1.7 * (100 - like.percent) / 100) * 1000)
    sets = shingle_sets(docs, like)
    small = F.size("shingles") < like.heavy
    chosen = lambda x: F.pmod(_mix(x), F.lit(1000)) < share
    part = F.filter("shingles", lambda x: small | chosen(x))
    sets = stored(sets.select("doc_id", *_names("shingles"), part.alias("part")), "shingle-sets")
    names = ["n", "xa", "xb"]
    equal = stored(sets.where("n > 0").groupBy(*names).agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = stored(sets.join(equal.select(F.col("first").alias("doc_id"), *names), ["doc_id", *names]).dropDuplicates(["doc_id", *names]), "different-sets")
    light = _light_links(firsts.where(F.col("n") < like.heavy), like)
    # Sets just under the border can be linked with heavy ones, and show the same share of their shingles here.
    heavy = firsts.where(100 * F.col("n") >= like.percent * like.heavy).withColumn("part", F.filter("part", chosen))
    kept = stored(_partnered(heavy, like), "partnered").withColumnRenamed("doc_id", "of")
    whole = docs.select("doc_id", "text").join(kept.hint("shuffle_hash"), F.col("doc_id") == F.col("of"), "left_semi")
    whole = stored(shingle_sets(whole, like).dropDuplicates(["doc_id"]), "whole-sets")
    groups = components(light.union(_heavy_links(whole, like)))
    equal = equal.join(groups, F.col("first") == F.col("node"), "left").select(*names, F.coalesce("component", "first").alias("component"))
    rows = sets.select("doc_id", *names).join(stored(equal, "set-groups"), names, "left")
    return rows.select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, like: Similar = Similar()) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, by doc_id; columns unchanged."""
    later = similar_groups(docs, like).where("doc_id != component_id").select(F.col("doc_id").alias("__of")).distinct()
    return docs.join(later.hint("shuffle_hash"), F.col("doc_id") == F.col("__of"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to: three-word shingles, 90 percent alike."""
    return similar_groups(documents(spark, data_dir), Similar(words=3, percent=90))
