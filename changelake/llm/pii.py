"""Find personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each rule's pattern proposes matches from left to right. A check on the match itself
(octet range, digit count, Luhn, mod-97) drops false ones without trying a shorter
match in their place. Words shortly before a match, such as "iban" or "passport",
raise its score; kinds that a bare pattern cannot tell from other numbers only
pass with such a word.

All of it is column expressions. The patterns are written so that Java's matcher
neither recurses nor rescans on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import documents

#: Characters before a match that are searched for context words.
CONTEXT_CHARS = 40
KEEP_SCORE = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def luhn(digits: Column) -> Column:
    """True when the digit string passes the Luhn check."""
    doubled = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 % 10 + F.floor(c.cast("int") / 5).cast("int"))
    return _total(F.transform(F.split(F.reverse(digits), ""), doubled)) % 10 == 0


def mod97(account: Column) -> Column:
    """True when an IBAN without separators passes the mod-97 check."""
    turned = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(c.cast("int"))
    step = lambda a, c: (a * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _between(n: Column, low: int, high: int) -> Column:
    return (n >= low) & (n <= high)


@dataclass(frozen=True)
class Rule:
    """gate: cheap pattern without which a text holds no match. valid: the check on a match.
    score: of a valid match; a context word adds 0.4."""

    kind: str
    gate: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

RULES = (
    Rule(
        "email",
        "@",
        # The local part starts where its run of characters, or the search after the last match, starts.
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++\.{_LABEL}[A-Za-z0-9.-]*?(?!{_LABEL}|\.{_LABEL})",
        lambda m: F.lit(True),
        0.9,
        "mail|contact|write to",
    ),
    Rule(
        "ip",
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        0.6,
        r"\bip\b|address|host|server",
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11}",
        # From the first digit of a chain of digits with single separators to its last.
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?=(?:[\x20-]?[0-9]){11})[0-9\x20-]*?(?![0-9]|[\x20-][0-9])",
        lambda m: _between(F.length(_digits(m)), 12, 19) & luhn(_digits(m)),
        0.8,
        "card|visa|credit|karte|tarjeta|carte",
    ),
    Rule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: _between(F.length(_digits(m)), 9, 15),
        0.7,
        "phone|call|tel|fax|mobil",
    ),
    Rule(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda m: _between(F.length(F.replace(m, F.lit(" "), F.lit(""))), 15, 34) & mod97(F.replace(m, F.lit(" "), F.lit(""))),
        0.9,
        "iban|account|konto|cuenta|compte",
    ),
    Rule(
        "id_number",
        r"(?i)ssn|social security|passport|tax id",
        r"(?<![0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9})(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)"),
        0.2,
        "ssn|social security|passport|tax id",
    ),
)
#: The kinds whose spans are kept whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<start:int,order:int,kind:string,end:int,text:string,score:double>"


def _rule_spans(text: Column, order: int, rule: Rule) -> Column:
    """The rule's confirmed spans. The pieces between matches give each match's place."""
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,text:string,before:string>>").alias("found"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["gap"])
        match = F.struct(begin.alias("start"), piece["match"].alias("text"), F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS))).alias("before"))
        after = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        return F.struct(after.alias("at"), F.when(piece["match"].isNull(), acc["found"]).otherwise(F.array_append(acc["found"], match)).alias("found"))

    found = F.filter(F.aggregate(pieces, start, step, lambda acc: acc["found"]), lambda m: rule.valid(m["text"]))
    span = lambda m: F.struct(
        m["start"].alias("start"),
        F.lit(order).alias("order"),
        F.lit(rule.kind).alias("kind"),
        (m["start"] + F.length(m["text"])).alias("end"),
        m["text"].alias("text"),
        F.least(F.lit(1.0), rule.score + F.when(m["before"].rlike(rule.context), 0.4).otherwise(0.0)).alias("score"),
    )
    return F.when(text.rlike(rule.gate), F.transform(found, span)).otherwise(F.array()).cast(f"array<{SPAN}>")


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for each row: spans with start, end (code points, end exclusive), kind, text, score.

    Spans are ordered by start, then in the order of RULES. A null or empty text has none.
    Rows are independent: repeated rows give repeated results, other columns are not looked at.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    spans = F.flatten(F.array(*[_rule_spans(F.col("__text"), i, r) for i, r in enumerate(RULES)]))
    sure = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= KEEP_SCORE))
    return rows.select(key, F.sort_array(sure).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind, and where they are."""
    found = find_spans(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        *[count(rule.kind) for rule in RULES if rule.kind not in BASE_KINDS],
    )
