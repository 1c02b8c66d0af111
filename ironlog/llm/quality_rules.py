"""Quality rules kept in a ledger.

Every rule is evaluated once per text; the ledger holds the measurements and one bit
per failed rule.  A policy is a set of rules, so applying another version of a policy,
or asking what a rule costs, reads only the bits and never the texts again.
All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# Rule name: failing condition over the measurements.  A rule's bit is its place here,
# so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 1000000",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_lines > 3 AND 10 * n_dup_lines > 5 * n_lines",
}
BASE = ["too_few_words", "repeated_passages"]
# Versions of the keep-or-drop policy: the rules that a text must not fail.
POLICIES = {
    "base": BASE,
    "1": [*BASE, "too_many_words", "word_length"],
    "2": list(RULES),
}
CURRENT = "2"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(r) for r in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice in the text.

    Runs are compared by 64-bit hash.  Sorted by hash and place, equal runs are
    neighbours; the places kept then cover three words each, less what they share.
    Texts without equal runs, found by a hash set, skip the sort."""
    last = F.size(words) - 2
    runs = F.transform(F.sequence(F.lit(1), last),
                       lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(F.array(placed), lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
            lambda x: x["i"])))[0]

    def count(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    counted = F.transform(F.array(runs), lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long"))
        .otherwise(F.transform(F.array(covered(r)), count)[0]))[0]
    return F.when(last > 1, counted).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every text (null: empty).

    word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words in runs of three
    found twice or more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.btrim(s, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    parts = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.explode(F.array(F.struct(
            F.array_remove(F.split("text", SPACE), "").alias("words"),
            lines.alias("lines")))).alias("p"))
    return parts.select(
        "doc_id",
        F.size("p.words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("p.lines") - F.size(F.array_distinct("p.lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("p.words")).alias("n_repeat_words"),
        F.size("p.lines").cast("long").alias("n_lines"))


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the bits of the rules that each text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long")
            for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measure(docs).withColumn("failed", failed)


def passes(policy: str = CURRENT, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy costs: ``failing`` texts, and those that it ``alone`` drops.

    Equal bits are counted first, so the work after the scan depends on the number of
    rules only."""
    counts = (entries.select(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits"))
              .groupBy("bits").count())
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit"))
                      for r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("bits", "count", F.explode(rules).alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
                F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("alone")))
