"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with a covering code: anchors spread over
all 64-bit values so that every value has one within the code's radius.  The bits fall
into three blocks, and in each the binary Golay code has exactly one code word within
three bits of any value; the three code words together name an anchor.  A fingerprint
goes to the anchor of every value within half the threshold of it, so two fingerprints
within the threshold meet at the anchor of a value between them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironlog.llm.components import components
from ironlog.llm.inputs import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Generator polynomial of the binary Golay code of length 23, and where the blocks start.
GOLAY = 0b101011100011
BLOCKS = (0, 23, 46)
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint_of(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one text: each bit set in over half of its shingles' hashes."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]][:max(1, len(words) - shingle + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(
        starts, ends[min(shingle, len(words)) - 1:])], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    major = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(major, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long; null and wordless texts have 0."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint_of(t or "", shingle) for t in batch],
                                     dtype=np.uint64).view(np.int64))

    return simhash(text)


def _remainder(block: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values divided by the generator polynomial."""
    for i in range(22, 10, -1):
        block = block ^ np.where(block >> np.uint64(i) & np.uint64(1),
                                 np.uint64(GOLAY << (i - 11)), np.uint64(0))
    return block


@cache
def _errors() -> np.ndarray:
    """The bits to flip for each remainder: the only pattern of at most three that has it."""
    patterns = np.array([sum(1 << i for i in c) for k in range(4)
                         for c in itertools.combinations(range(23), k)], dtype=np.uint64)
    table = np.zeros(1 << 11, dtype=np.uint64)
    table[_remainder(patterns)] = patterns
    return table


def anchor(values: np.ndarray) -> np.ndarray:
    """The anchor of each 64-bit value.  Twelve bits tell a code word from all others."""
    name = np.zeros_like(values)
    for start in BLOCKS:
        block = values >> np.uint64(start) & np.uint64((1 << 23) - 1)
        word = block ^ _errors()[_remainder(block)]
        name = name << np.uint64(12) | word >> np.uint64(11)
    return name


@cache
def _near(bits: int) -> np.ndarray:
    """Flip patterns of at most ``bits`` of 64 bits."""
    return np.array([sum(1 << i for i in c) for k in range(bits + 1)
                     for c in itertools.combinations(range(64), k)], dtype=np.uint64)


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all ``fingerprint`` values within ``max_bits`` (even) bits.

    ``fingerprints`` holds distinct values.  Anchors that only one fingerprint reaches are
    dropped.  At the others, fingerprints are compared through the values between them:
    two lie within the threshold exactly if some value lies within half of it of both.
    A value has few fingerprints so near (65 for two bits), so no list or count of pairs
    grows with the size of a group, and no pair within the threshold is left apart.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    half = max_bits // 2

    @F.pandas_udf("array<long>")
    def anchors(values: pd.Series) -> pd.Series:
        near = values.to_numpy(dtype=np.int64).view(np.uint64)[:, None] ^ _near(half)
        return pd.Series([np.unique(a).view(np.int64) for a in anchor(near)], dtype=object)

    @F.pandas_udf("array<long>")
    def between(values: pd.Series, at: pd.Series) -> pd.Series:
        near = values.to_numpy(dtype=np.int64).view(np.uint64)[:, None] ^ _near(half)
        here = anchor(near) == at.to_numpy(dtype=np.int64).view(np.uint64)[:, None]
        return pd.Series([row[h].view(np.int64) for row, h in zip(near, here)], dtype=object)

    reached = fingerprints.select("fingerprint", F.explode(anchors("fingerprint")).alias("anchor"))
    shared = (reached.groupBy("anchor").agg(F.min("fingerprint").alias("low"),
                                            F.max("fingerprint").alias("high"))
              .where("low <> high").select("anchor"))
    met = (reached.join(shared, "anchor")
           .select("fingerprint", F.explode(between("fingerprint", "anchor")).alias("value"))
           .groupBy("value").agg(F.collect_set("fingerprint").alias("close")).where("size(close) > 1"))
    return (met.select(F.explode("close").alias("a"), F.array_min("close").alias("b"))
            .where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; the
    component is the smallest ``doc_id`` reachable over links.  Each distinct fingerprint
    is compared once, however many documents have it.  A group of rows without any
    ``doc_id`` has a null component.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")),
                     "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(links(distinct.select("fingerprint"), max_bits))
    # Every linked fingerprint with its group, the group's own smallest fingerprint included.
    member = groups.union(groups.select("component", "component").distinct())
    named = distinct.join(member, distinct["fingerprint"] == member["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of smallest id.

    Rows that repeat an id count as one document.  Rows without an id have no say over
    others and all stay; columns are unchanged."""
    drop = written(near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id")
                   .select(F.col("doc_id").alias("later")).distinct(), "later-copies")
    return docs.join(drop, docs["doc_id"] == drop["later"], "left_anti")
