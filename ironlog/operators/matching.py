"""Matching rows against tables of probes whose fields may be wildcards.

A probe field that is null matches any row value (null included); a non-null
field must equal the row's value exactly.  A plain join on such a condition has
no equality key and plans as a nested loop over rows x probes.  Instead each
probe is tagged with its *pattern* (which fields are set; at most 2^k patterns
for k fields), every row is expanded once per pattern in use with the unused
fields masked to null, and rows and probes meet in a null-safe equi-join on
(pattern, masked fields).  The expansion factor is the number of patterns in
use, at most 16 for four fields.

A probe with few fields set matches a large share of the rows, all of them under
one key.  Such heavy keys are counted first and split: their rows are dealt to
parts, and their probes are repeated for each part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key of more rows than this is split, unless the rows are so many that it holds less than
# a thousandth of them.  So there are few heavy keys, whatever the size of the data.
HEAVY_ROWS = 200_000
SHARES = 1000
# Buckets of the sieve that keeps most rows out of a shuffle.  One is a bit, so 16 MB are broadcast at most.
BUCKETS = 1 << 27


def _pattern_bits(fields: list[str]):
    bits = F.lit(0)
    for i, f in enumerate(fields):
        bits = bits + F.when(F.col(f).isNotNull(), 1 << i).otherwise(0)
    return bits


def _spread(rows: DataFrame, probes: DataFrame, keys: list[str], heavy_rows: int
            ) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_part``, which splits keys of more than ``heavy_rows`` rows.

    The list of these keys is broadcast: no more than ``SHARES`` can have so many rows."""
    heavy = rows.groupBy(*keys).count().where(F.col("count") > heavy_rows).select(
        *[F.col(k).alias(f"_h{k}") for k in keys], F.ceil(F.col("count") / heavy_rows).cast("int").alias("_parts"))

    def marked(side: DataFrame) -> DataFrame:
        same = F.lit(True)
        for k in keys:
            same = same & side[k].eqNullSafe(heavy[f"_h{k}"])
        return side.join(F.broadcast(heavy), same, "left").drop(*[f"_h{k}" for k in keys])

    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(*rows.columns), parts).cast("int")
    return (marked(rows).withColumn("_part", part).drop("_parts"),
            marked(probes).withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))


def join_on_keys(rows: DataFrame, probes: DataFrame, keys: list[str], row_count: int,
                 heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Pairs of a row and a probe that agree in ``keys`` (two nulls agree), without the keys.

    Both sides have the keys under the same names.  ``row_count`` is the size of ``rows``."""
    heavy_rows = max(heavy_rows, math.ceil(row_count / SHARES))
    if row_count > heavy_rows:
        rows, probes = _spread(rows, probes, keys, heavy_rows)
        keys = [*keys, "_part"]
    probes = probes.withColumnsRenamed({k: f"_probe{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(probes[f"_probe{k}"])
    return rows.join(probes, cond, "inner").drop(*keys, *[f"_probe{k}" for k in keys])


def masked_keys(rows: DataFrame, probes: DataFrame, fields: list[str]
                ) -> tuple[DataFrame, DataFrame, list[str], int]:
    """Rows once per pattern in use and probes once, both with the key columns on which they
    meet; the names of these, and the number of patterns.

    The pattern list is collected from the probes (at most 2^len(fields) rows)."""
    tagged = probes.withColumn("_pattern", _pattern_bits(fields))
    patterns = sorted(r["_pattern"] for r in tagged.select("_pattern").distinct().collect())
    patterns = patterns or [0]
    masked = [F.struct(F.lit(p).alias("_pattern"),
                       *[(F.col(f) if p & (1 << i) else F.lit(None).cast("string"))
                         .cast("string").alias(f"_k_{f}")
                         for i, f in enumerate(fields)])
              for p in patterns]
    keys = ["_pattern", *[f"_k_{f}" for f in fields]]
    expanded = rows.withColumn("_keys", F.explode(F.array(*masked)))
    expanded = expanded.select("*", *[F.col("_keys")[c].alias(c) for c in keys]).drop("_keys")
    return expanded, tagged.withColumns({f"_k_{f}": F.col(f).cast("string") for f in fields}), keys, len(patterns)


def wildcard_match(rows: DataFrame, probes: DataFrame, id_col: str, fields: list[str],
                   heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Pairs of (row, probe) where every set probe field equals the row's value.

    Returns the row columns plus ``id_col`` and the probes' non-field columns.
    """
    expanded, tagged, keys, patterns = masked_keys(rows, probes, fields)
    extra = [c for c in probes.columns if c not in fields and c != id_col]
    return join_on_keys(expanded, tagged.select(id_col, *extra, *keys), keys, rows.count() * patterns, heavy_rows)


def sieved(rows: DataFrame, columns: list[str], wanted: DataFrame) -> DataFrame:
    """``rows`` that may match ``wanted`` on ``columns``, for a join that follows.

    Only bitmaps of the hash buckets in use are broadcast, of ``BUCKETS`` bits at most."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))
    used = (wanted.select(bucket.alias("bucket")).groupBy(F.bitmap_bucket_number("bucket").alias("bitmap"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bucket")).alias("bits")))
    bit = F.bitmap_bit_position(bucket)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(used), (F.bitmap_bucket_number(bucket) == F.col("bitmap"))
                     & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")
