"""Star schema: meet, federation and athlete dimensions and the fact table.

Surrogate keys are dense (1..N with no gaps) and follow first appearance: a
combination's number is its rank by the smallest row_id carrying it.  A global
``row_number`` would run in one task, so ``dense_first_seen_ids`` numbers the
combinations within stretches of row_ids, and a small table of how many each
stretch has gives it its starting offset.

Dimension keys compare nulls as equal (null-safe joins), so a meet without a
state still gets one non-null MeetID.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironlog.schema import ATHLETE_KEYS, FACT_COLUMNS, FEDERATION_KEYS, MEET_KEYS

# Row_ids that agree but for so many bits form a stretch.  It holds at most 2^17 combinations,
# since no two begin at one row_id, whatever gaps the row_ids have.
STRETCH_BITS = 17


def dense_first_seen_ids(firsts: DataFrame, order_col: str, id_col: str,
                         stretch_bits: int = STRETCH_BITS) -> DataFrame:
    """Add ``id_col`` = 1 + the rank of ``order_col`` (unique long values).

    Both the numbers within a stretch and the sizes of stretches come from ``firsts``; Spark
    reuses its shuffle, so a grouping there runs once.  Nothing runs before the result does.
    """
    placed = firsts.withColumn("_stretch", F.shiftright(order_col, stretch_bits))
    offsets = placed.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_size")).select(
        "_stretch", F.coalesce(F.sum("_size").over(
            Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_stretch").orderBy(order_col))
    return (placed.withColumn("_within", within).join(offsets, "_stretch")
            .withColumn(id_col, (F.col("_offset") + F.col("_within")).cast("bigint"))
            .drop("_stretch", "_offset", "_within"))


def dimension(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Distinct key combinations (nulls equal), numbered in first-seen order."""
    firsts = df.groupBy(*keys).agg(F.min("row_id").alias("_first"))
    return (dense_first_seen_ids(firsts, "_first", id_col)
            .select(id_col, *keys, "_first"))


def new_members(known: DataFrame, df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Key combinations of ``df`` that the dimension ``known`` lacks, with the numbers that
    follow its highest one, in first-seen order."""
    firsts = df.groupBy(*keys).agg(F.min("row_id").alias("_first"))
    stored = known.select(*[F.col(k).alias(f"_d_{k}") for k in keys])
    same = reduce(and_, [firsts[k].eqNullSafe(stored[f"_d_{k}"]) for k in keys])
    highest = known.agg(F.max(id_col)).first()[0] or 0
    return (dense_first_seen_ids(firsts.join(stored, same, "left_anti"), "_first", id_col)
            .select((F.col(id_col) + highest).alias(id_col), *keys))


def dim_meet(df: DataFrame) -> DataFrame:
    """Meets by name, town, state, country and date, numbered in first-seen order."""
    return dimension(df, MEET_KEYS, "MeetID").drop("_first")


def dim_federation(df: DataFrame) -> DataFrame:
    """Federation and parent pairs, numbered in first-seen order."""
    return dimension(df, FEDERATION_KEYS, "FederationID").drop("_first")


def dim_athlete(df: DataFrame) -> DataFrame:
    """Athlete snapshots; this dimension can approach the fact table in size, so
    it is never forced into a broadcast."""
    return dimension(df, ATHLETE_KEYS, "AthleteID").drop("_first")


def _lookup_id(df: DataFrame, dim: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    renamed = dim.select(id_col, *[F.col(k).alias(f"_d_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_d_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_d_{k}" for k in keys])


def fact_results(df: DataFrame, meets: DataFrame, federations: DataFrame,
                 athletes: DataFrame) -> DataFrame:
    """One fact row per clean row with its three dimension IDs (null-safe left
    joins keep the row count), plus the measures."""
    out = _lookup_id(df, meets, MEET_KEYS, "MeetID")
    out = _lookup_id(out, federations, FEDERATION_KEYS, "FederationID")
    out = _lookup_id(out, athletes, ATHLETE_KEYS, "AthleteID")
    return out.select("row_id", "AthleteID", "FederationID", "MeetID", *FACT_COLUMNS)


def build_star(df: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions and the fact table, as lazy DataFrames."""
    meets, feds, aths = dim_meet(df), dim_federation(df), dim_athlete(df)
    return {"dim_meet": meets, "dim_federation": feds, "dim_athlete": aths,
            "fact_results": fact_results(df, meets, feds, aths)}
