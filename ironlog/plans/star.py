"""Star-schema jobs over the clean results table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironlog.operators import star as S
from ironlog.operators.matching import sieved
from ironlog.session import fresh_output_dir
from ironlog.sources.sinks import write_table
from ironlog.sources.tables import CLEAN_RESULTS, read_table
from ironlog.schema import ATHLETE_KEYS, FACT_COLUMNS, FEDERATION_KEYS, MEET_KEYS


def _clean(spark, data_dir):
    return read_table(spark, data_dir, CLEAN_RESULTS)


def dim_meet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct meet, numbered in first-seen order."""
    return S.dim_meet(_clean(spark, data_dir))


def dim_federation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct federation and parent, numbered in first-seen order."""
    return S.dim_federation(_clean(spark, data_dir))


def dim_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct athlete snapshot, numbered in first-seen order."""
    return S.dim_athlete(_clean(spark, data_dir))


def _dim_sql(keys: list[str], id_col: str) -> str:
    cols = ", ".join(keys)
    return (f"SELECT CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS {id_col}, {cols} "
            f"FROM (SELECT {cols}, min(row_id) AS first FROM published_results GROUP BY {cols})")


DIM_MEET_SQL = _dim_sql(MEET_KEYS, "MeetID")
DIM_FEDERATION_SQL = _dim_sql(FEDERATION_KEYS, "FederationID")
DIM_ATHLETE_SQL = _dim_sql(ATHLETE_KEYS, "AthleteID")


def write_star(clean: DataFrame, base: str) -> dict[str, DataFrame]:
    """Write the three dimensions and the fact table under ``base``; the tables read back.

    The dimensions are written first and read back for the fact joins, so each
    is computed once and the fact plan starts from stored tables."""
    meets = write_table(S.dim_meet(clean), os.path.join(base, "dim_meet"))
    feds = write_table(S.dim_federation(clean), os.path.join(base, "dim_federation"))
    aths = write_table(S.dim_athlete(clean), os.path.join(base, "dim_athlete"))
    fact = write_table(S.fact_results(clean, meets, feds, aths), os.path.join(base, "fact_results"))
    return {"meet": meets, "federation": feds, "athlete": aths, "fact": fact}


def update_star(clean: DataFrame, base: str) -> dict[str, DataFrame]:
    """Load results into the star schema that ``write_star`` stored under ``base``; its tables.

    Known meets, federations and athletes keep their numbers, so facts and reports that hold
    them stay valid; new ones are appended with the numbers that follow.  Then the facts of
    results not yet there, by ``row_id``, are appended.  Only these results are searched for new
    members.  Dimensions come first and only what is missing is ever added, so a load that failed
    half-way is mended by running it again."""
    spark = clean.sparkSession
    facts = os.path.join(base, "fact_results")
    stored = spark.read.parquet(facts).select("row_id")
    clean = clean.select("row_id", *dict.fromkeys(MEET_KEYS + FEDERATION_KEYS + ATHLETE_KEYS + FACT_COLUMNS))
    # Whole rows are shuffled only if they are likely to be new.
    likely = sieved(clean, ["row_id"], clean.select("row_id").join(stored, "row_id", "left_anti"))
    fresh = write_table(likely.join(stored, "row_id", "left_anti"), fresh_output_dir(spark, "new-results"))
    dims = {}
    for name, keys, id_col in (("meet", MEET_KEYS, "MeetID"), ("federation", FEDERATION_KEYS, "FederationID"),
                               ("athlete", ATHLETE_KEYS, "AthleteID")):
        path = os.path.join(base, f"dim_{name}")
        S.new_members(spark.read.parquet(path), fresh, keys, id_col).write.mode("append").parquet(path)
        dims[name] = spark.read.parquet(path)
    S.fact_results(fresh, *dims.values()).write.mode("append").parquet(facts)
    return dims | {"fact": spark.read.parquet(facts)}


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Write the star schema (under the shared folder unless ``out_dir`` is given) and
    return its fact table read back."""
    return write_star(_clean(spark, data_dir), out_dir or fresh_output_dir(spark, "star"))["fact"]


def star_schema_dimensions_written(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                   ) -> DataFrame:
    """Write the star schema and return its three dimension tables read back as one,
    told apart by ``dimension``; columns of the other dimensions are null."""
    tables = write_star(_clean(spark, data_dir), out_dir or fresh_output_dir(spark, "star"))
    parts = [tables[name].withColumnRenamed(id_col, "id").withColumn("dimension", F.lit(name))
             for name, id_col in (("meet", "MeetID"), ("federation", "FederationID"), ("athlete", "AthleteID"))]
    every = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return every.select("dimension", "id", *MEET_KEYS, *FEDERATION_KEYS, *ATHLETE_KEYS)


STAR_SCHEMA_DIMENSIONS_WRITTEN_SQL = f"""
SELECT 'meet' AS dimension, MeetID AS id, * EXCLUDE (MeetID) FROM ({DIM_MEET_SQL})
UNION ALL BY NAME
SELECT 'federation' AS dimension, FederationID AS id, * EXCLUDE (FederationID) FROM ({DIM_FEDERATION_SQL})
UNION ALL BY NAME
SELECT 'athlete' AS dimension, AthleteID AS id, * EXCLUDE (AthleteID) FROM ({DIM_ATHLETE_SQL})
"""


def _fact_sql() -> str:
    def on(alias, keys):
        return " AND ".join(f"r.{k} IS NOT DISTINCT FROM {alias}.{k}" for k in keys)
    return f"""
WITH m AS ({DIM_MEET_SQL}), f AS ({DIM_FEDERATION_SQL}), a AS ({DIM_ATHLETE_SQL})
SELECT r.row_id, a.AthleteID, f.FederationID, m.MeetID, r.Event, r.Equipment, r.Tested,
       r.Best3SquatKg, r.Best3BenchKg, r.Best3DeadliftKg, r.TotalKg, r.Dots, r.Wilks,
       r.Glossbrenner, r.Goodlift, r.Year, r.Decade, r.RelativeStrength, r.Place
FROM published_results r
LEFT JOIN m ON {on('m', MEET_KEYS)}
LEFT JOIN f ON {on('f', FEDERATION_KEYS)}
LEFT JOIN a ON {on('a', ATHLETE_KEYS)}
"""


BUILD_STAR_SCHEMA_SQL = _fact_sql()
