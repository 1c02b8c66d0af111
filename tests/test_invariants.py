"""Invariants: the star schema keeps every row with dense non-null keys, a
running record never falls, and results do not depend on input partitioning."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ironlog.operators import athletes as A
from ironlog.plans import star


def test_star_schema_invariants(spark, sf_test):
    clean = spark.read.parquet(f"{sf_test}/published_results.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    fact = star.build_star_schema(spark, sf_test, out_dir=out)
    assert fact.count() == clean.count()
    assert fact.select("row_id").distinct().count() == clean.count()
    assert fact.where(F.col("AthleteID").isNull() | F.col("FederationID").isNull()
                      | F.col("MeetID").isNull()).count() == 0
    for name, id_col in (("dim_meet", "MeetID"), ("dim_federation", "FederationID"),
                         ("dim_athlete", "AthleteID")):
        dim = spark.read.parquet(os.path.join(out, name))
        stats = dim.agg(F.min(id_col), F.max(id_col), F.count_distinct(id_col),
                        F.count(F.lit(1))).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_running_record_never_falls(spark, sf_test):
    clean = spark.read.parquet(f"{sf_test}/published_results.parquet")
    rr = A.running_record(clean).join(clean.select("row_id", "Date"), "row_id")
    prev = F.lag("running_record").over(
        Window.partitionBy("NameNormalized").orderBy(F.asc_nulls_last("Date"), "row_id"))
    w = rr.where(F.col("running_record").isNotNull()).withColumn("_prev", prev)
    assert w.where(F.col("running_record") < F.col("_prev")).count() == 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))
