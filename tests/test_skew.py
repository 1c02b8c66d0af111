"""Jobs keyed by athlete or by a dedupe key stay exact when one key holds a third
of all rows.  The rows are made up for the test and checked against DuckDB."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ironlog.operators import athletes as A
from ironlog.operators import cleaning as C
from ironlog.operators import profiling as P
from ironlog.operators.matching import sieved, wildcard_match


@pytest.fixture(scope="module")
def skewed(spark):
    n = 30000
    df = spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot Lifter"))
         .otherwise(F.concat(F.lit("Lifter "), (F.col("id") % 997).cast("string")))
         .alias("NameNormalized"),
        F.date_add(F.lit(dt.date(2000, 1, 1)), (F.col("id") * 7 % 9000).cast("int")).alias("Date"),
        F.when(F.col("id") % 11 == 0, F.lit(None))
         .otherwise((100 + F.col("id") * 13 % 500).cast("double")).alias("TotalKg"),
        F.when(F.col("id") % 5 == 0, F.lit(None))
         .otherwise(F.element_at(F.array(F.lit("Chile"), F.lit("Norway"), F.lit("Kenya")),
                                 (F.col("id") % 3 + 1).cast("int"))).alias("Country"),
        F.when(F.col("id") % 2 == 0, F.lit("FED-A")).otherwise(F.lit(None)).alias("Federation"),
        F.lit("Open").alias("MeetName"),
        (2000 + F.col("id") % 25).cast("int").alias("Year"))
    path = os.path.join(tempfile.mkdtemp(prefix="skew-"), "rows.parquet")
    df.repartition(8).write.parquet(path)
    return spark.read.parquet(path), path


def _duck(sql, path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_running_record_under_skew(skewed):
    df, path = skewed
    got = {r.row_id: r.running_record for r in A.running_record(df).collect()}
    want = dict(_duck("""SELECT row_id, CASE WHEN TotalKg IS NOT NULL THEN max(TotalKg) OVER (
        PARTITION BY NameNormalized ORDER BY Date, row_id ROWS UNBOUNDED PRECEDING) END FROM t""",
                      path))
    assert got == want


def test_latest_and_dedupe_under_skew(skewed):
    df, path = skewed
    got = {r.NameNormalized: r.row_id for r in A.latest_result(df).collect()}
    want = dict(_duck("""SELECT NameNormalized, arg_max(row_id, (Date, row_id)) FROM t
                         GROUP BY NameNormalized""", path))
    assert got == want
    kept = {r.row_id for r in C.dedupe_results(df).collect()}
    want_kept = {r for (r,) in _duck(
        "SELECT min(row_id) FROM t GROUP BY NameNormalized, Date, Federation", path)}
    assert kept == want_kept


def test_most_active_under_skew(skewed):
    df, path = skewed
    top = P.most_active_athletes(df, k=3).collect()
    want = _duck("""WITH c AS (SELECT NameNormalized, Country, count(*) k FROM t
                              WHERE Country IS NOT NULL GROUP BY ALL)
                    SELECT a.NameNormalized, a.n, a.fy, a.ly,
                           coalesce((SELECT Country FROM c WHERE c.NameNormalized = a.NameNormalized
                                     ORDER BY k DESC, Country LIMIT 1), 'Desconocido')
                    FROM (SELECT NameNormalized, count(*) n, min(Year) fy, max(Year) ly FROM t
                          GROUP BY ALL) a ORDER BY n DESC, NameNormalized LIMIT 3""", path)
    assert [tuple(r) for r in top] == want


def test_all_null_probe_is_spread_over_tasks(spark):
    """One probe that matches every row, without broadcast joins or adaptive splitting."""
    fields = ["Sex", "Country"]
    rows = spark.range(4000).select(F.col("id").alias("row_id"), F.lit("F").alias("Sex"),
                                    F.when(F.col("id") % 3 > 0, "Spain").alias("Country"))
    probes = spark.createDataFrame([(1, None, None), (2, "F", None), (3, "F", "Spain"), (4, "M", None)],
                                   "probe_id long, Sex string, Country string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = wildcard_match(rows, probes, "probe_id", fields, heavy_rows=100)
        by_task = pairs.groupBy("probe_id", F.spark_partition_id().alias("task")).count().collect()
        found = pairs.select("probe_id", "row_id").distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = {p: [r["count"] for r in by_task if r["probe_id"] == p] for p in (1, 2, 3, 4)}
    assert {p: sum(n) for p, n in sizes.items()} == {1: 4000, 2: 4000, 3: 2666, 4: 0} and found == 10666
    assert all(max(sizes[p]) < 1500 for p in (1, 2))


def test_quartiles_of_uneven_values(spark):
    """Many equal values, values within one unit, negative ones, and columns with one value or none."""
    import numpy as np
    rng = np.random.default_rng(2)
    columns = {"same": [5.0] * 300 + [7.25, 9.5], "close": rng.random(301).round(3).tolist(), "signed": rng.normal(0, 3, 300).tolist(),
               "one": [4.5], "none": []}
    n = max(map(len, columns.values()))
    df = spark.createDataFrame(list(zip(*[v + [None] * (n - len(v)) for v in columns.values()])),
                               ", ".join(f"{c} double" for c in columns))
    got = {r["column_name"]: r["q"] for r in P.exact_quartiles(df, list(columns)).collect()}
    assert got.keys() == columns.keys() - {"none"}
    for c, q in got.items():
        assert q == pytest.approx(np.percentile(columns[c], [25, 50, 75]).tolist(), abs=1e-12)


def test_sieve_keeps_matches_and_few_other_rows(spark):
    """However many keys are wanted, most rows with other keys are left out; null matches null."""
    wanted = spark.range(3_000_000).select(F.nullif("id", F.lit(7)).alias("key"))
    rows = spark.range(2_900_000, 3_100_000).select(F.nullif("id", F.lit(3_000_000)).alias("key"))
    kept = sieved(rows, ["key"], wanted)
    assert kept.where("key is null or key < 3000000").count() == 100_001
    assert kept.where("key > 3000000").count() < 5_000
