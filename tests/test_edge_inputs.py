"""Empty tables, odd labels and files laid out differently from one another."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from ironlog.functions.values import is_standard_weight_class
from ironlog.operators import athletes, cleaning, population, profiling
from ironlog.operators.star import dense_first_seen_ids
from ironlog.plans.ingest import refresh_published_results
from ironlog.sources.archives import ingest_archive_lines, read_archive_lines
from ironlog.sources.sinks import publish_table
from ironlog.sources.tables import read_results_csv
from ironlog.streaming.archives import LINES_SCHEMA, read_ingested, start_archive_stream


@pytest.fixture
def raw(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/meet_entries.parquet")


def test_reports_on_an_empty_table(spark, raw, sf_small):
    none = raw.limit(0)
    assert {r.null_pct for r in profiling.key_column_completeness(none).collect()} == {None}
    assert [r.removed_pct for r in cleaning.cleaning_funnel(none).collect()] == [None] * 6
    clean = spark.read.parquet(f"{sf_small}/published_results.parquet").limit(0)
    assert tuple(profiling.load_coverage(clean).first()) == (0, 0, None)


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("93",), ("93\n",), ("120+",)], "WeightClassKg string")
    assert [r[0] for r in rows.select(is_standard_weight_class()).collect()] == [True, False, True]
    label = F.lit("24\n")
    assert spark.range(1).select(population.number_or_null(label)).first()[0] is None


def test_csv_files_with_different_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="csv-orders-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("Name,Country,TotalKg\nAna,Chile,300\nEva,\"Two\nlines\",310\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("Country,TotalKg,Name\nPeru,400,Bo\n")
    rows = read_results_csv(spark, folder).orderBy("row_id").collect()
    assert [(r.Name, r.Country, r.TotalKg) for r in rows] == [
        ("Ana", "Chile", 300.0), ("Eva", "Two\nlines", 310.0), ("Bo", "Peru", 400.0)]
    assert len({r.row_id for r in rows}) == 3


def test_archives_of_one_name_and_members_that_are_no_text(spark):
    folder = tempfile.mkdtemp(prefix="zip-names-")
    for year in ("2023", "2024"):
        os.makedirs(os.path.join(folder, year))
        with zipfile.ZipFile(os.path.join(folder, year, "x.zip"), "w") as zf:
            zf.writestr("logo.png", bytes(range(256)))
            zf.writestr("entries.csv", f"Name,TotalKg\nAna,{year}\n")
    rows = ingest_archive_lines(read_archive_lines(spark, folder)).collect()
    assert {(r.archive_name, r.TotalKg) for r in rows} == {("2023/x.zip", 2023.0), ("2024/x.zip", 2024.0)}
    assert len({r.row_id for r in rows}) == 2


def test_keys_stay_dense_when_row_ids_have_gaps(spark):
    ids = [(archive << 32) + line for archive in range(1, 6) for line in range(200)]
    found = dense_first_seen_ids(spark.createDataFrame([(i,) for i in ids], "first long"), "first", "id", 16)
    assert [r["id"] for r in found.orderBy("first").collect()] == list(range(1, 1001))


def test_requests_count_only_the_named_athletes_years(spark):
    rows = spark.createDataFrame(
        [("Ana", 2001, "Chile", 100.0), ("Ana", 2002, "Peru", 120.0), ("Ana", 2002, "Peru", 110.0),
         ("Ana", 2009, "Cuba", 300.0), ("Bo", 2002, "Cuba", 400.0)],
        "NameNormalized string, Year int, Country string, v double")
    lifts = rows.select("*", *[F.col("v").alias(c) for c in (
        "Best3SquatKg", "Best3BenchKg", "Best3DeadliftKg", "TotalKg")])
    asked = spark.createDataFrame([(1, "Ana", 2001, 2002), (2, "Ana", 2009, 2009), (3, "Nobody", 2000, 2020)],
                                  "request_id long, athlete_name string, year_from int, year_to int")
    assert {tuple(r) for r in athletes.request_home_country(lifts, asked).collect()} == {(1, "Peru"), (2, "Cuba")}
    assert {(r.request_id, r.pr_total) for r in athletes.request_personal_records(lifts, asked).collect()} == {
        (1, 120.0), (2, 300.0)}


def test_publishing_drops_stale_years(spark, sf_small):
    clean = spark.read.parquet(f"{sf_small}/published_results.parquet")
    target = os.path.join(tempfile.mkdtemp(prefix="published-"), "table")
    publish_table(clean.withColumn("Year", F.lit(1900)), target)
    publish_table(clean, target)
    back = spark.read.parquet(target)
    assert back.count() == clean.count() and back.where("Year = 1900").count() == 0


def test_refresh_from_archives_to_the_published_table(spark, sf_small):
    found = refresh_published_results(spark, sf_small)
    assert found.count() > 0 and found.groupBy("archive_name", "line_no").count().where("count > 1").count() == 0
    assert found.groupBy("NameNormalized", "Date", "Federation").count().where("count > 1").count() == 0
    assert found.where("TotalKg < 50 OR TotalKg > 1500 OR AgeClass IS NULL OR Year <> year(Date)").count() == 0


def test_stream_takes_a_better_member_that_arrives_late(spark):
    run = tempfile.mkdtemp(prefix="late-")
    landing, target, work = (os.path.join(run, p) for p in ("landing", "raw", "work"))
    waves = [[("007", "entries-2.csv", 1, "Name"), ("007", "entries-2.csv", 2, "Ana"),
              ("b", "entries-2.csv", 2, "Bo")],
             [("007", "entries-1.csv", 1, "Name"), ("b", "entries-2.csv", 1, "Name\r\r")],
             [("b", "entries-1.csv", 2, "5,Cy"), ("b", "entries-1.csv", 1, "TotalKg,Name")]]
    seen = []
    for wave in waves:
        spark.createDataFrame(wave, LINES_SCHEMA).write.mode("append").parquet(landing)
        start_archive_stream(spark, landing, target, work).awaitTermination()
        seen.append({(r.archive_name, r.line_no, r.Name) for r in read_ingested(spark, target).collect()})
    assert seen == [{("007", 2, "Ana")}, {("b", 2, None)}, {("b", 2, "Cy")}]
