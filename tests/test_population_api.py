"""The single-filter API agrees with the table-driven filter job, and the working
set's row limit keeps the first rows in source order."""

from pyspark.sql import functions as F

from ironlog.operators.population import (FilterSpec, apply_filters, dashboard_participation, filtered_results,
                                          load_analysis_view, working_set)


def test_filter_spec_matches_filter_table(spark, sf_test):
    rows = working_set(spark.read.parquet(f"{sf_test}/published_results.parquet"))
    specs = spark.read.parquet(f"{sf_test}/filter_specs.parquet")
    together = filtered_results(rows.select("row_id", "Year", "TotalKg", "Sex", "Equipment",
                                            "Country", "AgeClass"), specs)
    for s in specs.collect():
        spec = FilterSpec(s.Sex, s.Equipment, s.Country, s.AgeClass, s.year_from, s.year_to,
                          s.total_from, s.total_to)
        alone = {r.row_id for r in apply_filters(rows, spec).select("row_id").collect()}
        joint = {r.row_id for r in together.where(F.col("spec_id") == s.spec_id)
                 .select("row_id").collect()}
        assert alone == joint, s.spec_id


def test_analysis_view_limit_keeps_first_rows(spark, sf_test):
    clean = spark.read.parquet(f"{sf_test}/published_results.parquet")
    view = load_analysis_view(clean, limit=25)
    want = [r.row_id for r in clean.where("Year >= 2000").orderBy("row_id").limit(25).collect()]
    assert sorted(r.row_id for r in view.collect()) == want
    assert len(view.columns) == 28


def test_participation_counts_an_athlete_once_a_year(spark):
    """Made-up results: several totals a year, inside and outside the ranges, and rows without a name."""
    rows = [("a", 100.0), ("a", 200.0), ("a", 200.0), ("a", 300.0), ("b", 300.0), ("b", 400.0), (None, 250.0)]
    results = spark.createDataFrame(
        [(i, y, n, t, "F", "Raw", None, "Open") for y in (2020, 2021) for i, (n, t) in enumerate(rows)],
        "row_id long, Year int, NameNormalized string, TotalKg double, Sex string, Equipment string, Country string, AgeClass string")
    ranges = [(None, None), (150.0, 300.0), (350.0, None), (None, 150.0), (150.0, 300.0), (500.0, None)]
    specs = spark.createDataFrame(
        [(i, "F", None, None, None, 2021, None, low, high) for i, (low, high) in enumerate(ranges)],
        "spec_id long, Sex string, Equipment string, Country string, AgeClass string, year_from int, year_to int, total_from double, total_to double")
    expected = set()
    for i, (low, high) in enumerate(ranges):
        kept = [(n, t) for n, t in rows if (low is None or t >= low) and (high is None or t <= high)]
        if kept:
            expected.add((i, 2021, len(kept), len({n for n, _ in kept if n}), sum(t for _, t in kept) / len(kept)))
    assert {tuple(r) for r in dashboard_participation(results, specs).collect()} == expected
