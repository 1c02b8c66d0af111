"""Dashboard panels of every filter state against pandas, one state at a time."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from ironlog.operators.population import bin_edges
from ironlog.plans import population

FIELDS = ["Sex", "Equipment", "Country", "AgeClass"]


def numbers(rows, spec):
    """(panel, item, measure) -> value, or (value, midpoint) for bins, of one filter state."""
    keep = rows["Year"].notna() & rows["TotalKg"].notna()
    for f in FIELDS:
        if isinstance(spec[f], str):
            keep &= rows[f] == spec[f]
    for column, low, high in (("Year", "year_from", "year_to"), ("TotalKg", "total_from", "total_to")):
        for bound, side in ((spec[low], 1), (spec[high], -1)):
            if not pd.isna(bound):
                keep &= (rows[column] - bound) * side >= 0
    r, out = rows[keep], {}

    def put(panel, item, **values):
        for name, v in values.items():
            out[panel, "|".join(map(str, item)), name] = v

    for year, g in r.groupby("Year"):
        put("participation_by_year", [year], athletes=g["NameNormalized"].nunique(), mean_total=g["TotalKg"].mean())
        for sex, h in [*g.groupby("Sex"), ("Promedio", g)]:
            put("lift_trends", [year, sex], squat_mean=h["Best3SquatKg"].mean(), bench_mean=h["Best3BenchKg"].mean(),
                deadlift_mean=h["Best3DeadliftKg"].mean())
            if h is not g:
                put("entries_by_year_sex", [year, sex], rows=len(h))
    for column in ("Sex", "Equipment"):
        for value, g in r.groupby(column):
            put(f"category_share_{column.lower()}", [value], rows=len(g), share_pct=100 * len(g) / r[column].notna().sum())
    for country, g in r.groupby("Country"):
        put("country_summary", [country], athletes=g["NameNormalized"].nunique(), female_rows=(g["Sex"] == "F").sum(),
            male_rows=(g["Sex"] == "M").sum(), mean_squat=g["Best3SquatKg"].mean(), mean_bench=g["Best3BenchKg"].mean(),
            mean_deadlift=g["Best3DeadliftKg"].mean(), mean_total=g["TotalKg"].mean(), mean_dots=g["Dots"].mean(),
            mean_age_class=pd.to_numeric(g["AgeClass"], errors="coerce").mean())
    for label, g in r.groupby("AgeClass"):
        v = np.sort(g["TotalKg"].to_numpy())
        q1, q2, q3 = np.percentile(v, [25, 50, 75])
        inside = (v >= q1 - 1.5 * (q3 - q1)), (v <= q3 + 1.5 * (q3 - q1))
        put("age_class_box", [label], n=len(v), q1=q1, median=q2, q3=q3, lower_whisker=v[inside[0]].min(),
            upper_whisker=v[inside[1]].max(), outliers=(~(inside[0] & inside[1])).sum())
    points = r[r["BodyweightKg"].notna() & r["Sex"].notna()]
    if len(points):
        w = points["BodyweightKg"].to_numpy()
        edges = bin_edges(w.min(), w.max(), 12)
        bins = 1 + (w[:, None] > np.array(edges[1:-1]) + 1e-6).sum(axis=1)
        for i in range(1, 13):
            mean = points["TotalKg"][bins == i].mean()
            middle = (edges[i - 1] + edges[i]) / 2
            put("bodyweight_bin_means", [i], rows=((bins == i).sum(), middle), mean_lift=(mean, middle))
    return out


def same(value, expected, tolerance=1e-9):
    if value is None or (isinstance(expected, float) and math.isnan(expected)):
        return value is None and math.isnan(expected)
    return math.isclose(value, expected, rel_tol=tolerance, abs_tol=tolerance)


def check(found, rows, specs):
    got = {}
    for r in found.collect():
        key = r["spec_id"], r["panel"], r["item"], r["measure"]
        assert key not in got
        got[key] = r["value"], r["midpoint"]
    expected = {(s["spec_id"], *k): v for s in specs.to_dict("records") for k, v in numbers(rows, s).items()}
    assert got.keys() == expected.keys()
    for key, (value, midpoint) in got.items():
        want = expected[key]
        if isinstance(want, tuple):
            assert same(midpoint, want[1], 1e-3), key
            want = want[0]
        else:
            assert midpoint is None
        assert same(value, want), (key, value, want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_panels_of_saved_states(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = pd.read_parquet(f"{folder}/published_results.parquet")
    specs = pd.read_parquet(f"{folder}/filter_specs.parquet")
    check(population.dashboard_panels(spark, folder), rows[rows["Year"] >= 2000], specs)
