"""Boundary cases of the cleaning and analytics rules, on small rows built here.

All names, meets and numbers below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ironlog.functions.text import fold_accents, normalize_name
from ironlog.functions.values import (age_group, age_group_detailed, relative_strength,
                                      strict_date, weight_class)
from ironlog.operators import athletes as A
from ironlog.operators import cleaning as C
from ironlog.operators import population as Pop
from ironlog.operators import profiling as P
from ironlog.operators import star as S

D = dt.date


def col_values(df, col, order="_i"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_validity_filter_keeps_only_50_and_1500(spark):
    rows = [(i, t, "2020-01-01") for i, t in enumerate([None, 0.0, 49.9, 50.0, 1500.0, 1500.1])]
    df = spark.createDataFrame(rows, "row_id long, TotalKg double, Date string")
    passing, rejected = C.split_valid(df)
    assert sorted(r.TotalKg for r in passing.collect()) == [50.0, 1500.0]
    reasons = {r.row_id: r.reason for r in rejected.collect()}
    assert reasons == {0: "total_not_positive", 1: "total_not_positive",
                       2: "total_out_of_range", 5: "total_out_of_range"}


def test_dates_before_1980_and_impossible_days_fail(spark):
    rows = [(0, 100.0, "1979-12-31"), (1, 100.0, "1980-01-01"), (2, 100.0, "2003-02-30"),
            (3, 100.0, "2016-6-5"), (4, 100.0, "03/14/2012"), (5, 100.0, None)]
    df = spark.createDataFrame(rows, "row_id long, TotalKg double, Date string")
    passing, rejected = C.split_valid(df)
    assert [r.row_id for r in passing.collect()] == [1]
    assert {r.reason for r in rejected.collect()} == {"date_invalid_or_before_1980"}


def test_relative_strength_and_bands(spark):
    df = spark.createDataFrame([(0, 400.0, 80.0), (1, 400.0, 0.0), (2, 400.0, None)],
                               "_i int, TotalKg double, BodyweightKg double")
    assert col_values(df.select("_i", relative_strength().alias("r")), "r") == [5.0, None, None]
    ages = spark.createDataFrame([(i, a) for i, a in enumerate([0.0, 23.0, 23.5, 100.0, 101.0])],
                                 "_i int, Age double")
    assert col_values(ages.select("_i", age_group().alias("g")), "g") == [
        "Youth", "Youth", "Open", "Masters3+", None]
    ages2 = spark.createDataFrame([(i, a) for i, a in enumerate([0.0, 12.0, 18.0, 65.0, 65.5])],
                                  "_i int, Age double")
    assert col_values(ages2.select("_i", age_group_detailed().alias("g")), "g") == [
        None, "<12", "12-17", "55-64", "65+"]
    bws = spark.createDataFrame([(i, w) for i, w in enumerate([0.0, 59.0, 119.9, 120.0, None])],
                                "_i int, BodyweightKg double")
    assert col_values(bws.select("_i", weight_class().alias("w")), "w") == [
        "-59", "59-65", "105-119", "120+", "Desconocido"]


def test_name_normalisation(spark):
    names = [" sean  o'neil #2", "JEAN-LUC", "a.j. li", "a & b", "\tøyvind j.  ", None]
    df = spark.createDataFrame(list(enumerate(names)), "_i int, Name string")
    got = col_values(df.select("_i", normalize_name("Name").alias("n")), "n")
    assert got == ["Sean O'Neil 2", "Jean-Luc", "AJ Li", "A  B", "Øyvind J", None]


def test_accent_folding_matches_python(spark):
    import unicodedata
    names = ["José Muñoz", "Øyvind", "Łukasz", "Zsófia Ågren", None]
    df = spark.createDataFrame(list(enumerate(names)), "_i int, n string")
    got = col_values(df.select("_i", fold_accents("n").alias("f")), "f")
    want = [None if n is None else "".join(
        c for c in unicodedata.normalize("NFD", n) if unicodedata.category(c) != "Mn")
        for n in names]
    assert got == want
    assert got[:3] == ["Jose Munoz", "Øyvind", "Łukasz"]


def test_standardised_categories(spark):
    rows = [(0, "SBD", None, "Wraps", " f", " yes"), (1, "B", " ", "Straps", "m ", None),
            (2, "BD", "-", "Multi-Ply", None, "YES "), (3, "bench", "N/A", "Unlimited", "Mx", "x"),
            (4, None, " FED-A ", None, "F", "Yes")]
    df = spark.createDataFrame(rows, "_i int, Event string, Federation string, Equipment string, "
                                     "Sex string, Tested string")
    out = C.standardize_categories(df).orderBy("_i").collect()
    assert [r.Event for r in out] == ["Full Power", "B", "Bd", "Bench Only", "None"]
    assert [r.Federation for r in out] == ["Unknown", "Desconocida", "Desconocida",
                                           "Desconocida", "FED-A"]
    assert [r.RawOrEquipped for r in out] == ["Raw", "Otro", "Equipped", "Otro", "Desconocido"]
    assert [r.Sex for r in out] == ["F", "M", None, "MX", "F"]
    assert [r.Tested for r in out] == ["YES", "NONE", "YES", "X", "YES"]


def test_attempt_success(spark):
    df = spark.createDataFrame([(1, 100.0, -105.0, None) + (None,) * 6],
                               "row_id long, Squat1Kg double, Squat2Kg double, Squat3Kg double, "
                               "Bench1Kg double, Bench2Kg double, Bench3Kg double, "
                               "Deadlift1Kg double, Deadlift2Kg double, Deadlift3Kg double")
    r = A.attempt_success_rates(df).first()
    assert (r.squat_pct, r.bench_pct, r.deadlift_pct) == (33.3, 0.0, 0.0)


def test_rare_countries_and_continents(spark):
    rows = [(i, "Tuvalu") for i in range(4)] + [(10 + i, "Nauru") for i in range(5)] + \
           [(20 + i, c) for i, c in enumerate(["USA"] * 5 + [None] * 2)]
    df = spark.createDataFrame(rows, "row_id long, Country string")
    lookup = spark.createDataFrame([("USA", "América del Norte"), ("Nauru", "Oceanía")],
                                   "Country string, Continent string")
    out = {r.row_id: (r.Country, r.Continent) for r in C.country_continents(df, lookup).collect()}
    assert out[0] == ("Other", "Desconocido")
    assert out[10] == ("Nauru", "Oceanía")
    assert out[20] == ("United States", "América del Norte")
    assert out[25] == ("Other", "Desconocido")  # 'Unknown' on two rows is rare too


def test_dedupe_keeps_lowest_row_id(spark):
    rows = [(5, "Ana", "2020-01-01", "F1", "SBD"), (3, "Ana", "2020-01-01", "F1", "B"),
            (7, None, None, None, "x"), (9, None, None, None, "y")]
    df = spark.createDataFrame(rows, "row_id long, Name string, Date string, Federation string, "
                                     "Event string")
    out = sorted((r.row_id, r.Event) for r in C.first_per_key(df, ["Name", "Date", "Federation"])
                 .collect())
    assert out == [(3, "B"), (7, "x")]


def test_running_record_masks_missing(spark):
    rows = [(1, "A", D(2020, 1, 1), 100.0), (2, "A", D(2020, 1, 2), None),
            (3, "A", D(2020, 1, 3), 90.0), (4, "A", D(2020, 1, 3), 110.0),
            (5, "B", D(2020, 1, 1), 50.0)]
    df = spark.createDataFrame(rows, "row_id long, NameNormalized string, Date date, TotalKg double")
    out = {r.row_id: r.running_record for r in A.running_record(df).collect()}
    assert out == {1: 100.0, 2: None, 3: 100.0, 4: 110.0, 5: 50.0}


def test_lift_trends_pool_includes_null_sex(spark):
    rows = [(2020, "M", 100.0), (2020, "M", 200.0), (2020, "F", 60.0), (2020, None, 40.0)]
    df = spark.createDataFrame(rows, "Year int, Sex string, Best3SquatKg double").withColumns(
        {"Best3BenchKg": F.lit(None).cast("double"), "Best3DeadliftKg": F.lit(None).cast("double")})
    out = {r.Sex: r.squat_mean for r in Pop.lift_trends(df).collect()}
    assert out == {"M": 150.0, "F": 60.0, "Promedio": 100.0}


def test_country_summary_counts_rows(spark):
    rows = [("Chile", "Ana", "F", "24-34", 300.0)] * 3
    df = spark.createDataFrame(rows, "Country string, NameNormalized string, Sex string, "
                                     "AgeClass string, TotalKg double")
    for c in ["Best3SquatKg", "Best3BenchKg", "Best3DeadliftKg", "Dots"]:
        df = df.withColumn(c, F.lit(1.0))
    r = Pop.country_summary(df).first()
    assert (r.athletes, r.female_rows, r.male_rows, r.mean_age_class) == (1, 3, 0, None)


def test_bodyweight_bins(spark):
    rows = [(1, "M", 60.0, 100.0), (2, "M", 70.0, 200.0), (3, "F", 180.0, 300.0)]
    df = spark.createDataFrame(rows, "row_id long, Sex string, BodyweightKg double, TotalKg double")
    out = {r.bin: r for r in Pop.bodyweight_bin_means(df).collect()}
    assert len(out) == 12
    assert (out[1].rows, out[1].midpoint, out[1].mean_lift) == (2, 64.94, 150.0)
    assert (out[12].rows, out[12].mean_lift) == (1, 300.0)
    assert sum(r.rows for r in out.values()) == 3
    assert sorted(b for b, r in out.items() if r.rows == 0) == list(range(2, 12))


def test_home_country_tie_goes_to_smallest(spark):
    rows = [(1, "Norway"), (1, "Norway"), (1, "Chile"), (1, "Chile"), (2, None)]
    df = spark.createDataFrame(rows, "request_id long, Country string")
    assert {r.request_id: r.home_country for r in A.home_country(df).collect()} == {
        1: "Chile", 2: "Desconocido"}


def _points(spark, rows):
    return spark.createDataFrame(
        [(1, i, d, v, v, v, v) for i, (d, v) in enumerate(rows)],
        "request_id long, row_id long, Date date, Best3SquatKg double, Best3BenchKg double, "
        "Best3DeadliftKg double, TotalKg double")


def test_trend_projection_may_fall_and_records_floor(spark):
    df = _points(spark, [(D(2023, 1, 1), 300.0), (D(2023, 1, 2), 299.0), (D(2023, 1, 3), 298.0)])
    t = {r.lift: r for r in A.trend_projection(df).collect()}
    assert t["Squat"].target_date == D(2023, 7, 3)
    assert t["Squat"].projected_value == pytest.approx(117.0)
    assert t["Squat"].start_value == 298.0 and t["Squat"].points == 3
    p = {r.lift: r for r in A.projected_records(df).collect()}
    assert set(p) == {"Squat", "Bench", "Deadlift", "Total"}
    assert (p["Total"].record, p["Total"].projection) == (300.0, 300.0)


def test_projection_needs_three_points_and_distinct_dates(spark):
    two = _points(spark, [(D(2023, 1, 1), 300.0), (D(2023, 1, 2), 299.0)])
    assert A.trend_projection(two).count() == 0
    same = _points(spark, [(D(2023, 8, 31), 300.0), (D(2023, 8, 31), 310.0),
                           (D(2023, 8, 31), 305.0)])
    t = A.trend_projection(same).where("lift = 'Squat'").first()
    assert t.projected_value is None and t.target_date == D(2024, 2, 29)
    p = A.projected_records(same).where("lift = 'Squat'").first()
    assert p.projection == 310.0


def _cohort_case(spark):
    rows = spark.createDataFrame(
        [(i, "M", 80.0, t, 2020) for i, t in enumerate([400.0, 430.0, 430.0, 500.0])] +
        [(10, "M", 74.9, 100.0, 2020), (11, "M", 85.1, 100.0, 2020), (12, "F", 80.0, 1.0, 2020)],
        "row_id long, Sex string, BodyweightKg double, TotalKg double, Year int")
    probes = spark.createDataFrame(
        [(1, "M", 80.0, 200.0, 130.0, 100.0), (2, "M", 80.0, 300.0, 200.0, 100.0),
         (3, "M", 80.0, 200.0, 130.0, 100.0)],
        "probe_id long, Sex string, BodyweightKg double, squat_kg double, bench_kg double, "
        "deadlift_kg double")
    return rows, probes


def test_nonstandard_weight_classes(spark):
    labels = ["120+", "67.5", "82,5", "90kg", "+", None, "93"]
    df = spark.createDataFrame([(x,) for x in labels], "WeightClassKg string")
    assert P.nonstandard_weight_classes(df).first()[0] == 4
    cat = {r.label: (r.sort_key, r.position) for r in P.weight_class_catalog(df).collect()}
    assert cat["82,5"] == (82.5, 2) and cat["90kg"] == (90.0, 3) and cat["+"] == (None, 6)


def test_star_keys_null_safe_and_dense(spark):
    rows = [(10, "Open 1", None, None, "USA", D(2020, 1, 1)), (4, "Open 1", None, None, "USA",
            D(2020, 1, 1)), (7, "Open 2", "Town", "TX", "USA", D(2020, 2, 1))]
    df = spark.createDataFrame(rows, "row_id long, MeetName string, MeetTown string, "
                                     "MeetState string, MeetCountry string, Date date")
    dim = {r.MeetName: r.MeetID for r in S.dim_meet(df).collect()}
    assert dim == {"Open 1": 1, "Open 2": 2}
    ids = S.dense_first_seen_ids(spark.range(0, 100000, 7).withColumnRenamed("id", "first"),
                                 "first", "k", stretch_bits=6)
    got = ids.agg(F.min("k"), F.max("k"), F.count_distinct("k"), F.count("*")).first()
    assert tuple(got) == (1, 14286, 14286, 14286)
    assert ids.where(F.col("k") != F.col("first") / 7 + 1).count() == 0


def test_latest_result_null_date_wins(spark):
    rows = [(1, "A", D(2020, 1, 1)), (2, "A", None), (3, "B", D(2021, 1, 1)),
            (4, "B", D(2021, 1, 1))]
    df = spark.createDataFrame(rows, "row_id long, NameNormalized string, Date date").withColumns(
        {"TotalKg": F.lit(1.0), "Federation": F.lit("F"), "MeetName": F.lit("M")})
    assert {r.NameNormalized: r.row_id for r in A.latest_result(df).collect()} == {"A": 2, "B": 4}


def test_strict_date_rule(spark):
    df = spark.createDataFrame([(0, "2024-02-29"), (1, "2023-02-29"), (2, " 2024-01-01")],
                               "_i int, d string")
    assert col_values(df.select("_i", strict_date("d").alias("x")), "x") == [
        D(2024, 2, 29), None, None]


def test_title_case_matches_python_on_special_letters(spark):
    from ironlog.functions.text import title_case
    words = ["ßen straße", "ǆungla", "ﬁnal ﬂow", "ªbc ⓐbc", "ᾳδη", "o'neil-smith", "ΣΟΦΊΑ",
             "ǅemal", "hello\tworld"]
    df = spark.createDataFrame(list(enumerate(words)), "_i int, w string")
    got = col_values(df.select("_i", title_case("w").alias("t")), "t")
    assert got == [w.title() for w in words]


def test_white_space_follows_python(spark):
    from ironlog.functions.text import strip_unicode
    # Made-up names padded with separator controls, tabs and no-break spaces.
    texts = ["\x1f Ana \x1c", "\t Bo　", " Cy   Di "]
    df = spark.createDataFrame(list(enumerate(texts)), "_i int, t string")
    assert col_values(df.select("_i", strip_unicode("t").alias("s")), "s") == [
        t.strip() for t in texts]
    names = spark.createDataFrame(list(enumerate(texts)), "_i int, Name string")
    got = col_values(names.select("_i", normalize_name("Name").alias("n")), "n")
    assert got == ["Ana", "Bo", "Cy Di"]
