"""Athlete analytics for whole tables of athlete requests.

A request names an athlete (a ``NameNormalized`` value) and an inclusive year
range.  Every request is answered in the same job: the working set joins the
request table on the athlete key (an equi-join; AQE splits a hot athlete's
partition) and each answer is an aggregate keyed by ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironlog.functions.lookups import NOT_KNOWN
from ironlog.functions.values import positive_share_pct
from ironlog.schema import ATTEMPTS

TREND_LIFTS = [("Squat", "Best3SquatKg"), ("Bench", "Best3BenchKg"),
               ("Deadlift", "Best3DeadliftKg")]
RECORD_LIFTS = TREND_LIFTS + [("Total", "TotalKg")]


def athlete_results(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of each requested athlete within the request's years, tagged with
    ``request_id``.  Repeated requests each get their own rows."""
    req = requests.select("request_id", F.col("athlete_name").alias("_name"),
                          F.col("year_from").alias("_from"), F.col("year_to").alias("_to"))
    joined = rows.join(req, (rows["NameNormalized"] == req["_name"])
                       & (rows["Year"] >= req["_from"]) & (rows["Year"] <= req["_to"]))
    return joined.drop("_name", "_from", "_to")


def country_counts(df: DataFrame, key: str, years: bool = False, records: bool = False
                   ) -> DataFrame:
    """Rows per (key, Country), with their year range and best lifts when asked:
    a hash aggregate that shrinks the rows before anything is picked per key."""
    extra = []
    if years:
        extra += [F.min("Year").alias("_fy"), F.max("Year").alias("_ly")]
    if records:
        extra += [F.max("Best3SquatKg").alias("_sq"), F.max("Best3BenchKg").alias("_bp"),
                  F.max("Best3DeadliftKg").alias("_dl"), F.max("TotalKg").alias("_tot")]
    return df.groupBy(key, "Country").agg(F.count(F.lit(1)).alias("_n"), *extra)


def modal_country() -> Column:
    """Over ``country_counts`` rows of one key: the most frequent non-null country,
    ties to the smallest, 'Desconocido' when there is none."""
    top = F.min(F.when(F.col("Country").isNotNull(),
                       F.struct((-F.col("_n")).alias("_neg"), F.col("Country").alias("_c"))))
    return F.coalesce(top["_c"], F.lit(NOT_KNOWN))


def home_country(matched: DataFrame, key: str = "request_id") -> DataFrame:
    """Most frequent non-null country per request, ties to the smallest value,
    'Desconocido' when every country is null."""
    return country_counts(matched, key).groupBy(key).agg(modal_country().alias("home_country"))


def personal_records(matched: DataFrame, key: str = "request_id") -> DataFrame:
    """Independent maxima of the three lifts and the total."""
    return matched.groupBy(key).agg(
        F.max("Best3SquatKg").alias("pr_squat"), F.max("Best3BenchKg").alias("pr_bench"),
        F.max("Best3DeadliftKg").alias("pr_deadlift"), F.max("TotalKg").alias("pr_total"))


def athlete_yearly_means(matched: DataFrame, key: str = "request_id") -> DataFrame:
    """Mean squat, bench and deadlift per request and year, from matched rows."""
    return matched.groupBy(key, "Year").agg(
        F.avg("Best3SquatKg").alias("squat_mean"), F.avg("Best3BenchKg").alias("bench_mean"),
        F.avg("Best3DeadliftKg").alias("deadlift_mean"))


def athlete_profile_summary(matched: DataFrame, key: str = "request_id") -> DataFrame:
    """Entries, active years, home country and the four records: per-country
    partial aggregates combined per request."""
    return country_counts(matched, key, years=True, records=True).groupBy(key).agg(
        F.sum("_n").alias("entries"), F.min("_fy").alias("first_year"),
        F.max("_ly").alias("last_year"), modal_country().alias("home_country"),
        F.max("_sq").alias("pr_squat"), F.max("_bp").alias("pr_bench"),
        F.max("_dl").alias("pr_deadlift"), F.max("_tot").alias("pr_total"))


def athlete_history(matched: DataFrame, key: str = "request_id") -> DataFrame:
    """Year, age class and the four lifts.  For display, sort by newest year, then ``row_id``."""
    return matched.select(key, "row_id", "Year", "AgeClass", "Best3SquatKg", "Best3BenchKg",
                          "Best3DeadliftKg", "TotalKg")


# Day numbers count from this date, keeping the fit's sums small.
DAY_ORIGIN = "2020-01-01"


def lift_partials(df: DataFrame, lifts, keys: list[str]) -> DataFrame:
    """Per (keys, lift): the combinable pieces of a least-squares fit of lift on
    date — n, Sx, Sy, Sxy, Sxx with x in whole days from a fixed origin — plus the
    latest (Date, row_id, value) and the record."""
    stacked = df.select(*keys, "row_id", "Date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("lift"), F.col(col).cast("double").alias("value"))
        for name, col in lifts])))
    pts = stacked.where(F.col("Date").isNotNull() & F.col("value").isNotNull())
    x = F.date_diff(F.col("Date"), F.lit(DAY_ORIGIN).cast("date")).cast("double")
    return pts.groupBy(*keys, "lift").agg(
        F.count(F.lit(1)).alias("_pts"), F.sum(x).alias("_sx"), F.sum("value").alias("_sy"),
        F.sum(x * F.col("value")).alias("_sxy"), F.sum(x * x).alias("_sxx"),
        F.max(F.struct("Date", "row_id", "value")).alias("_last"),
        F.max("value").alias("_rec"))


def fit_lines(partials: DataFrame, key: str, months: int, min_points: int) -> DataFrame:
    """Combine lift partials per (key, lift) and evaluate the fitted line
    ``months`` calendar months after the latest date (day clamped to the month's
    end); null when all dates are equal.

    slope = (n Sxy - Sx Sy) / (n Sxx - Sx^2) and the line at t is
    (Sy + slope (n t - Sx)) / n.  With whole days and lifts in binary fractions of
    a kilogram the sums are exact, so the result does not depend on how the
    points were grouped."""
    fit = partials.groupBy(key, "lift").agg(
        F.sum("_pts").alias("points"), F.sum("_sx").alias("_sx"), F.sum("_sy").alias("_sy"),
        F.sum("_sxy").alias("_sxy"), F.sum("_sxx").alias("_sxx"),
        F.max("_last").alias("_last"), F.max("_rec").alias("record"))
    fit = fit.where(F.col("points") >= min_points)
    n = F.col("points").cast("double")
    den = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(den != 0, (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den)
    last_date = F.col("_last.Date")
    target = F.add_months(last_date, months)
    xt = F.date_diff(target, F.lit(DAY_ORIGIN).cast("date")).cast("double")
    projected = (F.col("_sy") + slope * (n * xt - F.col("_sx"))) / n
    return fit.select(key, "lift", "points", last_date.alias("last_date"),
                      F.col("_last.value").alias("start_value"), "record",
                      target.alias("target_date"), projected.alias("projected_value"))


def _line_fit(matched: DataFrame, lifts, key: str, months: int, min_points: int) -> DataFrame:
    return fit_lines(lift_partials(matched, lifts, [key]), key, months, min_points)


def trend_projection(matched: DataFrame, months: int = 6, min_points: int = 3,
                     key: str = "request_id") -> DataFrame:
    """Per request and lift (squat, bench, deadlift): the fitted line evaluated six
    months after the latest result.  It may fall."""
    fit = _line_fit(matched, TREND_LIFTS, key, months, min_points)
    return fit.select(key, "lift", "points", "last_date", "start_value", "target_date",
                      "projected_value")


def projected_records(matched: DataFrame, months: int = 6, min_points: int = 3,
                      key: str = "request_id") -> DataFrame:
    """Per request and lift (the three lifts and the total): the current record and
    the six-month projection, never below the record."""
    fit = _line_fit(matched, RECORD_LIFTS, key, months, min_points)
    return fit.select(key, "lift", "record",
                      F.greatest(F.col("projected_value"), F.col("record")).alias("projection"))


def running_record(df: DataFrame, lift: str = "TotalKg", key: str = "NameNormalized"
                   ) -> DataFrame:
    """Best-so-far lift at each of an athlete's results (ordered by Date, then
    row_id); null where the row's own value is null.

    A window over each athlete would put a very active athlete into one task.
    Instead the carry-in from earlier days comes from a prefix maximum over the
    per-(athlete, day) maxima (a day-level table, bounded by the calendar for
    any athlete), and the row-level window is partitioned by (athlete, day).
    """
    rows = df.where(F.col(key).isNotNull()).select("row_id", key, "Date",
                                                  F.col(lift).alias("_v"))
    per_day = rows.groupBy(key, "Date").agg(F.max("_v").alias("_day_max"))
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_last("Date")).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_day.select(F.col(key).alias("_ck"), F.col("Date").alias("_cd"),
                           F.max("_day_max").over(earlier).alias("_carry"))
    same_day = Window.partitionBy(key, "Date").orderBy("row_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_within", F.max("_v").over(same_day))
    joined = within.join(carry, (within[key] == carry["_ck"]) & within["Date"].eqNullSafe(carry["_cd"]))
    best = F.greatest(F.col("_within"), F.col("_carry"))
    return joined.select("row_id", key, F.when(F.col("_v").isNotNull(), best)
                         .alias("running_record"))


def latest_result(df: DataFrame, key: str = "NameNormalized") -> DataFrame:
    """Each athlete's last row by date (a null date counts as latest), ties to the
    largest row_id.  ``max`` of a struct is combinable, so no athlete's rows
    gather in one task."""
    pick = F.max(F.struct(F.col("Date").isNull().alias("_undated"), "Date", "row_id",
                          "TotalKg", "Federation", "MeetName")).alias("_last")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(pick)
            .select(key, "_last.row_id", "_last.Date", "_last.TotalKg", "_last.Federation",
                    "_last.MeetName"))


def attempt_success_rates(df: DataFrame) -> DataFrame:
    """Share of the three attempts above zero, per lift and row."""
    return df.select("row_id", *[positive_share_pct(cols).alias(f"{lift}_pct")
                                 for lift, cols in ATTEMPTS.items()])


# Whole request tables over per-(athlete, year) partial aggregates.  A request
# needs its athlete's rows only through combinable aggregates, so rows are first
# reduced per athlete and year (map-side, so a very active athlete spreads over
# every task) and each request joins at most one partial row per year of its
# range: the work no longer multiplies an athlete's rows by the number of times
# that athlete is requested.

def _requested(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of requested athletes only, so that nobody else's are aggregated."""
    names = requests.select(F.col("athlete_name").alias("NameNormalized")).distinct()
    return rows.join(names, "NameNormalized", "left_semi")


def _requests_over(partials: DataFrame, requests: DataFrame,
                   key: str = "NameNormalized") -> DataFrame:
    req = requests.select("request_id", F.col("athlete_name").alias("_name"),
                          F.col("year_from").alias("_from"), F.col("year_to").alias("_to"))
    joined = partials.join(req, (partials[key] == req["_name"])
                           & (partials["Year"] >= req["_from"]) & (partials["Year"] <= req["_to"]))
    return joined.drop("_name", "_from", "_to", key)


def request_country_counts(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (request, Country): rows, year range and best lifts — the shape
    ``country_counts(..., years=True, records=True)`` gives from matched rows."""
    partials = _requested(rows, requests).groupBy("NameNormalized", "Year", "Country").agg(
        F.count(F.lit(1)).alias("_n"), F.max("Best3SquatKg").alias("_sq"),
        F.max("Best3BenchKg").alias("_bp"), F.max("Best3DeadliftKg").alias("_dl"),
        F.max("TotalKg").alias("_tot"))
    per = _requests_over(partials, requests)
    return per.groupBy("request_id", "Country").agg(
        F.sum("_n").alias("_n"), F.min("Year").alias("_fy"), F.max("Year").alias("_ly"),
        F.max("_sq").alias("_sq"), F.max("_bp").alias("_bp"), F.max("_dl").alias("_dl"),
        F.max("_tot").alias("_tot"))


def request_home_country(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Most frequent country of each request's rows ('Desconocido' if none)."""
    return (request_country_counts(rows, requests).groupBy("request_id")
            .agg(modal_country().alias("home_country")))


def request_personal_records(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Best squat, bench, deadlift and total of each request, each on its own."""
    return request_country_counts(rows, requests).groupBy("request_id").agg(
        F.max("_sq").alias("pr_squat"), F.max("_bp").alias("pr_bench"),
        F.max("_dl").alias("pr_deadlift"), F.max("_tot").alias("pr_total"))


def request_profile_summary(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Entries, active years, home country and records of each request."""
    return request_country_counts(rows, requests).groupBy("request_id").agg(
        F.sum("_n").alias("entries"), F.min("_fy").alias("first_year"),
        F.max("_ly").alias("last_year"), modal_country().alias("home_country"),
        F.max("_sq").alias("pr_squat"), F.max("_bp").alias("pr_bench"),
        F.max("_dl").alias("pr_deadlift"), F.max("_tot").alias("pr_total"))


def request_yearly_means(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean lifts per request and year from per-(athlete, year) sums and counts."""
    lifts = [("squat", "Best3SquatKg"), ("bench", "Best3BenchKg"),
             ("deadlift", "Best3DeadliftKg")]
    partials = _requested(rows, requests).groupBy("NameNormalized", "Year").agg(*[
        x for name, col in lifts
        for x in (F.sum(col).alias(f"_s_{name}"), F.count(col).alias(f"_c_{name}"))])
    per = _requests_over(partials, requests)
    return per.select("request_id", "Year", *[
        F.try_divide(F.col(f"_s_{name}"), F.when(F.col(f"_c_{name}") > 0, F.col(f"_c_{name}")))
        .alias(f"{name}_mean") for name, _ in lifts])


def request_trend_projection(rows: DataFrame, requests: DataFrame, months: int = 6,
                             min_points: int = 3) -> DataFrame:
    """Six-month line projection per request and lift (squat, bench, deadlift)."""
    partials = _requests_over(lift_partials(_requested(rows, requests), TREND_LIFTS,
                                            ["NameNormalized", "Year"]), requests)
    return fit_lines(partials, "request_id", months, min_points).select(
        "request_id", "lift", "points", "last_date", "start_value", "target_date",
        "projected_value")


def request_projected_records(rows: DataFrame, requests: DataFrame, months: int = 6,
                              min_points: int = 3) -> DataFrame:
    """Record and a projection never below it, per request and lift (with total)."""
    partials = _requests_over(lift_partials(_requested(rows, requests), RECORD_LIFTS,
                                            ["NameNormalized", "Year"]), requests)
    return fit_lines(partials, "request_id", months, min_points).select(
        "request_id", "lift", "record",
        F.greatest(F.col("projected_value"), F.col("record")).alias("projection"))
