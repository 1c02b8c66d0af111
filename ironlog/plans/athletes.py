"""Athlete jobs: every request of ``athlete_requests`` answered in one job, plus
per-athlete windows over the whole clean table.  Aggregate answers are built
from per-(athlete, year) partials, so an athlete requested many times costs one
partial row per year and request, not its rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironlog.operators import athletes as A
from ironlog.operators.population import working_set
from ironlog.sources.tables import ATHLETE_REQUESTS, CLEAN_RESULTS, read_table


def _clean(spark, data_dir):
    return read_table(spark, data_dir, CLEAN_RESULTS)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_set(_clean(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ATHLETE_REQUESTS)


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's rows (for the jobs that return rows)."""
    return A.athlete_results(_rows(spark, data_dir), _requests(spark, data_dir))


# The rows of each request, shared by the request SQL below.
_REQUEST_ROWS = """
WITH m AS (SELECT q.request_id, r.* FROM published_results r JOIN athlete_requests q
           ON r.NameNormalized = q.athlete_name AND r.Year BETWEEN q.year_from AND q.year_to
           WHERE r.Year >= 2000)
"""


def athlete_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, row_id) of each requested athlete's rows in the requested years."""
    return _matched(spark, data_dir).select("request_id", "row_id")


ATHLETE_RESULTS_SQL = _REQUEST_ROWS + "SELECT request_id, row_id FROM m"


def home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's most frequent country."""
    return A.request_home_country(_rows(spark, data_dir), _requests(spark, data_dir))


_HOME = """, c AS (SELECT request_id, Country, count(*) AS k FROM m WHERE Country IS NOT NULL GROUP BY ALL),
h AS (SELECT request_id, arg_min(Country, (-k, Country)) AS hc FROM c GROUP BY ALL)
"""

HOME_COUNTRY_SQL = (_REQUEST_ROWS + _HOME + """
SELECT DISTINCT m.request_id, coalesce(h.hc, 'Desconocido') AS home_country
FROM m LEFT JOIN h USING (request_id)
""")


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's best squat, bench, deadlift and total."""
    return A.request_personal_records(_rows(spark, data_dir), _requests(spark, data_dir))


PERSONAL_RECORDS_SQL = _REQUEST_ROWS + """
SELECT request_id, max(Best3SquatKg) AS pr_squat, max(Best3BenchKg) AS pr_bench,
       max(Best3DeadliftKg) AS pr_deadlift, max(TotalKg) AS pr_total FROM m GROUP BY request_id
"""


def athlete_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's mean lifts per year."""
    return A.request_yearly_means(_rows(spark, data_dir), _requests(spark, data_dir))


ATHLETE_YEARLY_MEANS_SQL = _REQUEST_ROWS + """
SELECT request_id, Year, avg(Best3SquatKg) AS squat_mean, avg(Best3BenchKg) AS bench_mean,
       avg(Best3DeadliftKg) AS deadlift_mean FROM m GROUP BY request_id, Year
"""


def athlete_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile line per request."""
    return A.request_profile_summary(_rows(spark, data_dir), _requests(spark, data_dir))


ATHLETE_PROFILE_SUMMARY_SQL = _REQUEST_ROWS + _HOME + """
SELECT request_id, count(*) AS entries, min(Year) AS first_year, max(Year) AS last_year,
       coalesce(any_value(h.hc), 'Desconocido') AS home_country,
       max(Best3SquatKg) AS pr_squat, max(Best3BenchKg) AS pr_bench,
       max(Best3DeadliftKg) AS pr_deadlift, max(TotalKg) AS pr_total
FROM m LEFT JOIN h USING (request_id) GROUP BY request_id
"""


def athlete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's rows, newest year first."""
    return A.athlete_history(_matched(spark, data_dir))


ATHLETE_HISTORY_SQL = _REQUEST_ROWS + """
SELECT request_id, row_id, Year, AgeClass, Best3SquatKg, Best3BenchKg, Best3DeadliftKg, TotalKg
FROM m ORDER BY request_id, Year DESC, row_id
"""


def trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's straight-line trend per lift, six months past the last result."""
    return A.request_trend_projection(_rows(spark, data_dir), _requests(spark, data_dir))


_POINTS = """, p AS (
  SELECT request_id, lift, row_id, Date, value, CAST(Date - DATE '2020-01-01' AS DOUBLE) AS x FROM (
    SELECT request_id, row_id, Date, 'Squat' AS lift, Best3SquatKg AS value FROM m UNION ALL
    SELECT request_id, row_id, Date, 'Bench', Best3BenchKg FROM m UNION ALL
    SELECT request_id, row_id, Date, 'Deadlift', Best3DeadliftKg FROM m {extra})
  WHERE Date IS NOT NULL AND value IS NOT NULL),
s AS (SELECT request_id, lift, count(*) AS points, max(Date) AS last_date,
             arg_max(value, (Date, row_id)) AS start_value, max(value) AS record,
             CAST(max(Date) + INTERVAL 6 MONTH AS DATE) AS target_date,
             sum(x) AS sx, sum(value) AS sy, sum(x * value) AS sxy, sum(x * x) AS sxx
      FROM p GROUP BY request_id, lift HAVING count(*) >= 3),
f AS (SELECT *, CAST(points AS DOUBLE) AS n,
             CAST(target_date - DATE '2020-01-01' AS DOUBLE) AS xt,
             CASE WHEN CAST(points AS DOUBLE) * sxx - sx * sx <> 0
                  THEN (CAST(points AS DOUBLE) * sxy - sx * sy)
                       / (CAST(points AS DOUBLE) * sxx - sx * sx) END AS slope
      FROM s)
"""

TREND_PROJECTION_SQL = _REQUEST_ROWS + _POINTS.format(extra="") + """
SELECT request_id, lift, points, last_date, start_value, target_date,
       (sy + slope * (n * xt - sx)) / n AS projected_value
FROM f
"""


def projected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's record per lift and a projection never below it."""
    return A.request_projected_records(_rows(spark, data_dir), _requests(spark, data_dir))


PROJECTED_RECORDS_SQL = _REQUEST_ROWS + _POINTS.format(
    extra="UNION ALL SELECT request_id, row_id, Date, 'Total', TotalKg FROM m") + """
SELECT request_id, lift, record,
       greatest(coalesce((sy + slope * (n * xt - sx)) / n, record), record) AS projection
FROM f
"""


def running_record(spark: SparkSession, data_dir: str, lift: str = "TotalKg") -> DataFrame:
    """Every athlete's best-so-far lift at each result."""
    return A.running_record(_clean(spark, data_dir), lift)


RUNNING_RECORD_SQL = """
SELECT row_id, NameNormalized,
       CASE WHEN TotalKg IS NOT NULL THEN max(TotalKg) OVER (
         PARTITION BY NameNormalized ORDER BY Date ASC NULLS LAST, row_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running_record
FROM published_results WHERE NameNormalized IS NOT NULL
"""


def latest_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete's most recent result row."""
    return A.latest_result(_clean(spark, data_dir))


LATEST_RESULT_SQL = """
SELECT NameNormalized, row_id, Date, TotalKg, Federation, MeetName FROM (
  SELECT *, row_number() OVER (PARTITION BY NameNormalized
                               ORDER BY Date DESC NULLS FIRST, row_id DESC) AS rn
  FROM published_results WHERE NameNormalized IS NOT NULL)
WHERE rn = 1
"""


def attempt_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of good attempts per lift for every clean row."""
    return A.attempt_success_rates(_clean(spark, data_dir))


def _rate_sql(a, b, c):
    made = " + ".join(f"(CASE WHEN {x} > 0 THEN 1 ELSE 0 END)" for x in (a, b, c))
    return f"round_even(({made}) * 100.0::DOUBLE / 3.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE"


ATTEMPT_SUCCESS_RATES_SQL = f"""
SELECT row_id, {_rate_sql('Squat1Kg', 'Squat2Kg', 'Squat3Kg')} AS squat_pct,
       {_rate_sql('Bench1Kg', 'Bench2Kg', 'Bench3Kg')} AS bench_pct,
       {_rate_sql('Deadlift1Kg', 'Deadlift2Kg', 'Deadlift3Kg')} AS deadlift_pct
FROM published_results
"""
