"""Dashboard population jobs over the clean results table (``published_results``).

The working set is the clean rows from 2000 on; saved filter states
(``filter_specs``) are answered all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironlog.operators import panels
from ironlog.operators import population as Pop
from ironlog.sources.tables import CLEAN_RESULTS, FILTER_SPECS, read_table


def _clean(spark, data_dir):
    return read_table(spark, data_dir, CLEAN_RESULTS)


def _working(spark, data_dir, min_year: int = 2000):
    return Pop.working_set(_clean(spark, data_dir), min_year)


def load_analysis_view(spark: SparkSession, data_dir: str, min_year: int = 2000,
                       limit: int | None = None) -> DataFrame:
    """The dashboard's working set with the analysis columns."""
    return Pop.load_analysis_view(_clean(spark, data_dir), min_year, limit)


LOAD_ANALYSIS_VIEW_SQL = """
SELECT row_id, NameNormalized, Sex, Equipment, Country, Year, Date, AgeClass, WeightClass,
       BodyweightKg, Federation, Best3SquatKg, Best3BenchKg, Best3DeadliftKg, TotalKg, Wilks, Dots,
       Glossbrenner, Goodlift, Squat1Kg, Squat2Kg, Squat3Kg, Bench1Kg, Bench2Kg, Bench3Kg,
       Deadlift1Kg, Deadlift2Kg, Deadlift3Kg
FROM published_results WHERE Year >= 2000
"""

_SPEC_MATCH = """
FROM (SELECT * FROM published_results WHERE Year >= 2000) r JOIN filter_specs s
  ON (s.Sex IS NULL OR r.Sex = s.Sex) AND (s.Equipment IS NULL OR r.Equipment = s.Equipment)
 AND (s.Country IS NULL OR r.Country = s.Country) AND (s.AgeClass IS NULL OR r.AgeClass = s.AgeClass)
 AND r.Year IS NOT NULL AND (s.year_from IS NULL OR r.Year >= s.year_from)
 AND (s.year_to IS NULL OR r.Year <= s.year_to)
 AND r.TotalKg IS NOT NULL AND (s.total_from IS NULL OR r.TotalKg >= s.total_from)
 AND (s.total_to IS NULL OR r.TotalKg <= s.total_to)
"""


def filtered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """(spec_id, row_id) for every saved filter state and working-set row it keeps."""
    specs = read_table(spark, data_dir, FILTER_SPECS)
    rows = _working(spark, data_dir).select("row_id", "Year", "TotalKg", *Pop.FILTER_FIELDS)
    return Pop.filtered_results(rows, specs).select("spec_id", "row_id")


FILTERED_RESULTS_SQL = "SELECT s.spec_id, r.row_id " + _SPEC_MATCH


def dashboard_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly participation under every saved filter state."""
    specs = read_table(spark, data_dir, FILTER_SPECS)
    return Pop.dashboard_participation(_working(spark, data_dir), specs)


DASHBOARD_PARTICIPATION_SQL = ("SELECT s.spec_id, r.Year, count(*) AS rows, "
                               "count(DISTINCT r.NameNormalized) AS athletes, "
                               "avg(r.TotalKg) AS mean_total " + _SPEC_MATCH
                               + " GROUP BY s.spec_id, r.Year")


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every population panel under every saved filter state."""
    return panels.dashboard_panels(_working(spark, data_dir), read_table(spark, data_dir, FILTER_SPECS))


def bodyweight_points(spark: SparkSession, data_dir: str, lift: str = "TotalKg") -> DataFrame:
    """Bodyweight against one lift, by sex."""
    return Pop.bodyweight_points(_working(spark, data_dir), lift)


BODYWEIGHT_POINTS_SQL = """
SELECT row_id, Sex, BodyweightKg, TotalKg AS lift_kg FROM published_results
WHERE Year >= 2000 AND BodyweightKg IS NOT NULL AND TotalKg IS NOT NULL AND Sex IS NOT NULL
"""


def preferred_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preferred score column's value for every working-set row."""
    return Pop.preferred_score(_working(spark, data_dir))


PREFERRED_SCORE_SQL = """
SELECT row_id, 'Dots' AS score_name, Dots AS score FROM published_results WHERE Year >= 2000
"""


def participation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct athletes and mean total per year of the working set."""
    return Pop.participation_by_year(_working(spark, data_dir))


PARTICIPATION_BY_YEAR_SQL = """
SELECT Year, count(DISTINCT NameNormalized) AS athletes, avg(TotalKg) AS mean_total
FROM published_results WHERE Year >= 2000 GROUP BY Year
"""


def approx_participation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based athletes per year, with exact rows and mean total."""
    return Pop.approx_participation_by_year(_working(spark, data_dir))


def entries_by_year_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year and sex of the working set."""
    return Pop.entries_by_year_sex(_working(spark, data_dir))


ENTRIES_BY_YEAR_SEX_SQL = """
SELECT Year, Sex, count(*) AS rows FROM published_results
WHERE Year >= 2000 AND Sex IS NOT NULL GROUP BY Year, Sex
"""


def lift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lifts per year and sex, plus a pooled mean per year."""
    return Pop.lift_trends(_working(spark, data_dir))


LIFT_TRENDS_SQL = """
SELECT Year, Sex, avg(Best3SquatKg) AS squat_mean, avg(Best3BenchKg) AS bench_mean,
       avg(Best3DeadliftKg) AS deadlift_mean
FROM published_results WHERE Year >= 2000 AND Sex IS NOT NULL GROUP BY Year, Sex
UNION ALL
SELECT Year, 'Promedio', avg(Best3SquatKg), avg(Best3BenchKg), avg(Best3DeadliftKg)
FROM published_results WHERE Year >= 2000 GROUP BY Year
"""


def category_share(spark: SparkSession, data_dir: str, column: str = "Sex") -> DataFrame:
    """Share of working-set rows by sex (or equipment)."""
    return Pop.category_share(_working(spark, data_dir), column)


CATEGORY_SHARE_SQL = """
SELECT Sex AS value, count(*) AS rows, count(*) * 100.0::DOUBLE / sum(count(*)) OVER () AS share_pct
FROM published_results WHERE Year >= 2000 AND Sex IS NOT NULL GROUP BY Sex
"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country athletes, rows by sex and mean lifts."""
    return Pop.country_summary(_working(spark, data_dir))


COUNTRY_SUMMARY_SQL = r"""
SELECT Country, count(DISTINCT NameNormalized) AS athletes,
       CAST(count_if(Sex = 'F') AS BIGINT) AS female_rows, CAST(count_if(Sex = 'M') AS BIGINT) AS male_rows,
       avg(Best3SquatKg) AS mean_squat, avg(Best3BenchKg) AS mean_bench,
       avg(Best3DeadliftKg) AS mean_deadlift, avg(TotalKg) AS mean_total, avg(Dots) AS mean_dots,
       avg(CASE WHEN regexp_full_match(AgeClass, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(AgeClass AS DOUBLE) END) AS mean_age_class
FROM published_results WHERE Year >= 2000 AND Country IS NOT NULL GROUP BY Country
"""


def age_class_box(spark: SparkSession, data_dir: str, lift: str = "TotalKg") -> DataFrame:
    """Box-plot statistics of a lift per age class."""
    return Pop.age_class_box(_working(spark, data_dir), lift)


AGE_CLASS_BOX_SQL = """
WITH v AS (SELECT AgeClass, TotalKg AS v FROM published_results
           WHERE Year >= 2000 AND AgeClass IS NOT NULL AND TotalKg IS NOT NULL),
q AS (SELECT AgeClass, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY AgeClass)
SELECT q.AgeClass, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT)
         AS outliers
FROM q JOIN v USING (AgeClass) GROUP BY q.AgeClass, n, q1, median, q3
"""


def bodyweight_bin_means(spark: SparkSession, data_dir: str, lift: str = "TotalKg",
                         bins: int = 12) -> DataFrame:
    """Mean lift in equal-width bodyweight bins."""
    return Pop.bodyweight_bin_means(_working(spark, data_dir), lift, bins)


def age_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total statistics per detailed age band of the clean table, empty bands shown."""
    return Pop.age_band_stats(_clean(spark, data_dir))


AGE_BAND_STATS_SQL = """
WITH b(AgeGroupDetailed) AS (VALUES ('<12'), ('12-17'), ('18-24'), ('25-34'), ('35-44'),
                                    ('45-54'), ('55-64'), ('65+')),
s AS (SELECT AgeGroupDetailed, count(TotalKg) AS n,
             round_even(avg(TotalKg) * 10, 0) / 10 AS mean,
             round_even(stddev_samp(TotalKg) * 10, 0) / 10 AS std,
             round_even(min(TotalKg) * 10, 0) / 10 AS min, round_even(max(TotalKg) * 10, 0) / 10 AS max
      FROM published_results WHERE AgeGroupDetailed IS NOT NULL GROUP BY AgeGroupDetailed)
SELECT b.AgeGroupDetailed, coalesce(s.n, 0) AS n, mean, std, min, max FROM b LEFT JOIN s USING (AgeGroupDetailed)
"""


def age_class_stats(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Total statistics of the largest age classes."""
    return Pop.age_class_stats(_clean(spark, data_dir), k)


AGE_CLASS_STATS_SQL = """
SELECT AgeClass, count(TotalKg) AS n, round_even(avg(TotalKg) * 10, 0) / 10 AS mean,
       round_even(stddev_samp(TotalKg) * 10, 0) / 10 AS std,
       round_even(min(TotalKg) * 10, 0) / 10 AS min, round_even(max(TotalKg) * 10, 0) / 10 AS max
FROM published_results WHERE AgeClass IS NOT NULL GROUP BY AgeClass
ORDER BY n DESC, AgeClass LIMIT 10
"""


def age_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean total of every age class."""
    return Pop.age_class_summary(_clean(spark, data_dir))


AGE_CLASS_SUMMARY_SQL = """
SELECT AgeClass, count(*) AS rows, avg(TotalKg) AS mean_total FROM published_results
WHERE AgeClass IS NOT NULL GROUP BY AgeClass
"""


def top_age_classes_by_sex(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The most common age classes for men and for women."""
    return Pop.top_age_classes_by_sex(_clean(spark, data_dir), k)


TOP_AGE_CLASSES_BY_SEX_SQL = """
SELECT Sex, AgeClass, rank, n, mean_total FROM (
  SELECT Sex, AgeClass, count(TotalKg) AS n, round_even(avg(TotalKg) * 10, 0) / 10 AS mean_total,
         CAST(row_number() OVER (PARTITION BY Sex ORDER BY count(TotalKg) DESC, AgeClass) AS INT) AS rank
  FROM published_results WHERE Sex IN ('M', 'F') AND AgeClass IS NOT NULL GROUP BY Sex, AgeClass)
WHERE rank <= 8
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains of the selector columns, with first appearance."""
    return Pop.distinct_values(_working(spark, data_dir))


DISTINCT_VALUES_SQL = """
SELECT column_name, value, min(row_id) AS first_row_id FROM (
  UNPIVOT (SELECT row_id, Sex, Equipment, Country, AgeClass, NameNormalized
           FROM published_results WHERE Year >= 2000)
  ON Sex, Equipment, Country, AgeClass, NameNormalized INTO NAME column_name VALUE value)
WHERE value IS NOT NULL GROUP BY column_name, value
"""


def record_progression(spark: SparkSession, data_dir: str, lift: str = "TotalKg") -> DataFrame:
    """Results that set a new record in their sex, equipment and weight class."""
    return Pop.record_progression(_clean(spark, data_dir), lift)


RECORD_PROGRESSION_SQL = """
SELECT * FROM (
  SELECT row_id, Sex, Equipment, WeightClass, Date, NameNormalized, TotalKg AS record_kg,
         max(TotalKg) OVER (PARTITION BY Sex, Equipment, WeightClass ORDER BY Date NULLS LAST, row_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_kg
  FROM published_results
  WHERE TotalKg IS NOT NULL AND Sex IS NOT NULL AND Equipment IS NOT NULL AND WeightClass <> 'Desconocido')
WHERE previous_kg IS NULL OR record_kg > previous_kg
"""


def federation_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each federation's working-set results beside those of all federations."""
    return Pop.federation_benchmarks(_working(spark, data_dir))


FEDERATION_BENCHMARKS_SQL = """
WITH r AS (SELECT * FROM published_results WHERE Year >= 2000 AND Sex IS NOT NULL AND Equipment IS NOT NULL),
a AS (SELECT Sex, Equipment, quantile_cont(Dots, 0.5) AS all_median_dots,
             quantile_cont(Dots, 0.9) AS all_p90_dots FROM r GROUP BY Sex, Equipment)
SELECT Federation, Sex, Equipment, count(*) AS results, count(DISTINCT NameNormalized) AS athletes,
       avg(TotalKg) AS mean_total, quantile_cont(Dots, 0.5) AS median_dots, quantile_cont(Dots, 0.9) AS p90_dots,
       any_value(all_median_dots) AS all_median_dots, any_value(all_p90_dots) AS all_p90_dots
FROM r JOIN a USING (Sex, Equipment) GROUP BY Federation, Sex, Equipment
"""


def attempt_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success of each attempt and the jumps before it, by sex and equipment."""
    return Pop.attempt_analysis(_clean(spark, data_dir))


ATTEMPT_ANALYSIS_SQL = "WITH t AS (" + " UNION ALL ".join(
    f"""
SELECT Sex, Equipment, '{lift}' AS lift, {i} AS attempt, coalesce({lift}{i}Kg > 0, false) AS ok,
       {f"CASE WHEN {lift}{i}Kg <> 0 AND {lift}{i - 1}Kg <> 0 THEN abs({lift}{i}Kg) - abs({lift}{i - 1}Kg) END"
        if i > 1 else "CAST(NULL AS DOUBLE)"} AS jump
FROM published_results WHERE Sex IS NOT NULL AND Equipment IS NOT NULL
  AND coalesce({lift}1Kg, {lift}2Kg, {lift}3Kg) IS NOT NULL""" for lift in ("Squat", "Bench", "Deadlift")
    for i in (1, 2, 3)) + """)
SELECT Sex, Equipment, lift, attempt, count(*) AS results, CAST(count_if(ok) AS BIGINT) AS made,
       count_if(ok) * 100.0::DOUBLE / count(*) AS success_pct, median(jump) FILTER (WHERE ok) AS median_jump_made,
       median(jump) FILTER (WHERE NOT ok) AS median_jump_missed
FROM t GROUP BY Sex, Equipment, lift, attempt
"""


def category_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes ranked by best total within sex, equipment and weight class."""
    return Pop.category_rankings(_clean(spark, data_dir))


CATEGORY_RANKINGS_SQL = """
WITH b AS (
  SELECT Sex, Equipment, WeightClass, NameNormalized, max(TotalKg) AS best_total,
         arg_max(Date, (TotalKg, -epoch(Date))) AS best_date
  FROM published_results
  WHERE NameNormalized IS NOT NULL AND Sex IS NOT NULL AND Equipment IS NOT NULL AND WeightClass <> 'Desconocido'
  GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY Sex, Equipment, WeightClass ORDER BY best_total DESC) AS rank,
       count(*) OVER (PARTITION BY Sex, Equipment, WeightClass) AS athletes,
       (count(*) OVER (PARTITION BY Sex, Equipment, WeightClass)
        - count(*) OVER (PARTITION BY Sex, Equipment, WeightClass ORDER BY best_total DESC RANGE UNBOUNDED PRECEDING))
        * 100.0::DOUBLE / count(*) OVER (PARTITION BY Sex, Equipment, WeightClass) AS percentile
FROM b
"""


BODYWEIGHT_BIN_MEANS_SQL = """
WITH p AS (SELECT BodyweightKg AS w, TotalKg AS v FROM published_results
           WHERE Year >= 2000 AND BodyweightKg IS NOT NULL AND TotalKg IS NOT NULL
             AND Sex IS NOT NULL),
b AS (SELECT min(w) AS lo, max(w) AS hi FROM p),
e AS (SELECT CAST(i AS INT) AS i,
             CASE WHEN i = 0 THEN lo - 0.001 * (hi - lo) WHEN i = 12 THEN hi
                  ELSE lo + i * (hi - lo) / 12 END AS edge
      FROM b, range(0, 13) AS r(i)),
m AS (SELECT a.i AS bin, (round_even(z.edge * 1000, 0) / 1000 + round_even(a.edge * 1000, 0) / 1000) / 2
             AS midpoint
      FROM e a JOIN e z ON z.i = a.i - 1),
x AS (SELECT 1 + (SELECT count(*) FROM e WHERE e.i BETWEEN 1 AND 11 AND p.w > e.edge) AS bin, v FROM p),
g AS (SELECT bin, count(*) AS rows, avg(v) AS mean_lift FROM x GROUP BY bin)
SELECT m.bin, m.midpoint, coalesce(g.rows, 0) AS rows, g.mean_lift FROM m LEFT JOIN g USING (bin)
"""
