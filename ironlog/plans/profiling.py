"""Profiling and data-quality jobs over the raw (``meet_entries``) and clean
(``published_results``) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironlog.operators import profiling as P
from ironlog.plans.cleaning import sql_normalize_name
from ironlog.sources.tables import CLEAN_RESULTS, RAW_RESULTS, read_table


def _raw(spark, data_dir):
    return read_table(spark, data_dir, RAW_RESULTS)


def _clean(spark, data_dir):
    return read_table(spark, data_dir, CLEAN_RESULTS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's type of the raw table."""
    return P.table_shape(_raw(spark, data_dir))


def missing_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The raw columns with the most nulls."""
    return P.missing_top(_raw(spark, data_dir), k)


def key_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and null share of the expected key columns of the raw table."""
    return P.key_column_completeness(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every double column of the raw table (two decimals)."""
    return P.describe_numeric(_raw(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled count, distinct count and top value of every text column of the raw table."""
    return P.describe_categorical(_raw(spark, data_dir))


def approx_categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every text column of the raw table."""
    return P.approx_categorical_cardinality(_raw(spark, data_dir))


def weight_class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weight-class labels in numeric order."""
    return P.weight_class_catalog(_raw(spark, data_dir))


WEIGHT_CLASS_CATALOG_SQL = r"""
WITH l AS (SELECT DISTINCT WeightClassKg AS label FROM meet_entries WHERE WeightClassKg IS NOT NULL),
k AS (SELECT label, trim(replace(regexp_replace(label, 'kg|\+', '', 'g'), ',', '.')) AS t FROM l)
SELECT label,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END
         AS sort_key,
       row_number() OVER (ORDER BY CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                        THEN CAST(t AS DOUBLE) END ASC NULLS LAST, label) AS position
FROM k
"""


def nonstandard_weight_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a missing or non-standard weight-class label."""
    return P.nonstandard_weight_classes(_raw(spark, data_dir))


NONSTANDARD_WEIGHT_CLASSES_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS nonstandard_rows FROM meet_entries
WHERE WeightClassKg IS NULL OR NOT regexp_full_match(WeightClassKg, '[0-9]+(\.[0-9]+)?\+?')
"""


def name_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names before and after normalisation."""
    return P.name_merge_stats(_raw(spark, data_dir))


NAME_MERGE_STATS_SQL = f"""
SELECT count(*) AS names_before, count(DISTINCT n) AS names_after,
       count(*) - count(DISTINCT n) AS merged
FROM (SELECT Name, {sql_normalize_name('Name')} AS n FROM (SELECT DISTINCT Name FROM meet_entries
      WHERE Name IS NOT NULL))
"""


def name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw names that normalisation changes, with the first row carrying each."""
    return P.name_changes(_raw(spark, data_dir))


NAME_CHANGES_SQL = f"""
SELECT Name, NameNormalized, first_row_id FROM (
  SELECT Name, {sql_normalize_name('Name')} AS NameNormalized, min(row_id) AS first_row_id
  FROM meet_entries WHERE Name IS NOT NULL GROUP BY Name)
WHERE NameNormalized IS DISTINCT FROM Name
"""


def age_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with ages under 10 or over 80."""
    return P.age_extremes(_raw(spark, data_dir))


AGE_EXTREMES_SQL = """
SELECT CAST(count_if(Age < 10) AS BIGINT) AS under_10, CAST(count_if(Age > 80) AS BIGINT) AS over_80
FROM meet_entries
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first raw rows in source order."""
    cols = ["row_id", "Name", "Sex", "Event", "Equipment", "Age", "AgeClass", "BodyweightKg",
            "WeightClassKg", "TotalKg", "Place", "Country", "Federation", "Date", "MeetName"]
    return P.preview_rows(_raw(spark, data_dir).select(*cols), n)


PREVIEW_ROWS_SQL = """
SELECT row_id, Name, Sex, Event, Equipment, Age, AgeClass, BodyweightKg, WeightClassKg, TotalKg,
       Place, Country, Federation, Date, MeetName
FROM meet_entries ORDER BY row_id LIMIT 3
"""


def top_totals(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The raw rows with the highest totals, ranked."""
    cols = ["row_id", "Name", "Sex", "Equipment", "Best3SquatKg", "Best3BenchKg",
            "Best3DeadliftKg", "TotalKg", "Country", "Date"]
    out = P.top_totals(_raw(spark, data_dir).select(*cols), k)
    return out.select("rank", *cols)


TOP_TOTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalKg DESC, row_id) AS INT) AS rank, row_id, Name, Sex,
       Equipment, Best3SquatKg, Best3BenchKg, Best3DeadliftKg, TotalKg, Country, Date
FROM meet_entries WHERE TotalKg IS NOT NULL ORDER BY TotalKg DESC, row_id LIMIT 5
"""


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, year and total ranges of the clean table."""
    return P.column_bounds(_clean(spark, data_dir))


COLUMN_BOUNDS_SQL = """
SELECT min(Date) AS min_date, max(Date) AS max_date, min(Year) AS min_year, max(Year) AS max_year,
       min(TotalKg) AS min_total, max(TotalKg) AS max_total
FROM published_results
"""


def value_counts(spark: SparkSession, data_dir: str, column: str = "Country",
                 k: int | None = 10) -> DataFrame:
    """Most frequent values of one column of the clean table."""
    return P.value_counts(_clean(spark, data_dir), column, k)


VALUE_COUNTS_SQL = """
SELECT Country AS value, count(*) AS rows FROM published_results WHERE Country IS NOT NULL
GROUP BY Country ORDER BY rows DESC, value LIMIT 10
"""


def load_coverage(spark: SparkSession, data_dir: str, min_year: int = 2000) -> DataFrame:
    """Share of the clean table in the dashboard's working set."""
    return P.load_coverage(_clean(spark, data_dir), min_year)


LOAD_COVERAGE_SQL = """
SELECT CAST(count_if(Year >= 2000) AS BIGINT) AS loaded_rows, count(*) AS total_rows,
       count_if(Year >= 2000) * 100.0::DOUBLE / count(*) AS coverage_pct
FROM published_results
"""


def young_heavy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with a lifter under 15 and a total above 300 kg."""
    return P.young_heavy_results(_clean(spark, data_dir))


YOUNG_HEAVY_RESULTS_SQL = """
SELECT row_id, NameNormalized, Age, TotalKg, BodyweightKg, Country, Date, Federation
FROM published_results WHERE Age < 15 AND TotalKg > 300
"""


def implausible_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that are probably data errors."""
    return P.implausible_results(_clean(spark, data_dir))


IMPLAUSIBLE_RESULTS_SQL = """
SELECT row_id, CASE WHEN Age < 12 AND TotalKg > 200 THEN 'young' ELSE 'old' END AS rule,
       NameNormalized, Age, TotalKg, Date, Federation
FROM published_results WHERE (Age < 12 AND TotalKg > 200) OR (Age > 80 AND TotalKg > 600)
"""


def future_results(spark: SparkSession, data_dir: str, as_of: str = "2030-01-01") -> DataFrame:
    """Clean rows dated after ``as_of``."""
    return P.future_results(_clean(spark, data_dir), as_of)


FUTURE_RESULTS_SQL = """
SELECT row_id, NameNormalized, Date, Federation, MeetName FROM published_results
WHERE Date > DATE '2030-01-01'
"""


def sample_rows(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of exactly ``n`` clean rows."""
    cols = ["row_id", "NameNormalized", "Sex", "Equipment", "RawOrEquipped", "Country", "Event",
            "Federation"]
    return P.sample_rows(_clean(spark, data_dir).select(*cols), n, seed)


def approx_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of totals per year of the clean table."""
    return P.approx_total_quartiles(_clean(spark, data_dir))


def most_active_athletes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The athletes with the most clean rows."""
    return P.most_active_athletes(_clean(spark, data_dir), k)


MOST_ACTIVE_ATHLETES_SQL = """
WITH c AS (SELECT NameNormalized, Country, count(*) AS k FROM published_results
           WHERE NameNormalized IS NOT NULL AND Country IS NOT NULL GROUP BY ALL),
m AS (SELECT NameNormalized, arg_min(Country, (-k, Country)) AS main_country FROM c GROUP BY ALL),
a AS (SELECT NameNormalized, count(*) AS entries, min(Year) AS first_year, max(Year) AS last_year
      FROM published_results WHERE NameNormalized IS NOT NULL GROUP BY ALL)
SELECT a.NameNormalized, entries, first_year, last_year,
       coalesce(main_country, 'Desconocido') AS main_country
FROM a LEFT JOIN m USING (NameNormalized) ORDER BY entries DESC, NameNormalized LIMIT 10
"""


def _sql_columns(type_name: str) -> list[str]:
    from ironlog.schema import RAW_COLUMNS
    return [n for n, t in RAW_COLUMNS if t == type_name]


TABLE_SHAPE_SQL = """
WITH d AS (SELECT column_name,
                  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                                   WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type
           FROM (DESCRIBE meet_entries))
SELECT column_name, data_type, (SELECT count(*) FROM meet_entries) AS row_count,
       count(*) OVER () AS column_count, count(*) OVER (PARTITION BY data_type) AS same_type_columns
FROM d
"""

_NULL_COUNTS = """(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM meet_entries)
                  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

MISSING_TOP_SQL = f"""
SELECT column_name, null_count FROM {_NULL_COUNTS}
WHERE null_count > 0 ORDER BY null_count DESC, column_name LIMIT 10
"""


def _completeness_sql() -> str:
    from ironlog.schema import EXPECTED_KEY_COLUMNS
    values = ", ".join(f"('{c}')" for c in EXPECTED_KEY_COLUMNS)
    return f"""
WITH e(column_name) AS (VALUES {values}),
d AS (SELECT column_name FROM (DESCRIBE meet_entries)),
n AS (SELECT * FROM {_NULL_COUNTS}),
t AS (SELECT count(*) AS total FROM meet_entries)
SELECT e.column_name, d.column_name IS NOT NULL AS present,
       CASE WHEN d.column_name IS NOT NULL THEN n.null_count END AS null_count,
       CASE WHEN d.column_name IS NOT NULL THEN n.null_count * 100.0::DOUBLE / t.total END AS null_pct
FROM e LEFT JOIN d ON d.column_name = e.column_name LEFT JOIN n ON n.column_name = e.column_name, t
"""


KEY_COLUMN_COMPLETENESS_SQL = _completeness_sql()


def _describe_numeric_sql() -> str:
    def r(x):
        return f"round_even(({x}) * 100.0::DOUBLE, 0) / 100.0::DOUBLE"
    parts = [f"SELECT '{c}' AS column_name, count({c}) AS n, {r(f'avg({c})')} AS mean, "
             f"{r(f'stddev_samp({c})')} AS std, {r(f'min({c})')} AS min, "
             f"{r(f'quantile_cont({c}, 0.25)')} AS q25, {r(f'quantile_cont({c}, 0.5)')} AS q50, "
             f"{r(f'quantile_cont({c}, 0.75)')} AS q75, {r(f'max({c})')} AS max FROM meet_entries"
             for c in _sql_columns("double")]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql()


def _describe_categorical_sql() -> str:
    parts = [f"""SELECT '{c}' AS column_name, count({c}) AS n, count(DISTINCT {c}) AS distinct_values,
  (SELECT {c} FROM meet_entries WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)
    AS top,
  (SELECT count(*) FROM meet_entries WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, {c} LIMIT 1) AS top_freq
FROM meet_entries""" for c in _sql_columns("string")]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_CATEGORICAL_SQL = _describe_categorical_sql()
