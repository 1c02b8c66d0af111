"""Cleaning jobs over the raw results table (``meet_entries``).

Each job returns the columns its question needs, keyed by ``row_id``.  The
``*_SQL`` constants state the same results in plain SQL over tables registered
under their own names; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironlog.operators import cleaning as C
from ironlog.session import fresh_output_dir
from ironlog.sources.sinks import write_table
from ironlog.sources.tables import CONTINENTS, RAW_RESULTS, read_table
from ironlog.functions.text import fold_accents, normalize_name

# The strict date rule in SQL: exactly yyyy-MM-dd naming a real day.
_SQL_DATE = ("CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(Date AS DATE) END")

# Unicode white space and the characters a normalised name keeps, for SQL regexes.
_SQL_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_SQL_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"
_SQL_NOT_CASED = r"[^\p{Lu}\p{Ll}\p{Lt}]"
_SQL_JUNK = r"[^\p{L}\p{N}_\t\n\x0B\f\r\x{85}\p{Z}''\-]"


def sql_title(x: str) -> str:
    """The title-case rule as a DuckDB SQL expression."""
    return (f"array_to_string(list_transform(regexp_extract_all({x}, "
            f"'({_SQL_CASED}+|{_SQL_NOT_CASED}+)'), "
            f"lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '')")


def sql_strip(x: str) -> str:
    """Outer white-space stripping as a DuckDB SQL expression."""
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def sql_normalize_name(x: str) -> str:
    """The athlete-name rule as a DuckDB SQL expression."""
    collapsed = f"regexp_replace({sql_title(sql_strip(x))}, '{_SQL_WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '{_SQL_JUNK}', '', 'g')"


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a real meet date on or after 1980 and a total in [50, 1500]."""
    passing, _ = C.split_valid(read_table(spark, data_dir, RAW_RESULTS))
    return passing.select("row_id", "Date", "TotalKg")


VALIDATE_RESULTS_SQL = f"""
SELECT row_id, d AS Date, TotalKg
FROM (SELECT row_id, {_SQL_DATE} AS d, TotalKg FROM meet_entries)
WHERE d >= DATE '1980-01-01' AND TotalKg BETWEEN 50 AND 1500
"""


def rejected_results(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
                     ) -> DataFrame:
    """Raw rows failing validation with the first rule each breaks, written to a
    quarantine table (under the shared folder unless a path is given) and read back."""
    _, rejected = C.split_valid(read_table(spark, data_dir, RAW_RESULTS))
    target = quarantine_dir or fresh_output_dir(spark, "quarantine")
    return write_table(rejected.select("row_id", "reason"), target)


REJECTED_RESULTS_SQL = f"""
SELECT row_id,
       CASE WHEN TotalKg IS NULL OR TotalKg <= 0 THEN 'total_not_positive'
            WHEN d IS NULL OR d < DATE '1980-01-01' THEN 'date_invalid_or_before_1980'
            ELSE 'total_out_of_range' END AS reason
FROM (SELECT row_id, {_SQL_DATE} AS d, TotalKg FROM meet_entries)
WHERE NOT coalesce(d >= DATE '1980-01-01' AND TotalKg BETWEEN 50 AND 1500, false)
"""


def derive_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, relative strength, age bands and bodyweight class of every raw row."""
    raw = C.parse_dates(read_table(spark, data_dir, RAW_RESULTS))
    out = C.add_age_group_detailed(C.add_derived_columns(raw))
    return out.select("row_id", "Year", "Decade", "RelativeStrength", "AgeGroup",
                      "AgeGroupDetailed", "WeightClass")


DERIVE_RESULT_COLUMNS_SQL = f"""
SELECT row_id, CAST(year(d) AS INT) AS Year,
       CAST(floor(year(d) / 10) * 10 AS INT) AS Decade,
       CASE WHEN BodyweightKg <> 0 THEN TotalKg / BodyweightKg END AS RelativeStrength,
       CASE WHEN Age >= 0 AND Age <= 23 THEN 'Youth' WHEN Age > 23 AND Age <= 35 THEN 'Open'
            WHEN Age > 35 AND Age <= 45 THEN 'Masters1' WHEN Age > 45 AND Age <= 55 THEN 'Masters2'
            WHEN Age > 55 AND Age <= 100 THEN 'Masters3+' END AS AgeGroup,
       CASE WHEN Age > 0 AND Age <= 12 THEN '<12' WHEN Age > 12 AND Age <= 18 THEN '12-17'
            WHEN Age > 18 AND Age <= 25 THEN '18-24' WHEN Age > 25 AND Age <= 35 THEN '25-34'
            WHEN Age > 35 AND Age <= 45 THEN '35-44' WHEN Age > 45 AND Age <= 55 THEN '45-54'
            WHEN Age > 55 AND Age <= 65 THEN '55-64' WHEN Age > 65 AND Age <= 100 THEN '65+'
       END AS AgeGroupDetailed,
       CASE WHEN BodyweightKg IS NULL THEN 'Desconocido' WHEN BodyweightKg >= 120 THEN '120+'
            WHEN BodyweightKg >= 105 THEN '105-119' WHEN BodyweightKg >= 93 THEN '93-104'
            WHEN BodyweightKg >= 83 THEN '83-92' WHEN BodyweightKg >= 74 THEN '74-82'
            WHEN BodyweightKg >= 66 THEN '66-73' WHEN BodyweightKg >= 59 THEN '59-65'
            ELSE '-59' END AS WeightClass
FROM (SELECT *, {_SQL_DATE} AS d FROM meet_entries)
"""


def normalize_athlete_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised athlete key of every raw row."""
    raw = read_table(spark, data_dir, RAW_RESULTS)
    return raw.select("row_id", "Name", normalize_name("Name").alias("NameNormalized"))


NORMALIZE_ATHLETE_NAMES_SQL = f"""
SELECT row_id, Name, {sql_normalize_name('Name')} AS NameNormalized FROM meet_entries
"""


def fold_name_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names and the same names with accents folded (NFD, marks dropped)."""
    raw = read_table(spark, data_dir, RAW_RESULTS)
    named = raw.select("row_id", normalize_name("Name").alias("NameNormalized"))
    return named.withColumn("NameFolded", fold_accents("NameNormalized"))


def standardize_result_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard spellings of sex, equipment, tested flag, event and federation."""
    raw = read_table(spark, data_dir, RAW_RESULTS)
    std = C.standardized_columns()
    return raw.select("row_id", *[std[c].alias(c) for c in
                                  ["Sex", "Equipment", "Tested", "Event", "Federation",
                                   "RawOrEquipped"]])


def _sql_recode(x: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {x} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE {x} END"


def _standardize_sql() -> str:
    from ironlog.functions.lookups import EVENT_RECODES
    equipment = sql_strip(sql_title("Equipment"))
    event = sql_strip(sql_title("coalesce(Event, 'None')"))
    fed = sql_strip("coalesce(Federation, 'Unknown')")
    return f"""
SELECT row_id, {sql_strip('upper(Sex)')} AS Sex, Equipment, Tested,
       {_sql_recode('ev', EVENT_RECODES)} AS Event,
       CASE WHEN fed IN ('', '-', 'N/A', 'na', 'NaN', 'None') THEN 'Desconocida' ELSE fed END
         AS Federation,
       CASE WHEN Equipment IS NULL THEN 'Desconocido'
            WHEN contains(lower(Equipment), 'raw') OR contains(lower(Equipment), 'wraps') THEN 'Raw'
            WHEN contains(lower(Equipment), 'single') OR contains(lower(Equipment), 'multi')
              OR contains(lower(Equipment), 'equipped') THEN 'Equipped'
            ELSE 'Otro' END AS RawOrEquipped
FROM (SELECT row_id, Sex, {equipment} AS Equipment,
             CASE WHEN Tested IS NULL THEN 'NONE' ELSE {sql_strip('upper(Tested)')} END AS Tested,
             {event} AS ev, {fed} AS fed
      FROM meet_entries)
"""


STANDARDIZE_RESULT_CATEGORIES_SQL = _standardize_sql()


def country_continents(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Validated rows' countries: filled, rare ones folded into 'Other', continent
    attached, then aliases merged."""
    passing, _ = C.split_valid(read_table(spark, data_dir, RAW_RESULTS))
    lookup = read_table(spark, data_dir, CONTINENTS)
    return C.country_continents(passing.select("row_id", "Country"), lookup, min_count).select(
        "row_id", "Country", "Continent")


def _country_continents_sql() -> str:
    from ironlog.functions.lookups import COUNTRY_ALIASES
    return f"""
WITH v AS (
  SELECT row_id, {sql_strip("coalesce(Country, 'Unknown')")} AS c
  FROM (SELECT *, {_SQL_DATE} AS d FROM meet_entries)
  WHERE d >= DATE '1980-01-01' AND TotalKg BETWEEN 50 AND 1500),
n AS (SELECT c, count(*) AS k FROM v GROUP BY c),
r AS (SELECT v.row_id, CASE WHEN n.k < 5 THEN 'Other' ELSE v.c END AS c FROM v JOIN n USING (c))
SELECT r.row_id, {_sql_recode('r.c', COUNTRY_ALIASES)} AS Country,
       coalesce(l.Continent, 'Desconocido') AS Continent
FROM r LEFT JOIN continent_lookup l ON l.Country = r.c
"""


COUNTRY_CONTINENTS_SQL = _country_continents_sql()


def dedupe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row (smallest row_id) of each (Name, Date, Federation) as stored."""
    raw = read_table(spark, data_dir, RAW_RESULTS).select("row_id", "Name", "Date", "Federation")
    return C.first_per_key(raw, ["Name", "Date", "Federation"])


DEDUPE_RESULTS_SQL = """
SELECT min(row_id) AS row_id, Name, Date, Federation
FROM meet_entries GROUP BY Name, Date, Federation
"""


def known_age_class(spark: SparkSession, data_dir: str, exclude=("5-12",)) -> DataFrame:
    """Raw rows whose age class is known and not a children's class."""
    raw = read_table(spark, data_dir, RAW_RESULTS).select("row_id", "AgeClass")
    return C.known_age_class(raw, exclude)


KNOWN_AGE_CLASS_SQL = """
SELECT row_id, AgeClass FROM meet_entries WHERE AgeClass IS NOT NULL AND AgeClass <> '5-12'
"""


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw-to-clean job: validated, derived, normalised, standardised and
    deduplicated results with the nine derived columns."""
    raw = read_table(spark, data_dir, RAW_RESULTS)
    lookup = read_table(spark, data_dir, CONTINENTS)
    return C.clean_results(raw, lookup)


__all__ = [
    "clean_results", "country_continents", "dedupe_results", "derive_result_columns",
    "fold_name_accents", "known_age_class", "normalize_athlete_names", "rejected_results",
    "standardize_result_categories", "validate_results",
]


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step of the raw table."""
    return C.cleaning_funnel(read_table(spark, data_dir, RAW_RESULTS))


def _funnel_sql() -> str:
    fed = sql_strip("coalesce(Federation, 'Unknown')")
    return f"""
WITH r AS (SELECT *, {_SQL_DATE} AS d,
                  CASE WHEN {fed} IN ('', '-', 'N/A', 'na', 'NaN', 'None') THEN 'Desconocida'
                       ELSE {fed} END AS f
           FROM meet_entries),
c AS (SELECT count(*) AS s0,
             count(*) FILTER (WHERE TotalKg > 0) AS s1,
             count(*) FILTER (WHERE TotalKg > 0 AND d >= DATE '1980-01-01') AS s2,
             count(*) FILTER (WHERE TotalKg BETWEEN 50 AND 1500 AND d >= DATE '1980-01-01') AS s3,
             count(*) FILTER (WHERE TotalKg BETWEEN 50 AND 1500 AND d >= DATE '1980-01-01'
                              AND AgeClass IS NOT NULL AND AgeClass <> '5-12') AS s4,
             count(DISTINCT CASE WHEN TotalKg BETWEEN 50 AND 1500 AND d >= DATE '1980-01-01'
                                  AND AgeClass IS NOT NULL AND AgeClass <> '5-12'
                             THEN struct_pack(n := {sql_normalize_name('Name')}, d := d, f := f) END)
               AS s5
      FROM r)
SELECT step, stage, rows, prev - rows AS removed, (prev - rows) * 100.0::DOUBLE / prev AS removed_pct
FROM (SELECT 0 AS step, 'raw' AS stage, s0 AS rows, s0 AS prev FROM c UNION ALL
      SELECT 1, 'total_positive', s1, s0 FROM c UNION ALL
      SELECT 2, 'date_from_1980', s2, s1 FROM c UNION ALL
      SELECT 3, 'total_in_range', s3, s2 FROM c UNION ALL
      SELECT 4, 'known_age_class', s4, s3 FROM c UNION ALL
      SELECT 5, 'deduplicated', s5, s4 FROM c)
"""


CLEANING_FUNNEL_SQL = _funnel_sql()
