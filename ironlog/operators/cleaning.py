"""Cleaning steps from the raw results table to the clean one.

Each step is a DataFrame -> DataFrame function made of built-in expressions, and
``clean_results`` chains them into one lazy plan.  The order matters: rare
countries are counted after the validity filters but before the age-class filter
and deduplication, and rarity and continent are settled before country aliases
are merged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironlog.functions import lookups
from ironlog.functions.text import fold_accents, normalize_name, strip_unicode, title_case
from ironlog.functions.values import (age_group, age_group_detailed, equipment_family,
                                      relative_strength, strict_date, weight_class,
                                      year_and_decade)

MIN_DATE = "1980-01-01"
MIN_TOTAL = 50.0
MAX_TOTAL = 1500.0

REASON_TOTAL = "total_not_positive"
REASON_DATE = "date_invalid_or_before_1980"
REASON_RANGE = "total_out_of_range"


def parse_dates(df: DataFrame, col: str = "Date") -> DataFrame:
    """Date text to a date; anything but a real ``yyyy-MM-dd`` day becomes null."""
    return df.withColumn(col, strict_date(col))


def rejection_reason(total: Column, date: Column) -> Column:
    """The first validity rule a row breaks, or null when it passes.  ``date`` is
    the already parsed date."""
    return (F.when(total.isNull() | (total <= 0), F.lit(REASON_TOTAL))
            .when(date.isNull() | (date < F.lit(MIN_DATE).cast("date")), F.lit(REASON_DATE))
            .when((total < MIN_TOTAL) | (total > MAX_TOTAL), F.lit(REASON_RANGE)))


def valid_results(df: DataFrame) -> DataFrame:
    """Keep rows with a positive total, a date on or after 1980-01-01 and a total
    in [50, 1500].  ``Date`` must already be a date; nulls fail."""
    return df.where(F.col("TotalKg").between(MIN_TOTAL, MAX_TOTAL)
                    & (F.col("Date") >= F.lit(MIN_DATE).cast("date")))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse dates, then split raw rows into (passing rows, rejected rows with the
    first rule each breaks).  A row has a reason exactly when it fails the
    validity predicate, so together they cover the table without overlap."""
    parsed = parse_dates(raw)
    # Passing rows use plain predicates (equivalent to "no reason"), so the total
    # range reaches the Parquet scan and prunes row groups.
    passing = valid_results(parsed)
    rejected = (parsed.withColumn("reason", rejection_reason(F.col("TotalKg"), F.col("Date")))
                .where(F.col("reason").isNotNull()))
    return passing, rejected


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Year, Decade, RelativeStrength, AgeGroup and WeightClass; ``Date`` must be a date."""
    year, decade = year_and_decade("Date")
    return df.withColumns({"Year": year, "Decade": decade,
                           "RelativeStrength": relative_strength(),
                           "AgeGroup": age_group(), "WeightClass": weight_class()})


def add_calendar(df: DataFrame) -> DataFrame:
    """``Year`` and ``Decade`` (the year floored to ten) from a parsed ``Date``."""
    year, decade = year_and_decade("Date")
    return df.withColumn("Year", year).withColumn("Decade", decade)


def add_age_group_detailed(df: DataFrame) -> DataFrame:
    """``AgeGroupDetailed`` from ``Age`` (right-closed bands, age 0 null)."""
    return df.withColumn("AgeGroupDetailed", age_group_detailed())


def normalize_names(df: DataFrame, remove_accents: bool = False) -> DataFrame:
    """``NameNormalized``, the athlete key; optionally with accents folded."""
    name = normalize_name("Name")
    if remove_accents:
        name = fold_accents(name)
    return df.withColumn("NameNormalized", name)


def fill_unknown(df: DataFrame, cols: Iterable[str] = ("Country", "Federation")) -> DataFrame:
    """Missing values become 'Unknown'; all values are stripped."""
    return df.withColumns({c: strip_unicode(F.coalesce(F.col(c), F.lit(lookups.UNKNOWN)))
                           for c in cols})


def collapse_rare(df: DataFrame, col: str = "Country", min_count: int = 5) -> DataFrame:
    """Values found on fewer than ``min_count`` rows become 'Other'.

    The counts are a small aggregate (one row per distinct value, pre-aggregated
    map-side); only the rare values are joined back.  They are broadcast, so the rows
    stay where they are and a value holding a third of them never lands in one task.
    """
    rare = (df.groupBy(col).count().where(F.col("count") < min_count)
            .select(F.col(col).alias("_rare_value")))
    joined = df.join(F.broadcast(rare), df[col] == rare["_rare_value"], "left")
    return (joined.withColumn(col, F.when(F.col("_rare_value").isNotNull(), F.lit(lookups.OTHER))
                              .otherwise(F.col(col)))
            .drop("_rare_value"))


def add_continent(df: DataFrame, lookup: DataFrame, col: str = "Country") -> DataFrame:
    """``Continent`` from an exact, case-sensitive country match; 'Desconocido' when none.

    A country listed twice keeps the smallest of its continents.  The lookup is broadcast, so
    that rows are not gathered by country.
    """
    lk = (lookup.groupBy(F.col("Country").alias("_lk_country"))
          .agg(F.min("Continent").alias("_lk_continent")))
    joined = df.join(F.broadcast(lk), df[col] == lk["_lk_country"], "left")
    return (joined.withColumn("Continent", F.coalesce(F.col("_lk_continent"),
                                                      F.lit(lookups.NOT_KNOWN)))
            .drop("_lk_country", "_lk_continent"))


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others pass through."""
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return expr.otherwise(c)


def recode_countries(df: DataFrame, col: str = "Country") -> DataFrame:
    """Replace country short forms (USA, UK, ...) with their full names."""
    return df.withColumn(col, recode(F.col(col), lookups.COUNTRY_ALIASES))


def country_continents(df: DataFrame, lookup: DataFrame, min_count: int = 5) -> DataFrame:
    """Fill and strip countries, fold rare ones into 'Other', attach a continent,
    then merge aliases (so 'USA' takes the continent of the 'USA' lookup row)."""
    out = fill_unknown(df, ["Country"])
    out = collapse_rare(out, "Country", min_count)
    out = add_continent(out, lookup, "Country")
    return recode_countries(out, "Country")


def standardized_columns() -> dict[str, Column]:
    """Standard spellings of sex, equipment, tested flag, event and federation,
    and the raw-versus-equipped family of the new equipment."""
    equipment = strip_unicode(title_case("Equipment"))
    event = strip_unicode(title_case(F.coalesce(F.col("Event"), F.lit("None"))))
    federation = strip_unicode(F.coalesce(F.col("Federation"), F.lit(lookups.UNKNOWN)))
    return {
        "Sex": strip_unicode(F.upper("Sex")),
        "Equipment": equipment,
        "Tested": F.when(F.col("Tested").isNull(), F.lit("NONE"))
                   .otherwise(strip_unicode(F.upper("Tested"))),
        "Event": recode(event, lookups.EVENT_RECODES),
        "Federation": F.when(federation.isin(*lookups.FEDERATION_PLACEHOLDERS),
                             F.lit(lookups.UNKNOWN_FEDERATION)).otherwise(federation),
        "RawOrEquipped": equipment_family(equipment),
    }


def standardize_categories(df: DataFrame) -> DataFrame:
    """Apply ``standardized_columns`` to a table."""
    return df.withColumns(standardized_columns())


def recode_events(df: DataFrame) -> DataFrame:
    """Merge event spellings (title-cased, stripped): 'Sbd' and friends become
    'Full Power', 'Bench' 'Bench Only', and so on; others pass through."""
    return df.withColumn("Event", standardized_columns()["Event"])


def recode_federations(df: DataFrame) -> DataFrame:
    """Missing federations become 'Unknown'; placeholders ('', '-', 'N/A', ...)
    become 'Desconocida'."""
    return df.withColumn("Federation", standardized_columns()["Federation"])


FUNNEL_STEPS = ["raw", "total_positive", "date_from_1980", "total_in_range",
                "known_age_class", "deduplicated"]


def cleaning_funnel(raw: DataFrame, exclude=lookups.DEFAULT_AGE_CLASS_EXCLUDE) -> DataFrame:
    """Rows left after each cleaning step, and how many (and what share) each
    step removed: the three validity filters, the age-class filter and the
    deduplication on (athlete, date, federation) of the cleaned values.

    One aggregate pass: cumulative ``count_if`` for the filters and a distinct
    count of the key struct (a struct, so keys with nulls still count)."""
    date = strict_date("Date")
    total = F.col("TotalKg")
    s1 = total > 0
    s2 = s1 & date.isNotNull() & (date >= F.lit(MIN_DATE).cast("date"))
    s3 = s2 & total.between(MIN_TOTAL, MAX_TOTAL)
    s4 = s3 & F.col("AgeClass").isNotNull() & ~F.col("AgeClass").isin(*list(exclude))
    key = F.struct(normalize_name("Name").alias("n"), date.alias("d"),
                   standardized_columns()["Federation"].alias("f"))
    wide = raw.agg(F.count(F.lit(1)).alias("s0"), F.count_if(s1).alias("s1"),
                   F.count_if(s2).alias("s2"), F.count_if(s3).alias("s3"),
                   F.count_if(s4).alias("s4"),
                   F.count_distinct(F.when(s4, key)).alias("s5"))
    steps = []
    for i, name in enumerate(FUNNEL_STEPS):
        prev = F.col(f"s{i - 1}") if i else F.col("s0")
        removed = prev - F.col(f"s{i}")
        steps.append(F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"),
                              F.col(f"s{i}").alias("rows"), removed.alias("removed"),
                              F.try_divide(removed * 100.0, prev).alias("removed_pct")))
    return wide.select(F.inline(F.array(*steps)))


def known_age_class(df: DataFrame, exclude: Iterable[str] = lookups.DEFAULT_AGE_CLASS_EXCLUDE
                    ) -> DataFrame:
    """Drop rows whose AgeClass is null or exactly one of ``exclude``."""
    exclude = list(exclude)
    cond = F.col("AgeClass").isNotNull()
    if exclude:
        cond = cond & ~F.col("AgeClass").isin(*exclude)
    return df.where(cond)


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "row_id") -> DataFrame:
    """The row with the smallest ``order_col`` for each key, whatever the other
    columns hold; null keys are equal to each other.

    ``min`` of a struct led by ``order_col`` is a combinable aggregate, so each
    map task reduces its rows to one per key before the shuffle: a key holding a
    third of the table costs one row per task, not one task for the whole key.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = [order_col] + [c for c in rest if c != order_col]
    first = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("_first"))
    return (first.select(*keys, *[F.col("_first")[c].alias(c) for c in ordered])
            .select(*df.columns))


def dedupe_results(df: DataFrame, keys: tuple[str, ...] = ("NameNormalized", "Date", "Federation")
                   ) -> DataFrame:
    """Keep the first row (smallest row_id) per athlete, meet date and federation."""
    return first_per_key(df, list(keys))


def clean_results(raw: DataFrame, continents: DataFrame, min_country_rows: int = 5,
                  remove_accents: bool = False) -> DataFrame:
    """The whole raw-to-clean job as one lazy plan.

    Parse dates, keep valid rows, derive calendar, strength, age and weight
    columns, normalise names, clean countries (rare ones counted here, before the
    age-class filter) and attach continents, add detailed age bands, drop unknown
    and children's age classes, standardise categories, drop repeated entries
    (same athlete, date and federation), merge country aliases and classify raw
    versus equipped.  Shuffles: the small country count and the deduplication.
    """
    passing, _ = split_valid(raw)
    out = add_derived_columns(passing)
    out = normalize_names(out, remove_accents)
    out = fill_unknown(out, ["Country", "Federation"])
    out = collapse_rare(out, "Country", min_country_rows)
    out = add_continent(out, continents, "Country")
    out = add_age_group_detailed(out)
    out = known_age_class(out)
    std = standardized_columns()
    out = out.withColumns({k: v for k, v in std.items() if k != "RawOrEquipped"})
    out = dedupe_results(out)
    out = recode_countries(out, "Country")
    return out.withColumn("RawOrEquipped", equipment_family("Equipment"))
