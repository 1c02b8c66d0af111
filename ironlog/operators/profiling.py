"""Profiling and data-quality reports over the raw and clean results tables.

Every multi-column report is one aggregate pass over the table followed by an
unpivot of its single wide row, so the table is read once whatever the number
of columns, and no report starts a job per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironlog.functions.text import normalize_name
from ironlog.functions.values import (is_standard_weight_class, round_half_even,
                                      weight_class_sort_key)
from ironlog.schema import EXPECTED_KEY_COLUMNS


def _columns_of_type(df: DataFrame, type_name: str, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == type_name and f.name not in skip]


def _long(wide: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn the single row of ``wide`` into one row per struct in ``rows``."""
    return wide.select(F.inline(F.array(*rows)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type, row count, column count and the number
    of columns sharing its type.  The only data work is one count."""
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    per_type: dict[str, int] = {}
    for _, t in fields:
        per_type[t] = per_type.get(t, 0) + 1
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return _long(counted, [
        F.struct(F.lit(name).alias("column_name"), F.lit(t).alias("data_type"),
                 F.col("row_count"), F.lit(len(fields)).cast("bigint").alias("column_count"),
                 F.lit(per_type[t]).cast("bigint").alias("same_type_columns"))
        for name, t in fields])


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: column_name, null_count; a single pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _long(wide, [F.struct(F.lit(c).alias("column_name"),
                                 F.col(c).alias("null_count")) for c in cols])


def missing_top(df: DataFrame, k: int | None = 10) -> DataFrame:
    """The columns with the most nulls (complete columns left out), ties by name."""
    out = (null_counts(df, df.columns).where(F.col("null_count") > 0)
           .orderBy(F.desc("null_count"), F.asc("column_name")))
    return out.limit(k) if k is not None else out


def key_column_completeness(df: DataFrame, expected: Iterable[str] = EXPECTED_KEY_COLUMNS
                            ) -> DataFrame:
    """Whether each expected column exists, and its null count and percentage."""
    expected = list(expected)
    present = [c for c in expected if c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    rows = []
    for c in expected:
        if c in present:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                 F.col(c).alias("null_count"),
                                 F.try_divide(F.col(c) * 100.0, F.col("_rows")).alias("null_pct")))
        else:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                 F.lit(None).cast("bigint").alias("null_count"),
                                 F.lit(None).cast("double").alias("null_pct")))
    return _long(wide, rows)


def exact_quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name`` and its quartiles ``q`` (position p*(n-1), interpolated) for double columns.

    Values are counted, then counted by whole units, whose running sums tell which units hold
    the wanted positions.  Only values of these few units are put in order, so no task holds
    all values of a column."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])))
    counts = (values.where("v is not null").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
              .withColumn("unit", F.floor("v")))
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = (counts.groupBy("column_name", "unit").agg(F.sum("c").alias("held"))
             .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
             .withColumn("places", F.transform(F.array(*map(F.lit, (0.25, 0.5, 0.75))),
                                               lambda p: p * (F.sum("held").over(column) - 1))))
    wanted = units.where(F.exists("places", lambda p: (F.ceil(p) >= F.col("before"))
                                  & (F.floor(p) < F.col("before") + F.col("held")))).drop("held")
    smaller = Window.partitionBy("column_name", "unit").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("c").over(smaller), F.lit(0))
    ranked = counts.join(wanted, ["column_name", "unit"]).withColumn("start", start)

    def at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("start")) & (place < F.col("start") + F.col("c")), F.col("v")))

    quartiles = []
    for i in range(3):
        place = F.col("places")[i]
        share = F.max(place - F.floor(place))
        low, high = at(F.floor(place)), at(F.ceil(place))
        quartiles.append(F.when(low == high, low).otherwise((1 - share) * low + share * high))
    return ranked.groupBy("column_name").agg(F.array(*quartiles).alias("q"))


def describe_numeric(df: DataFrame, cols: list[str] | None = None, digits: int = 2,
                     approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each double column.

    Quartiles are exact (see ``exact_quartiles``); ``approx=True`` takes them from sketches
    instead, in the same pass as the other numbers."""
    cols = cols if cols is not None else _columns_of_type(df, "double")

    def r(x):
        return round_half_even(x, digits)

    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"std{i}"),
                 F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}")]
        aggs += [F.percentile_approx(c, probs, accuracy).alias(f"q{i}")] if approx else []
    stats = _long(df.agg(*aggs), [F.struct(F.lit(c).alias("column_name"), *[
        F.col(f"{name}{i}").alias(name) for name in ["n", "mean", "std", "min", "max"] + ["q"] * approx])
        for i, c in enumerate(cols)])
    if not approx:
        stats = stats.join(exact_quartiles(df, cols), "column_name", "left")
    return stats.select("column_name", "n", *[r(F.col(c)).alias(c) for c in ("mean", "std", "min")],
                        *[r(F.col("q")[i]).alias(n) for i, n in enumerate(("q25", "q50", "q75"))], r(F.col("max")).alias("max"))


def unpivot_values(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """(column_name, value) for every non-null value of the given string columns."""
    out = df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    return out.where(F.col("value").isNotNull())


def describe_categorical(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the smallest)
    and its count for each string column.

    Values are counted per (column, value) with map-side partial aggregation, then
    reduced per column with ``min(struct(-count, value))`` for the top value.
    Columns without values still get a row.
    """
    cols = cols if cols is not None else _columns_of_type(df, "string")
    counts = unpivot_values(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("freq"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("freq").alias("n"), F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value"))).alias("_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(per_col, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("_top.value").alias("top"),
                    (-F.col("_top.neg")).cast("bigint").alias("top_freq")))


def approx_categorical_cardinality(df: DataFrame, cols: list[str] | None = None,
                                   lg_k: int = 14) -> DataFrame:
    """Exact non-null count and a HyperLogLog distinct estimate per string column,
    all in one pass with fixed-size, mergeable sketches (2^lg_k buckets; about
    0.8% standard error at lg_k = 14, exact for small counts)."""
    cols = cols if cols is not None else _columns_of_type(df, "string")
    wide = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.count(c).alias(f"n{i}"),
        F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(f"d{i}"))])
    return _long(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                                 F.col(f"d{i}").alias("approx_distinct"))
                        for i, c in enumerate(cols)])


def column_bounds(df: DataFrame) -> DataFrame:
    """Smallest and largest Date, Year and TotalKg (the dashboard's slider limits)."""
    return df.agg(F.min("Date").alias("min_date"), F.max("Date").alias("max_date"),
                  F.min("Year").alias("min_year"), F.max("Year").alias("max_year"),
                  F.min("TotalKg").alias("min_total"), F.max("TotalKg").alias("max_total"))


def value_counts(df: DataFrame, col: str, k: int | None = None) -> DataFrame:
    """Frequencies of a column's non-null values, most frequent first, ties by value."""
    out = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
           .agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.desc("rows"), F.asc("value")))
    return out.limit(k) if k is not None else out


def weight_class_catalog(df: DataFrame, col: str = "WeightClassKg") -> DataFrame:
    """Distinct weight-class labels in numeric order, unparseable labels last.

    The window runs over the distinct labels only, whose number is bounded by the
    label vocabulary rather than by the table size.
    """
    labels = (df.where(F.col(col).isNotNull()).select(F.col(col).alias("label")).distinct()
              .withColumn("sort_key", weight_class_sort_key("label")))
    order = Window.orderBy(F.asc_nulls_last("sort_key"), F.asc("label"))
    return labels.withColumn("position", F.row_number().over(order).cast("bigint"))


def nonstandard_weight_classes(df: DataFrame, col: str = "WeightClassKg") -> DataFrame:
    """Rows whose label is null or not digits[.digits][+]."""
    return df.agg(F.count_if(F.col(col).isNull() | ~is_standard_weight_class(col))
                  .alias("nonstandard_rows"))


def name_merge_stats(df: DataFrame) -> DataFrame:
    """Distinct names before and after normalisation, and how many merged.

    Names are reduced to their distinct values first, so each distinct name is
    normalised once."""
    names = df.where(F.col("Name").isNotNull()).select("Name").distinct()
    out = names.agg(F.count(F.lit(1)).alias("names_before"),
                    F.count_distinct(normalize_name("Name")).alias("names_after"))
    return out.withColumn("merged", F.col("names_before") - F.col("names_after"))


def name_changes(df: DataFrame) -> DataFrame:
    """Distinct names whose normalised form differs, with their first row_id."""
    firsts = (df.where(F.col("Name").isNotNull()).groupBy("Name")
              .agg(F.min("row_id").alias("first_row_id")))
    return (firsts.withColumn("NameNormalized", normalize_name("Name"))
            .where(~F.col("NameNormalized").eqNullSafe(F.col("Name")))
            .select("Name", "NameNormalized", "first_row_id"))


def age_extremes(df: DataFrame, young: float = 10, old: float = 80) -> DataFrame:
    """Rows with an age under ``young`` and over ``old``."""
    return df.agg(F.count_if(F.col("Age") < young).alias("under_10"),
                  F.count_if(F.col("Age") > old).alias("over_80"))


def load_coverage(df: DataFrame, min_year: int = 2000) -> DataFrame:
    """Rows the dashboard's working set loads, as a share of the whole table."""
    out = df.agg(F.count_if(F.col("Year") >= min_year).alias("loaded_rows"),
                 F.count(F.lit(1)).alias("total_rows"))
    return out.withColumn("coverage_pct",
                          F.try_divide(F.col("loaded_rows") * 100.0, F.col("total_rows")))


def young_heavy_results(df: DataFrame, max_age: float = 15, min_total: float = 300) -> DataFrame:
    """Suspect rows: a lifter under 15 with a total above 300 kg.  Reported only."""
    return df.where((F.col("Age") < max_age) & (F.col("TotalKg") > min_total)).select(
        "row_id", "NameNormalized", "Age", "TotalKg", "BodyweightKg", "Country", "Date",
        "Federation")


def implausible_results(df: DataFrame) -> DataFrame:
    """Likely data errors: under 12 with over 200 kg ('young'), over 80 with over
    600 kg ('old').  Reported only."""
    rule = (F.when((F.col("Age") < 12) & (F.col("TotalKg") > 200), F.lit("young"))
            .when((F.col("Age") > 80) & (F.col("TotalKg") > 600), F.lit("old")))
    return (df.withColumn("rule", rule).where(F.col("rule").isNotNull())
            .select("row_id", "rule", "NameNormalized", "Age", "TotalKg", "Date", "Federation"))


def future_results(df: DataFrame, as_of: str = "2030-01-01") -> DataFrame:
    """Rows dated after ``as_of``; the day is a parameter so runs repeat."""
    return (df.where(F.col("Date") > F.lit(as_of).cast("date"))
            .select("row_id", "NameNormalized", "Date", "Federation", "MeetName"))


def sample_rows(df: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), each equally likely, repeatable.

    Rows are ranked by a seeded hash of row_id and the ``n`` smallest kept; each
    task keeps its own top ``n`` before one small merge (no full sort)."""
    key = F.xxhash64(F.lit(seed), F.col("row_id"))
    return df.orderBy(key, F.col("row_id")).limit(n)


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in source order."""
    return df.orderBy("row_id").limit(n)


def top_totals(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest total, ties to the smaller row_id, ranked."""
    top = (df.where(F.col("TotalKg").isNotNull())
           .orderBy(F.desc("TotalKg"), F.asc("row_id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("TotalKg"), F.asc("row_id")))
    return top.withColumn("rank", rank)


def approx_total_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact count and approximate quartiles of totals (rank error of
    about 1/accuracy, values taken from the data), from fixed-size sketches."""
    q = F.percentile_approx("TotalKg", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (df.where(F.col("Year").isNotNull()).groupBy("Year")
            .agg(F.count("TotalKg").alias("n"), q.alias("_q"))
            .select("Year", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def most_active_athletes(df: DataFrame, k: int = 10) -> DataFrame:
    """Athletes with the most rows, with first and last year and main country.

    Rows are first counted per (athlete, country) in a map-side-combined hash
    aggregate, so an athlete holding a third of all rows is spread over every
    task; the per-athlete pick then runs over those small counts."""
    from ironlog.operators.athletes import country_counts, modal_country
    pairs = country_counts(df.where(F.col("NameNormalized").isNotNull()), "NameNormalized",
                           years=True)
    per = pairs.groupBy("NameNormalized").agg(
        F.sum("_n").alias("entries"), F.min("_fy").alias("first_year"),
        F.max("_ly").alias("last_year"), modal_country().alias("main_country"))
    return per.orderBy(F.desc("entries"), F.asc("NameNormalized")).limit(k)
