"""Population analytics of the dashboard: working set, filters, trends and
distributions.

Most questions run on the working set (clean rows from 2000 on).  Group keys
that are null are dropped after aggregating, as the dashboard's grouping does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironlog.functions.lookups import AGE_BAND_ORDER, NOT_KNOWN, POOLED_SEX_LABEL
from ironlog.functions.values import round_half_even
from ironlog.operators.matching import join_on_keys, masked_keys, wildcard_match
from ironlog.schema import ANALYSIS_COLUMNS, ATTEMPTS, LIFTS
from ironlog.session import fresh_output_dir
from ironlog.sources.sinks import write_table

SCORE_PREFERENCE = ["Dots", "Wilks", "Goodlift", "Glossbrenner"]
FILTER_FIELDS = ["Sex", "Equipment", "Country", "AgeClass"]


def load_analysis_view(df: DataFrame, min_year: int = 2000, limit: int | None = None
                       ) -> DataFrame:
    """The dashboard's working set: the analysis columns of rows from ``min_year``.

    The year filter reaches the Parquet scan (and prunes Year partitions of a
    published table).  A limit keeps the rows with the smallest row_id."""
    out = df.where(F.col("Year") >= min_year).select(*ANALYSIS_COLUMNS)
    if limit is not None:
        out = out.orderBy("row_id").limit(limit)
    return out


def working_set(df: DataFrame, min_year: int = 2000) -> DataFrame:
    """Clean rows from ``min_year`` on: the dashboard's working set."""
    return df.where(F.col("Year") >= min_year)


@dataclass(frozen=True)
class FilterSpec:
    """One dashboard filter state; ``None`` means all values / no bound."""

    sex: str | None = None
    equipment: str | None = None
    country: str | None = None
    age_class: str | None = None
    year_from: int | None = None
    year_to: int | None = None
    total_from: float | None = None
    total_to: float | None = None

    def predicate(self) -> Column:
        cond = F.col("Year").isNotNull() & F.col("TotalKg").isNotNull()
        for col, value in (("Sex", self.sex), ("Equipment", self.equipment),
                           ("Country", self.country), ("AgeClass", self.age_class)):
            if value is not None:
                cond = cond & (F.col(col) == F.lit(value))
        for col, lo, hi in (("Year", self.year_from, self.year_to),
                            ("TotalKg", self.total_from, self.total_to)):
            if lo is not None:
                cond = cond & (F.col(col) >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col(col) <= F.lit(hi))
        return cond


def apply_filters(df: DataFrame, spec: FilterSpec) -> DataFrame:
    """Rows kept by one filter state."""
    return df.where(spec.predicate())


def _range_ok(value: Column, lo: Column, hi: Column) -> Column:
    return value.isNotNull() & (lo.isNull() | (value >= lo)) & (hi.isNull() | (value <= hi))


def filtered_results(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Apply a whole table of filter states in one join.

    The four optional equalities become an equi-join (see ``wildcard_match``);
    the year and total ranges are checked on the joined pairs.  Returns the
    rows' columns plus ``spec_id``."""
    spec_cols = specs.select("spec_id", *FILTER_FIELDS, "year_from", "year_to", "total_from",
                             "total_to")
    pairs = wildcard_match(rows, spec_cols, "spec_id", FILTER_FIELDS)
    return (pairs.where(_range_ok(F.col("Year"), F.col("year_from"), F.col("year_to"))
                        & _range_ok(F.col("TotalKg"), F.col("total_from"), F.col("total_to")))
            .drop("year_from", "year_to", "total_from", "total_to"))


def participation_by_year(df: DataFrame) -> DataFrame:
    """Distinct athletes and mean total per year."""
    return (df.where(F.col("Year").isNotNull()).groupBy("Year")
            .agg(F.count_distinct("NameNormalized").alias("athletes"),
                 F.avg("TotalKg").alias("mean_total")))


def approx_participation_by_year(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Participation with a HyperLogLog athlete estimate: a fixed-size, mergeable
    sketch per year instead of a shuffle of every (year, athlete) pair."""
    return (df.where(F.col("Year").isNotNull()).groupBy("Year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("NameNormalized", lg_k))
                 .alias("approx_athletes"),
                 F.count(F.lit(1)).alias("rows"), F.avg("TotalKg").alias("mean_total")))


def dashboard_participation(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Yearly participation for every saved filter state in one job.

    Rows and filter states are never paired.  For each choice of field values in use, rows are
    reduced to counts per year, total and the athlete's next lower total of that year
    (``below``).  An athlete with several totals in a state's range then counts once, at the
    lowest of them: the one whose ``below`` lies outside the range.  Equal states share the answer."""
    bounds = ["year_from", "year_to", "total_from", "total_to"]
    states = specs.groupBy(*FILTER_FIELDS, *bounds).agg(F.min("spec_id").alias("state"))
    known = rows.where("Year is not null and TotalKg is not null").select(
        "Year", "NameNormalized", "TotalKg", *FILTER_FIELDS)
    placed, tagged, keys, _ = masked_keys(known, states, FILTER_FIELDS)
    wanted = F.broadcast(tagged.select(F.struct(*keys).alias("_wanted")).distinct())
    placed = placed.join(wanted, F.struct(*keys).eqNullSafe(F.col("_wanted")), "left_semi")
    each = placed.groupBy(*keys, "Year", "NameNormalized", "TotalKg").agg(F.count(F.lit(1)).alias("c"))
    lower = F.lag("TotalKg").over(Window.partitionBy(*keys, "Year", "NameNormalized").orderBy("TotalKg"))
    counts = write_table(each.withColumn("below", lower).groupBy(*keys, "Year", "TotalKg", "below").agg(
        F.sum("c").alias("c"), F.count("NameNormalized").alias("lifters")),
        fresh_output_dir(rows.sparkSession, "participation"))
    pairs = join_on_keys(counts, tagged.select("state", *bounds, *keys), keys, counts.count()).where(
        _range_ok(F.col("Year"), F.col("year_from"), F.col("year_to"))
        & _range_ok(F.col("TotalKg"), F.col("total_from"), F.col("total_to")))
    lowest = F.col("below").isNull() | F.coalesce(F.col("below") < F.col("total_from"), F.lit(False))
    answers = pairs.groupBy("state", "Year").agg(
        F.sum("c").alias("rows"), F.sum(F.when(lowest, F.col("lifters")).otherwise(0)).alias("athletes"),
        (F.sum(F.col("c") * F.col("TotalKg")) / F.sum("c")).alias("mean_total"))
    shared = specs.select("spec_id", F.min("spec_id").over(Window.partitionBy(*FILTER_FIELDS, *bounds)).alias("state"))
    return shared.join(answers, "state").select("spec_id", "Year", "rows", "athletes", "mean_total")


def entries_by_year_sex(df: DataFrame) -> DataFrame:
    """Rows per year and (non-null) sex."""
    return (df.where(F.col("Year").isNotNull() & F.col("Sex").isNotNull())
            .groupBy("Year", "Sex").agg(F.count(F.lit(1)).alias("rows")))


def lift_trends(df: DataFrame) -> DataFrame:
    """Mean of the three lifts per (Year, Sex) and a pooled 'Promedio' row per
    Year, from one grouping-sets aggregate.  The pooled row includes rows with no
    sex; the null-sex group itself is dropped after aggregating."""
    agg = df.where(F.col("Year").isNotNull()).groupingSets(
        [["Year", "Sex"], ["Year"]], "Year", "Sex").agg(
        F.grouping("Sex").alias("_pooled"),
        *[F.avg(c).alias(n) for c, n in zip(LIFTS, ["squat_mean", "bench_mean",
                                                      "deadlift_mean"])])
    return (agg.where((F.col("_pooled") == 1) | F.col("Sex").isNotNull())
            .withColumn("Sex", F.when(F.col("_pooled") == 1, F.lit(POOLED_SEX_LABEL))
                        .otherwise(F.col("Sex")))
            .select("Year", "Sex", "squat_mean", "bench_mean", "deadlift_mean"))


def category_share(df: DataFrame, col: str = "Sex") -> DataFrame:
    """Rows per value of Sex or Equipment and their share of rows with a value.

    The share's denominator is a window over the aggregated values only (one row
    per distinct value), never over the rows."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share_pct",
                             F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy()))


def number_or_null(c: Column) -> Column:
    """Text that is a plain number, as one."""
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), c.try_cast("double"))


def country_summary(df: DataFrame) -> DataFrame:
    """Per country: distinct athletes, F and M rows, means of the lifts, total
    and Dots, and the mean of AgeClass labels that are plain numbers."""
    return (df.where(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.count_distinct("NameNormalized").alias("athletes"),
        F.count_if(F.col("Sex") == "F").alias("female_rows"),
        F.count_if(F.col("Sex") == "M").alias("male_rows"),
        F.avg("Best3SquatKg").alias("mean_squat"), F.avg("Best3BenchKg").alias("mean_bench"),
        F.avg("Best3DeadliftKg").alias("mean_deadlift"), F.avg("TotalKg").alias("mean_total"),
        F.avg("Dots").alias("mean_dots"),
        F.avg(number_or_null(F.col("AgeClass"))).alias("mean_age_class")))


def box_numbers(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot numbers per ``keys`` from how often (``c``) each value ``v`` occurs: ``n``, exact
    interpolated quartiles, whiskers at the most extreme values within 1.5 IQR, and outliers.

    No task holds more than the different values of a group."""
    quartiles = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c"))
    v, q = F.col("v"), F.col("_q")
    reach = 1.5 * (q[2] - q[0])
    low, high = q[0] - reach, q[2] + reach
    return (counts.withColumn("_q", quartiles.over(Window.partitionBy(*keys))).groupBy(*keys).agg(
        F.sum("c").alias("n"), F.first("_q").alias("_q"), F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.sum(F.when((v < low) | (v > high), F.col("c")).otherwise(0)).alias("outliers"))
        .select(*keys, "n", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"),
                "lower_whisker", "upper_whisker", "outliers"))


def age_class_box(df: DataFrame, lift: str = "TotalKg") -> DataFrame:
    """Box-plot numbers of a lift per age class (see ``box_numbers``)."""
    vals = df.where(F.col("AgeClass").isNotNull() & F.col(lift).isNotNull())
    return box_numbers(vals.groupBy("AgeClass", F.col(lift).alias("v")).agg(F.count(F.lit(1)).alias("c")), ["AgeClass"])


def bin_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Equal-width edges from lo to hi, the first lowered by 0.1% of the range so
    the minimum falls in bin 1; when lo == hi both ends first move out by 0.1%."""
    if lo == hi:
        lo2 = lo - 0.001 * abs(lo) if lo != 0 else lo - 0.001
        hi2 = hi + 0.001 * abs(hi) if hi != 0 else hi + 0.001
        edges = [lo2 + i * (hi2 - lo2) / bins for i in range(bins + 1)]
        edges[-1] = hi2
        return edges
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    edges[-1] = hi
    edges[0] = lo - 0.001 * (hi - lo)
    return edges


def _round3(x: float) -> float:
    """Three decimals, half to even on the scaled value."""
    return float(np.rint(x * 1000.0) / 1000.0)


def bodyweight_points(df: DataFrame, lift: str = "TotalKg") -> DataFrame:
    """Bodyweight against one lift, by sex, where all three are present."""
    return (df.where(F.col("BodyweightKg").isNotNull() & F.col(lift).isNotNull()
                     & F.col("Sex").isNotNull())
            .select("row_id", "Sex", "BodyweightKg", F.col(lift).alias("lift_kg")))


def bodyweight_bin_means(df: DataFrame, lift: str = "TotalKg", bins: int = 12) -> DataFrame:
    """Mean lift in ``bins`` equal-width bodyweight bins, closed on the right,
    empty bins included.

    The two bounds are one aggregate row brought to the driver; the edges become
    literals, so binning is a plain expression and the aggregate is tiny."""
    pts = bodyweight_points(df, lift)
    spark = df.sparkSession
    bounds = pts.agg(F.min("BodyweightKg").alias("lo"), F.max("BodyweightKg").alias("hi")).first()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if bounds is None or bounds["lo"] is None:
        return spine.select("bin", F.lit(None).cast("double").alias("midpoint"),
                            F.lit(0).cast("bigint").alias("rows"),
                            F.lit(None).cast("double").alias("mean_lift"))
    edges = bin_edges(float(bounds["lo"]), float(bounds["hi"]), bins)
    # Bin i holds e_(i-1) < w <= e_i: one plus the number of inner edges below w.
    bin_no = F.lit(1)
    for e in edges[1:-1]:
        bin_no = bin_no + F.when(F.col("BodyweightKg") > F.lit(e), 1).otherwise(0)
    per_bin = (pts.withColumn("bin", bin_no.cast("int")).groupBy("bin")
               .agg(F.count(F.lit(1)).alias("rows"), F.avg("lift_kg").alias("mean_lift")))
    mids = spark.createDataFrame(
        [(i, (_round3(edges[i - 1]) + _round3(edges[i])) / 2.0) for i in range(1, bins + 1)],
        "bin int, midpoint double")
    return (spine.join(mids, "bin").join(per_bin, "bin", "left")
            .select("bin", "midpoint", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "mean_lift"))


def _total_stats(digits: int = 1) -> list[Column]:
    def r(x):
        return round_half_even(x, digits)
    return [F.count("TotalKg").alias("n"), r(F.avg("TotalKg")).alias("mean"),
            r(F.stddev_samp("TotalKg")).alias("std"), r(F.min("TotalKg")).alias("min"),
            r(F.max("TotalKg")).alias("max")]


def age_band_stats(df: DataFrame) -> DataFrame:
    """Count, mean, std, min and max of totals per detailed age band, one decimal;
    all eight bands appear, empty ones with n = 0."""
    spark = df.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(AGE_BAND_ORDER)],
                                  "AgeGroupDetailed string, _order int")
    stats = (df.where(F.col("AgeGroupDetailed").isNotNull()).groupBy("AgeGroupDetailed")
             .agg(*_total_stats()))
    return (bands.join(stats, "AgeGroupDetailed", "left")
            .select("AgeGroupDetailed", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean", "std", "min", "max", "_order")
            .orderBy("_order").drop("_order"))


def age_class_stats(df: DataFrame, k: int | None = 10) -> DataFrame:
    """The same statistics per age class, for the ``k`` classes with most totals."""
    out = (df.where(F.col("AgeClass").isNotNull()).groupBy("AgeClass").agg(*_total_stats())
           .orderBy(F.desc("n"), F.asc("AgeClass")))
    return out.limit(k) if k is not None else out


def age_class_summary(df: DataFrame) -> DataFrame:
    """Rows and mean total of every age class, in one aggregate."""
    return (df.where(F.col("AgeClass").isNotNull()).groupBy("AgeClass")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("TotalKg").alias("mean_total"))
            .orderBy("AgeClass"))


def top_age_classes_by_sex(df: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` largest age classes for M and for F, with their mean totals.

    The per-sex ranking runs over the aggregated (sex, class) table, which Spark
    trims per group before the window (WindowGroupLimit)."""
    agg = (df.where(F.col("Sex").isin("M", "F") & F.col("AgeClass").isNotNull())
           .groupBy("Sex", "AgeClass")
           .agg(F.count("TotalKg").alias("n"),
                round_half_even(F.avg("TotalKg"), 1).alias("mean_total")))
    rank = F.row_number().over(Window.partitionBy("Sex").orderBy(F.desc("n"), F.asc("AgeClass")))
    return (agg.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("Sex", "AgeClass", "rank", "n", "mean_total"))


def distinct_values(df: DataFrame, cols=("Sex", "Equipment", "Country", "AgeClass",
                                         "NameNormalized")) -> DataFrame:
    """Domains of the selector columns, each value with its first row_id."""
    from ironlog.operators.profiling import unpivot_values
    return (unpivot_values(df, list(cols), keep=["row_id"])
            .groupBy("column_name", "value").agg(F.min("row_id").alias("first_row_id")))


def record_progression(df: DataFrame, lift: str = "TotalKg") -> DataFrame:
    """Every result that set a new record in its sex, equipment and weight class, with
    the record it broke (null for a category's first result).

    Results count in the order of Date, then row_id; equalling a record sets none.  A
    category can hold a large share of all rows, so only its daily bests are put in
    order; the rows of the few days that raised a record are then ranked day by day."""
    category = ["Sex", "Equipment", "WeightClass"]
    rows = (df.where(F.col(lift).isNotNull() & F.col("Sex").isNotNull()
                     & F.col("Equipment").isNotNull() & (F.col("WeightClass") != NOT_KNOWN))
            .select("row_id", *category, "Date", "NameNormalized",
                    F.col(lift).cast("double").alias("record_kg")))
    earlier_days = Window.partitionBy(*category).orderBy(F.asc_nulls_last("Date")).rowsBetween(
        Window.unboundedPreceding, -1)
    days = (rows.groupBy(*category, "Date").agg(F.max("record_kg").alias("_best"))
            .withColumn("_standing", F.max("_best").over(earlier_days))
            .where(F.col("_standing").isNull() | (F.col("_best") > F.col("_standing")))
            .select(*[F.col(c).alias(f"_d_{c}") for c in category + ["Date"]], "_standing"))
    cond = rows["Date"].eqNullSafe(days["_d_Date"]) & (
        days["_standing"].isNull() | (rows["record_kg"] > days["_standing"]))
    for c in category:
        cond = cond & (rows[c] == days[f"_d_{c}"])
    same_day = Window.partitionBy(*category, "Date").orderBy("row_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.join(days, cond)
            .withColumn("previous_kg", F.greatest(F.max("record_kg").over(same_day), F.col("_standing")))
            .where(F.col("previous_kg").isNull() | (F.col("record_kg") > F.col("previous_kg")))
            .select("row_id", *category, "Date", "NameNormalized", "record_kg", "previous_kg"))


def federation_benchmarks(df: DataFrame) -> DataFrame:
    """Each federation's results by sex and equipment beside those of all federations:
    rows, athletes, mean total, and the median and 90th percentile of Dots.

    Rows are counted per distinct score first, and both sets of quantiles are taken from
    these counts, so that no task holds the rows of a large federation."""
    keys = ["Federation", "Sex", "Equipment"]
    rows = df.where(F.col("Sex").isNotNull() & F.col("Equipment").isNotNull())
    counts = rows.groupBy(*keys, "Dots").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TotalKg").alias("_sum"), F.count("TotalKg").alias("_totals"))
    quantiles = F.percentile("Dots", F.array(F.lit(0.5), F.lit(0.9)), F.col("_n")).alias("_q")
    own = counts.groupBy(*keys).agg(
        F.sum("_n").alias("results"), F.try_divide(F.sum("_sum"), F.sum("_totals")).alias("mean_total"),
        quantiles)
    every = counts.groupBy("Sex", "Equipment").agg(quantiles).select(
        "Sex", "Equipment", F.col("_q")[0].alias("all_median_dots"), F.col("_q")[1].alias("all_p90_dots"))
    athletes = rows.groupBy(*keys).agg(F.count_distinct("NameNormalized").alias("athletes")).toDF(
        "_f", "_s", "_e", "athletes")
    same = (F.col("Federation").eqNullSafe(F.col("_f")) & (F.col("Sex") == F.col("_s"))
            & (F.col("Equipment") == F.col("_e")))
    return own.join(athletes, same).join(every, ["Sex", "Equipment"]).select(
        *keys, "results", "athletes", "mean_total", F.col("_q")[0].alias("median_dots"),
        F.col("_q")[1].alias("p90_dots"), "all_median_dots", "all_p90_dots")


def attempt_analysis(df: DataFrame) -> DataFrame:
    """How often each attempt of each lift succeeds by sex and equipment, and the median jump
    (change of weight from the attempt before) to made and to missed attempts.

    A row counts for a lift if it has any attempt at it; null, zero and negative attempts are
    misses.  Medians come from counts of each jump, so no task holds the rows of a large group."""
    rows = df.where(F.col("Sex").isNotNull() & F.col("Equipment").isNotNull())

    def attempts(columns: list[str]) -> Column:
        kg = [F.col(c) for c in columns]
        before = [F.lit(None).cast("double"), *kg[:-1]]
        jumps = [F.when((a != 0) & (b != 0), F.abs(a) - F.abs(b)) for a, b in zip(kg, before)]
        return F.when(F.coalesce(*kg).isNotNull(), F.array(*[
            F.struct(F.lit(i).alias("attempt"), F.coalesce(a > 0, F.lit(False)).alias("made"), j.alias("jump"))
            for i, (a, j) in enumerate(zip(kg, jumps), 1)]))

    every = F.map_from_arrays(F.array(*[F.lit(n.title()) for n in ATTEMPTS]),
                              F.array(*[attempts(c) for c in ATTEMPTS.values()]))
    taken = (rows.select("Sex", "Equipment", F.explode(every).alias("lift", "taken"))
             .select("Sex", "Equipment", "lift", F.inline("taken")))
    keys = ["Sex", "Equipment", "lift", "attempt"]
    counts = taken.groupBy(*keys, "made", "jump").agg(F.count(F.lit(1)).alias("_n"))

    def median(made: Column) -> Column:
        return F.percentile(F.when(made, F.col("jump")), F.lit(0.5), F.col("_n"))

    return (counts.groupBy(*keys).agg(
        F.sum("_n").alias("results"), F.sum(F.when(F.col("made"), F.col("_n")).otherwise(0)).alias("made"),
        median(F.col("made")).alias("median_jump_made"), median(~F.col("made")).alias("median_jump_missed"))
        .select(*keys, "results", "made", (F.col("made") * 100.0 / F.col("results")).alias("success_pct"),
                "median_jump_made", "median_jump_missed"))


def category_rankings(df: DataFrame) -> DataFrame:
    """All athletes ranked by their best total within their sex, equipment and weight class.

    Equal totals share a rank.  Ranks are taken from how many athletes have each total, so a
    category's athletes never meet in one task."""
    category = ["Sex", "Equipment", "WeightClass"]
    rows = df.where(F.col("NameNormalized").isNotNull() & F.col("Sex").isNotNull() & F.col("Equipment").isNotNull()
                    & (F.col("WeightClass") != NOT_KNOWN) & F.col("TotalKg").isNotNull())
    # The largest total first, and of its dates the earliest; a missing date comes last.
    best = F.min(F.struct((-F.col("TotalKg")).alias("t"), F.col("Date").isNull().alias("u"), F.col("Date").alias("d")))
    athletes = rows.groupBy(*category, "NameNormalized").agg(best.alias("_b")).select(
        *category, "NameNormalized", (-F.col("_b.t")).alias("best_total"), F.col("_b.d").alias("best_date"))
    whole = Window.partitionBy(*category)
    higher = whole.orderBy(F.desc("best_total")).rowsBetween(Window.unboundedPreceding, -1)
    totals = (athletes.groupBy(*category, "best_total").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
              .withColumn("athletes", F.sum("_n").over(whole)))
    below = F.col("athletes") - F.col("_above") - F.col("_n")
    return athletes.join(totals, [*category, "best_total"]).select(
        *category, "NameNormalized", "best_total", "best_date", (F.col("_above") + 1).alias("rank"), "athletes",
        (below * 100.0 / F.col("athletes")).alias("percentile"))


def preferred_score(df: DataFrame) -> DataFrame:
    """The first score column the table has (Dots, Wilks, Goodlift, Glossbrenner),
    decided once from the schema, not per row."""
    chosen = next((c for c in SCORE_PREFERENCE if c in df.columns), None)
    if chosen is None:
        return df.select("row_id", F.lit(None).cast("string").alias("score_name"),
                         F.lit(None).cast("double").alias("score"))
    return df.select("row_id", F.lit(chosen).alias("score_name"),
                     F.col(chosen).cast("double").alias("score"))

