"""Date, number and banding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ironlog.functions import lookups


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """A date only for text that is exactly ``yyyy-MM-dd`` and names a real day;
    anything else (``2003-02-30``, ``2016-6-5``, ``03/14/2012``) is null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def round_half_even(c, digits: int) -> Column:
    """Scale, round half to even, unscale: 1.015 gives 1.01 at two digits, where
    Spark's ``round`` gives 1.02 from the exact decimal value."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def year_and_decade(date_col) -> tuple[Column, Column]:
    """Year of a date column and that year floored to a multiple of ten."""
    year = F.year(_col(date_col))
    return year, (F.floor(year / 10) * 10).cast("int")


def relative_strength(total="TotalKg", bodyweight="BodyweightKg") -> Column:
    """Total over bodyweight; null when either is null or bodyweight is zero."""
    return F.try_divide(_col(total), F.when(_col(bodyweight) != 0, _col(bodyweight)))


def _right_closed_bands(age: Column, bands, include_zero: bool) -> Column:
    expr = None
    lower = 0
    for upper, label in bands:
        low_ok = (age >= lower) if (include_zero and lower == 0) else (age > lower)
        cond = low_ok & (age <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr


def age_group(c="Age") -> Column:
    """[0, 23] Youth, (23, 35] Open, (35, 45] Masters1, (45, 55] Masters2,
    (55, 100] Masters3+; otherwise null."""
    return _right_closed_bands(_col(c), lookups.AGE_GROUPS, include_zero=True)


def age_group_detailed(c="Age") -> Column:
    """Right-closed bands (0,12] '<12' ... (65,100] '65+'; age 0 gives null."""
    return _right_closed_bands(_col(c), lookups.AGE_GROUPS_DETAILED, include_zero=False)


def weight_class(c="BodyweightKg") -> Column:
    """Left-closed bodyweight classes; below 59 is '-59', null is 'Desconocido'."""
    bw = _col(c)
    expr = F.when(bw.isNull(), F.lit(lookups.NOT_KNOWN))
    for lower, label in reversed(lookups.WEIGHT_CLASSES):
        expr = expr.when(bw >= lower, F.lit(label))
    return expr.otherwise(F.lit(lookups.LIGHTEST_WEIGHT_CLASS))


def equipment_family(c="Equipment") -> Column:
    """'Raw' for raw or wraps, 'Equipped' for single, multi or equipped (first
    case-insensitive substring match wins), 'Otro' otherwise, 'Desconocido' for null."""
    low = F.lower(_col(c))
    raw = None
    for marker in lookups.RAW_MARKERS:
        hit = low.contains(marker)
        raw = hit if raw is None else (raw | hit)
    equipped = None
    for marker in lookups.EQUIPPED_MARKERS:
        hit = low.contains(marker)
        equipped = hit if equipped is None else (equipped | hit)
    return (F.when(_col(c).isNull(), F.lit(lookups.NOT_KNOWN))
            .when(raw, F.lit("Raw"))
            .when(equipped, F.lit("Equipped"))
            .otherwise(F.lit("Otro")))


def weight_class_sort_key(c="WeightClassKg") -> Column:
    """A label's number: drop 'kg' and '+', read ',' as '.', strip, parse; null
    when the rest is not a number."""
    text = F.regexp_replace(F.regexp_replace(_col(c), r"kg|\+", ""), ",", ".")
    text = F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text.try_cast("double"))


def is_standard_weight_class(c="WeightClassKg") -> Column:
    """Digits, optionally '.' and digits, optionally a final '+'."""
    return _col(c).rlike(r"^[0-9]+(\.[0-9]+)?\+?\z")


def positive_share_pct(cols) -> Column:
    """Percentage of the given attempt columns holding a value above 0, to one
    decimal half to even; a null, zero or negative attempt is a miss."""
    made = None
    for c in cols:
        hit = F.when(_col(c) > 0, 1).otherwise(0)
        made = hit if made is None else made + hit
    return round_half_even(made * F.lit(100.0) / F.lit(float(len(cols))), 1)
