"""Column expressions shared by the operators."""

from ironlog.functions.text import (collapse_spaces, fold_accents, normalize_name,
                                    strip_unicode, title_case)
from ironlog.functions.values import (age_group, age_group_detailed, equipment_family,
                                      is_standard_weight_class, positive_share_pct,
                                      relative_strength, round_half_even, strict_date,
                                      weight_class, weight_class_sort_key, year_and_decade)

__all__ = [
    "age_group", "age_group_detailed", "collapse_spaces", "equipment_family", "fold_accents",
    "is_standard_weight_class", "normalize_name", "positive_share_pct", "relative_strength",
    "round_half_even", "strict_date", "strip_unicode", "title_case", "weight_class",
    "weight_class_sort_key", "year_and_decade",
]
