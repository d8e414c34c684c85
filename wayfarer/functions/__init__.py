"""Column-level building blocks shared by the operators."""

from wayfarer.functions.brands import first_matches, star_class, with_normalized_brand
from wayfarer.functions.calendar import (
    filter_month,
    in_month,
    instant_day,
    month_bounds,
    month_id,
    visit_days,
    with_calendar_keys,
)
from wayfarer.functions.sketches import approx_distinct, lg_k_for
from wayfarer.functions.subsets import explode_subsets, select_by_mask, subset_masks
from wayfarer.functions.text import (
    combination_key,
    is_integer_text,
    split_fields,
    strict_int,
    strip_control,
    with_combination_key,
)

__all__ = [
    "approx_distinct",
    "combination_key",
    "explode_subsets",
    "filter_month",
    "in_month",
    "instant_day",
    "is_integer_text",
    "first_matches",
    "lg_k_for",
    "month_bounds",
    "month_id",
    "select_by_mask",
    "split_fields",
    "star_class",
    "strict_int",
    "strip_control",
    "subset_masks",
    "visit_days",
    "with_calendar_keys",
    "with_combination_key",
    "with_normalized_brand",
]
