"""Column expressions: parsing of raw text fields and exact measures."""

from reviewlake.functions.measures import (
    date_key,
    half_up_mean,
    half_up_ratio_mean,
    helpful_ratio,
    rounded_ratio_units,
)
from reviewlake.functions.parsing import (
    blank_to_null,
    parse_review_date,
    parse_whole_number,
    yes_flag,
)

__all__ = [
    "blank_to_null", "parse_review_date", "parse_whole_number", "yes_flag",
    "date_key", "half_up_mean", "half_up_ratio_mean", "helpful_ratio", "rounded_ratio_units",
]
