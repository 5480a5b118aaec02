"""Column expressions: decades, null-safe sums, whole-number parsing, dates."""

from incidentlens.functions.columns import (
    count_where,
    decade_bucket,
    event_date,
    month_length,
    sum_or_zero,
    victim_measures,
    whole_number,
)
from incidentlens.functions.text import nfc_lower, place_key, squeeze_spaces

__all__ = [
    "count_where",
    "decade_bucket",
    "event_date",
    "month_length",
    "sum_or_zero",
    "victim_measures",
    "whole_number",
    "nfc_lower",
    "place_key",
    "squeeze_spaces",
]
