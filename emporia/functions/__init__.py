"""Column expressions shared by every layer of the lake."""

from emporia.functions.text import strip, is_padded, WHITESPACE
from emporia.functions.parse import (
    parse_number,
    parse_timestamp,
    parse_date,
    is_number_text,
    is_timestamp_text,
    money,
)
from emporia.functions.calendar import (
    day_of,
    date_parts,
    elapsed_days,
    elapsed_hours,
    whole_days_between,
    midnight,
)
from emporia.functions.geo import zip_key, great_circle_km

__all__ = [
    "strip", "is_padded", "WHITESPACE",
    "parse_number", "parse_timestamp", "parse_date", "is_number_text", "is_timestamp_text",
    "money",
    "day_of", "date_parts", "elapsed_days", "elapsed_hours", "whole_days_between", "midnight",
    "zip_key", "great_circle_km",
]
