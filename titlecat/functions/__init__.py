"""Column expressions shared by the operators: lenient parsing, name lists, weeks, rounding."""

from titlecat.functions.coerce import (
    date_prefix,
    flag_value,
    is_flag_word,
    score_number,
    whole_number,
)
from titlecat.functions.names import join_names, name_tokens
from titlecat.functions.rounding import (
    percent_half_away,
    percent_half_even,
    score_decimal,
    score_hundredths,
)

__all__ = [
    "date_prefix",
    "flag_value",
    "is_flag_word",
    "join_names",
    "name_tokens",
    "percent_half_away",
    "percent_half_even",
    "score_decimal",
    "score_hundredths",
    "score_number",
    "whole_number",
]
