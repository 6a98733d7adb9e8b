"""Lenient parsing of scalar text into typed values.

Every parser returns null instead of failing, so a bad value never aborts a job;
callers decide whether a null from present text rejects the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words accepted as a true and as a false flag, compared ignoring case.
TRUE_WORDS = ["true", "yes", "on", "t", "y", "1"]
FALSE_WORDS = ["false", "no", "off", "f", "n", "0"]
# Digits with a fraction of zeros at most, or any number with an exponent.
WHOLE_FORM = r"^\s*[+-]?(\d+(\.0*)?|\.0+|[\d.]+[eE][+-]?\d+)\s*$"
NUMBER_FORM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _has_no_fraction(text: Column) -> Column:
    """Whether a number with an exponent is whole: judged by its digits, since a decimal of limited
    scale would round a small fraction away."""
    fraction = F.regexp_extract(text, r"\.(\d*)", 1)
    digits = F.concat(F.regexp_extract(text, r"^\s*[+-]?(\d*)", 1), fraction)
    significant = F.rtrim(digits, F.lit("0"))
    exponent = F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("int")
    places = exponent - F.length(fraction) + F.length(digits) - F.length(significant)
    return (significant == "") | F.coalesce(places >= 0, F.lit(False))


def whole_number(text: Column, dtype: str = "int") -> Column:
    """Text holding a number without fraction ("12", "12.0", "-3") as an integer, else null.

    Goes through a decimal so that "12.5" is null rather than truncated, and text
    such as "n/a", "" or "1,234" is null. Values outside `dtype` are null. The form is
    checked first, since the decimal would round a fraction such as ".00000000001" away.
    """
    text = text.cast("string")
    d = text.try_cast("decimal(38,10)")
    whole = text.rlike(WHOLE_FORM) & (d == F.floor(d))
    return F.when(whole & (~text.rlike("[eE]") | _has_no_fraction(text)), d.try_cast(dtype))


def score_number(text: Column) -> Column:
    """Text parsed as a finite double, else null (so "abc", "7.5d" and "NaN" are null)."""
    text = text.cast("string")
    x = text.try_cast("double")
    return F.when(text.rlike(NUMBER_FORM) & (F.abs(x) != F.lit(float("inf"))), x)


def is_flag_word(text: Column) -> Column:
    """True when the text is one of the flag words, ignoring case; null for null text."""
    return F.lower(text).isin(TRUE_WORDS + FALSE_WORDS)


def flag_value(text: Column) -> Column:
    """A flag word as a boolean; null for null text or text that is not a flag word."""
    low = F.lower(text)
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def date_prefix(text: Column) -> Column:
    """The calendar date written at the start of ISO text (offset ignored), else null.

    "1998-04-03T00:00:00+09:00" gives 1998-04-03, the day as written; going through
    a timestamp would move it to the previous day in UTC.
    """
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )
