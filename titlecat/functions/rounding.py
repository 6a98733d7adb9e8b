"""Exact decimal rounding for percentages and stored scores.

Percentages are rounded with integer arithmetic so that exact halves are
recognised: 1 in 16 is 6.25%, which is 6.3 rounding halves away from zero and
6.2 rounding halves to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tenths(part: Column, whole: Column) -> tuple[Column, Column, Column]:
    scaled = part.cast("bigint") * F.lit(1000)
    total = whole.cast("bigint")
    return F.floor(scaled / total).cast("bigint"), F.pmod(scaled, total), total


def percent_half_away(part: Column, whole: Column) -> Column:
    """100 * part / whole to one decimal, halves away from zero; null when whole is 0 or null."""
    q, r, t = _tenths(part, whole)
    tenths = F.when(r * 2 >= t, q + 1).otherwise(q)
    return F.when(t > 0, tenths / F.lit(10.0))


def percent_half_even(part: Column, whole: Column) -> Column:
    """100 * part / whole to one decimal, exact halves to even; null when whole is 0 or null."""
    q, r, t = _tenths(part, whole)
    tenths = (
        F.when(r * 2 > t, q + 1)
        .when((r * 2 == t) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(t > 0, tenths / F.lit(10.0))


def score_hundredths(score: Column) -> Column:
    """A double score rounded to two decimals, halves away from zero, from its shortest text.

    7.135 gives 7.14 and 10.005 gives 10.01. NaN, infinities and null give null.
    """
    text = F.when(~F.isnan(score), score.cast("string"))
    return F.round(text.try_cast("decimal(38,18)"), 2).cast("decimal(38,2)")


def score_decimal(score: Column) -> Column:
    """A score as stored: decimal(4,2) rounded as in `score_hundredths`."""
    return score_hundredths(score).try_cast("decimal(4,2)")
