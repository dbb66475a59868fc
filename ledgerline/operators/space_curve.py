"""Ordering rows by several keys at once, along a space-filling curve.

Each key's values are cut into ranges of about equal row counts. The bits of
the range numbers, taken in turn, give a row's position on the curve: rows near
each other there are near each other in every key, so the files of a table
written in this order each cover a short range of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6  # ranges per key: 2 ** BITS


def _range_number(key: str, bounds: list[float]) -> Column:
    """How many of the bounds a value reaches; NULL reaches none."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: F.coalesce(F.col(key) >= bound, F.lit(False))))


def with_curve_position(df: DataFrame, keys: Sequence[str], name: str = "_position") -> tuple[DataFrame, str]:
    """``df`` plus each row's position on a curve through the numeric ``keys``,
    and that column's name. Range bounds are approximate quantiles, gathered in
    one pass whose summaries stay small however many rows there are."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    bounds = df.approxQuantile(list(keys), shares, 0.25 / 2**BITS)
    position = F.lit(0)
    for place, (key, values) in enumerate(zip(keys, bounds, strict=True)):
        number = _range_number(key, sorted(set(values)))
        for bit in range(BITS):
            taken = F.shiftright(number, bit).bitwiseAND(1)
            position = position.bitwiseOR(F.shiftleft(taken.cast("long"), bit * len(keys) + place))
    return df.withColumn(name, position), name
