"""Joining points in time to the intervals that hold them, key by key.

A join on the key alone compares every interval of a key with all its points.  Here each
interval is cut into few blocks of whole days, one or two of each power-of-two length, and
each point names its block of every length.  A point then meets an interval in exactly one
block, so the rows compared are those that match, but for the first and last day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks are up to 2^16 days long.  Days further than that from 1970 count as the outermost ones.
_LENGTHS = 17
_LAST_DAY = (1 << (_LENGTHS - 1)) - 1


def _day(at: Column) -> Column:
    day = F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("long")
    return F.greatest(F.lit(-_LAST_DAY - 1), F.least(F.lit(_LAST_DAY), day))


def _blocks(first: Column, last: Column) -> Column:
    """Disjoint blocks (power, number) that cover the days from ``first`` to ``last``."""
    found = []
    for power in range(_LENGTHS):
        start = F.shiftright(first + (1 << power) - 1, power)
        end = F.shiftright(last + 1, power)
        found.append(F.when((start < end) & (start % 2 != 0), F.struct(F.lit(power).alias("power"), start.alias("number"))))
        found.append(F.when((start < end) & (end % 2 != 0), F.struct(F.lit(power).alias("power"), (end - 1).alias("number"))))
    return F.array_compact(F.array(*found))


def join_points(intervals: DataFrame, points: DataFrame, keys: Sequence[str], start: str, end: str, at: str) -> DataFrame:
    """Each row of ``intervals`` with each row of ``points`` of the same keys where ``start <= at < end``.

    A null ``end`` means no end.  Rows with a null key, ``start`` or ``at`` match nothing.
    """
    last = F.coalesce(_day(F.col(end)), F.lit(_LAST_DAY))
    cut = intervals.withColumn("_block", F.explode(_blocks(_day(F.col(start)), last)))
    day = _day(F.col(at))
    named = [F.struct(F.lit(power).alias("power"), F.shiftright(day, power).alias("number")) for power in range(_LENGTHS)]
    placed = points.withColumn("_block", F.explode(F.array(*named)))
    inside = (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return cut.join(placed, [*keys, "_block"]).where(inside).drop("_block")
