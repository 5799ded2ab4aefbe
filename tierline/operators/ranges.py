"""Key ranges that hold about equally many rows, however unevenly the keys are spread."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balanced_cuts(keys: DataFrame, key: str, parts: int) -> list[int]:
    """At most ``parts - 1`` ascending keys at which to cut, from a histogram of all ``keys``.

    The histogram's error is a hundredth of a part. Each cut starts a new range; a key that
    fills several parts gives one cut. ``keys`` may be a random sample.
    """
    if parts < 2:
        return []
    at = [i / parts for i in range(1, parts)]
    found = keys.agg(F.percentile_approx(key, at, 100 * parts)).first()[0]
    return sorted(set(found or []))


def range_predicates(key: str, cuts: Sequence[int]) -> list[str]:
    """One SQL condition per range; every row meets exactly one of them, null keys the first."""
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *inner, f"{key} >= {cuts[-1]}"]


def range_number(key: str | Column, cuts: Sequence[int]) -> Column:
    """The number of the key's range, from 0; null keys are in the first.

    The comparisons are nested like a search tree, so thousands of cuts cost a dozen steps.
    """
    column = F.col(key) if isinstance(key, str) else key

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column >= cuts[middle], search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(cuts))


def in_ranges(key: str, cuts: Sequence[int], numbers: Sequence[int], most: int = 100) -> Column:
    """Whether the key lies in one of the numbered ranges, as bounds that a scan can use to skip files.

    Neighbouring ranges are joined. Beyond ``most`` stretches the nearest are joined across
    what lies between, so the condition may hold for more rows, never for fewer.
    """
    stretches: list[list[int]] = []
    for n in sorted(numbers):
        if stretches and stretches[-1][1] == n - 1:
            stretches[-1][1] = n
        else:
            stretches.append([n, n])
    if len(stretches) > most:
        gaps = sorted(range(1, len(stretches)), key=lambda i: stretches[i][0] - stretches[i - 1][1], reverse=True)
        starts = [0, *sorted(gaps[:most - 1]), len(stretches)]
        stretches = [[stretches[a][0], stretches[b - 1][1]] for a, b in zip(starts, starts[1:])]

    def inside(low: int, high: int) -> Column:
        above = F.lit(True) if low == 0 else F.col(key) >= cuts[low - 1]
        return above if high >= len(cuts) else above & (F.col(key) < cuts[high])

    found = reduce(Column.__or__, [inside(*s) for s in stretches], F.lit(False))
    return found | F.col(key).isNull() if 0 in numbers else found
