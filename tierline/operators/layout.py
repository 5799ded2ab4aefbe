"""Z-order layout: files in which the values of several columns lie close together.

Each column's value becomes the number of its range, out of ranges with equally many rows; the
numbers' bits are interleaved, and rows are dealt out by the result. Parquet's smallest and
greatest values then let a filter on any one of the columns skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.ranges import balanced_cuts, range_number


def z_order(df: DataFrame, columns: Sequence[Column], files: int, bits: int = 6) -> DataFrame:
    """``df`` in ``files`` partitions of about equal size, near in each of the whole-number ``columns``.

    ``bits`` fix how finely values are told apart: 6 give 64 ranges per column. Rows that are
    equal in all columns may still be parted, so a frequent value does not swell one file.
    """
    keyed = df.select("*", *(c.alias(f"_z{i}") for i, c in enumerate(columns)))
    numbers = [range_number(f"_z{i}", balanced_cuts(keyed, f"_z{i}", 1 << bits)) for i in range(len(columns))]
    spread = [F.shiftleft(F.shiftright(n, b).bitwiseAND(1), b * len(numbers) + i) for b in range(bits) for i, n in enumerate(numbers)]
    place = reduce(Column.bitwiseOR, spread).alias("_z")
    return keyed.select("*", place).repartitionByRange(files, "_z", *(f"_z{i}" for i in range(len(columns))), F.xxhash64(*df.columns)).select(
        *df.columns)
