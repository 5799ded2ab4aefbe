"""Helpers shared by the text operators: written intermediates and Arrow columns as bytes."""

from __future__ import annotations

import pyarrow as pa

from pyspark.sql import DataFrame

from tierline.session import new_work_dir

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage
#: return. ``bytes.split()`` cuts at exactly these.
SPACES = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts the lineage: what follows survives lost executors without repeating the work.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes the empty text."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]
