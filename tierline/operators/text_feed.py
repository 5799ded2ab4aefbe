"""Text values checked against the declared types of a table, without any guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.specs import TableSpec

#: Notations that count; anything else, spaces and signs included, does not fit.
WHOLE = r"\A-?[0-9]+\z"
AMOUNT = r"\A-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def typed_value(text: Column, kind: T.DataType, limit: int | None = None) -> Column:
    """``text`` in the declared type, or null where it does not fit exactly.

    Times are read as UTC, whatever the session's time zone. Strings fit up to ``limit``
    characters and are never trimmed or cut.
    """
    if isinstance(kind, T.StringType):
        return text if limit is None else F.when(F.length(text) <= limit, text)
    if isinstance(kind, T.TimestampType):
        return F.when(text.rlike(TIME), F.concat(text, F.lit("Z")).try_cast(kind))
    if isinstance(kind, T.DecimalType):
        return F.when(text.rlike(AMOUNT.format(scale=kind.scale)), text.try_cast(kind))
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(WHOLE), text.try_cast(kind))
    raise TypeError(f"no text notation is declared for {kind.simpleString()}")


def with_typed_values(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """``feed`` with the columns of ``spec`` typed and ``rejected_columns`` added.

    ``rejected_columns`` names, in ascending order, the columns whose value does not fit; a
    null fits only columns that are not required.
    """
    typed = {f.name: typed_value(F.col(f.name), f.dataType, spec.limits.get(f.name)) for f in spec.schema.fields}
    bad = [F.when(v.isNull() if c in spec.required else v.isNull() & F.col(c).isNotNull(), F.lit(c)) for c, v in sorted(typed.items())]
    return feed.withColumns(typed | {"rejected_columns": F.filter(F.array(*bad), lambda c: c.isNotNull())})
