"""Column expressions shared by the jobs: money arithmetic, text clean-up and UTC time.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TAX_RATE = "0.08"  # sales tax on total less discount


def _tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def as_utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that session-zone rendering shows its UTC wall clock."""
    tz = _tz()
    return ts if tz in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(ts, tz)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(as_utc_wall_clock(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def batch_label(table: Column | str, ts: Column) -> Column:
    """``<table>_<yyyyMMdd_HHmmss>`` of the batch's run time in UTC."""
    t = F.lit(table) if isinstance(table, str) else table
    return F.concat_ws("_", t, F.date_format(as_utc_wall_clock(ts), "yyyyMMdd_HHmmss"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Exact line price ``quantity * unit_price`` as decimal(10,2)."""
    return (quantity.cast("decimal(10,0)") * unit_price).cast("decimal(10,2)")


def order_tax(total: Column, discount: Column) -> Column:
    """8% of total less discount, rounded to cents half away from zero; negative kept."""
    return F.round((total - discount) * F.lit(TAX_RATE).cast("decimal(3,2)"), 2).cast(
        "decimal(10,2)")


def flatten_address(address: Column) -> Column:
    """One-line address: each ``\\r\\n``, lone ``\\n`` or lone ``\\r`` becomes ``', '``."""
    return F.regexp_replace(address, r"\r\n|\n|\r", ", ")


def shift_timestamp(ts: Column, days: int | Column = 0, hours: int | Column = 0) -> Column:
    """``ts`` moved by a day and hour interval (negative values move it back)."""
    d = days if isinstance(days, Column) else F.lit(days)
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(d, h)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(1_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def normalise_email(email: Column) -> Column:
    """Email with white space trimmed at both ends, then lower-cased."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def normalise_name(text: Column) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def phone_digits(phone: Column, min_digits: int = 7) -> Column:
    """Digits of a phone number; null when fewer than ``min_digits`` remain."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def is_blank(text: Column) -> Column:
    """Null, or empty after trimming white space at both ends."""
    return text.isNull() | (F.regexp_replace(text, r"^\s+|\s+$", "") == "")
