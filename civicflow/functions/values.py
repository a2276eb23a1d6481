"""Numeric, sentinel and date-time value functions as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import ColumnOrName, _c

MONEY = "decimal(18,2)"


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a date or naive datetime, independent of any time zone setting."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def is_number(col: ColumnOrName) -> Column:
    """True when a double holds a value: neither null nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(col: ColumnOrName) -> Column:
    """Float NaN (a missing value written by some loaders) to null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def sentinel_to_null(col: ColumnOrName, sentinel: str = "NaN", default: Column | None = None) -> Column:
    """Text sentinel such as ``'NaN'`` to null, or to ``default`` when given."""
    c = _c(col)
    return F.when(c == F.lit(sentinel), default if default is not None else F.lit(None)).otherwise(c)


def parse_amount(col: ColumnOrName, type_: str = MONEY) -> Column:
    """Read amount text with thousands commas and an optional leading ``$``; unreadable text gives null."""
    cleaned = F.regexp_replace(F.regexp_replace(_c(col), ",", ""), r"^\$", "")
    return cleaned.try_cast(type_)


def round_whole(col: ColumnOrName) -> Column:
    """Round a decimal to a whole number, halves away from zero, as a bigint."""
    return F.round(_c(col), 0).cast("bigint")


def money(col: ColumnOrName) -> Column:
    """Cast to the money type, decimal(18,2)."""
    return _c(col).cast(MONEY)


def iso_text(col: ColumnOrName) -> Column:
    """Timestamp as ``YYYY-MM-DDTHH:MM:SS``; a non-zero fraction of a second is kept (trailing zeros dropped)."""
    return F.regexp_replace(_c(col).cast("string"), " ", "T")


def iso_text_seconds(col: ColumnOrName) -> Column:
    """Timestamp as ``YYYY-MM-DDTHH:MM:SS``, fraction dropped."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss")


def local_wall_clock(col: ColumnOrName) -> Column:
    """ISO-8601 text with an offset read as the local wall-clock time it shows, ignoring the offset.

    Texts that are not timestamps (such as ``'NaN'``) give null.
    """
    head = F.regexp_extract(_c(col), r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)", 1)
    return F.when(head != "", F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in days, as a fraction."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(86400e6)


def at_fixed_offset(col: ColumnOrName, offset: str = "-04:00") -> Column:
    """Read a naive timestamp as local time at a fixed UTC offset and return the UTC instant."""
    return F.convert_timezone(F.lit(offset), F.lit("UTC"), _c(col))


def closed_months(col: ColumnOrName, start, as_of) -> Column:
    """From ``start`` through 00:00 on the last day of the month before ``as_of`` (whole months only)."""
    end = F.date_sub(F.trunc(ntz(as_of).cast("date"), "month"), 1).cast("timestamp_ntz")
    return _c(col).between(ntz(start), end)


def rolling_window(col: ColumnOrName, as_of, days: int | None = None, months: int | None = None) -> Column:
    """True for values in the ``days`` (or ``months``) before ``as_of``, up to but excluding ``as_of``."""
    end = ntz(as_of)
    start = (F.add_months(end.cast("date"), -months) if months is not None
             else F.date_sub(end.cast("date"), days)).cast("timestamp_ntz")
    return (_c(col) >= start) & (_c(col) < end)


def assemble_timestamp(date_text: ColumnOrName, time_text: ColumnOrName, date_format: str = "MM/dd/yyyy",
                       time_format: str = "HHmm") -> Column:
    """A local timestamp from date text and clock text (midnight when the clock is missing); unreadable
    text gives null."""
    clock = F.coalesce(_c(time_text), F.lit("0" * len(time_format.replace("'", ""))))
    return F.try_to_timestamp(F.concat_ws(" ", _c(date_text), clock),
                              F.lit(f"{date_format} {time_format}")).cast("timestamp_ntz")
