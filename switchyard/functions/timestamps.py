"""Parsing of zoneless timestamps written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOOSE_SPACE_FORM = (r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} "
                     r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z")
_PADDED_SPACE_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_Z_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_space_timestamp(text: Column) -> Column:
    """``yyyy-M-d H:m:s`` (later parts one or two digits) as ``timestamp_ntz``.

    Null unless the text has exactly that shape and names a real date and
    time. Single-digit parts, if any, are padded by one regex pass, then a strict
    cast checks the calendar; no session time zone is involved.
    """
    padded = F.regexp_replace(text, r"(?<![0-9])([0-9])(?![0-9])", "0$1")
    return (F.when(text.rlike(_PADDED_SPACE_FORM), text.try_cast("timestamp_ntz"))
            .when(text.rlike(_LOOSE_SPACE_FORM), padded.try_cast("timestamp_ntz")))


def parse_iso_z_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as ``timestamp_ntz``, the ``Z`` taken literally.

    Null for any other shape (fractional seconds, a space instead of ``T``)
    and for impossible dates and times.
    """
    as_space = F.concat(text.substr(1, 10), F.lit(" "), text.substr(12, 8))
    return F.when(text.rlike(_ISO_Z_FORM), as_space.try_cast("timestamp_ntz"))


def date_from_name(file_name: Column, prefix: str) -> Column:
    """The ``yyyyMMdd`` date that follows ``prefix`` in a file name."""
    digits = F.regexp_extract(file_name, prefix + r"([0-9]{8})", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second from a ``timestamp_ntz``.

    Built from the calendar fields, because ``date_trunc`` returns a
    session-time-zone timestamp and would move times inside a daylight-saving
    gap.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))


def truncate_to_hour(ts: Column) -> Column:
    """The start of the clock hour of a ``timestamp_ntz``, kept zoneless."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.lit(0), F.lit(0))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("SECOND", earlier, later)
