"""Date and instant expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# ISO-8601 instant: a date, optionally followed by a time with an optional
# fraction and an optional offset (Z or +hh:mm / -hh:mm).
_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?$"
)


def date_stamps(batch_date: Column) -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text of a DATE."""
    return {
        "year": F.date_format(batch_date, "yyyy"),
        "month": F.date_format(batch_date, "MM"),
        "day": F.date_format(batch_date, "dd"),
    }


def date_from_stamps(year: Column, month: Column, day: Column) -> Column:
    """DATE from the three partition texts."""
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def iso_text(batch_date: Column) -> Column:
    """``yyyy-MM-dd`` text of a DATE."""
    return F.date_format(batch_date, "yyyy-MM-dd")


def parse_instant(text: Column) -> Column:
    """TIMESTAMP of an ISO-8601 instant text, NULL if the text is not one.

    A bare date means midnight UTC, a time without offset is read as UTC, and
    fractions beyond microseconds are truncated.  The text is normalised to
    carry an explicit offset before parsing, so the session time zone plays
    no part.
    """
    day = F.regexp_extract(text, _INSTANT, 1)
    clock = F.regexp_extract(text, _INSTANT, 2)
    fraction = F.substring(F.regexp_extract(text, _INSTANT, 3), 1, 6)
    offset = F.regexp_extract(text, _INSTANT, 4)
    normal = F.concat(
        day,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), fraction)),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(_INSTANT), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_midnight_seconds(d: Column) -> Column:
    """Seconds since the epoch at midnight UTC of a DATE."""
    return F.unix_date(d).cast("long") * SECONDS_PER_DAY
