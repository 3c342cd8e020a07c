"""Date and time column expressions (all JVM-side, all UTC).

The jobs pin the session zone to UTC (``sluice.session.use_utc``), so calendar
parts below are UTC parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant."""
    return F.to_date(ts)


def yyyymmdd(col: Column | str) -> Column:
    """``yyyyMMdd`` text as a date; empty or invalid text gives NULL."""
    return F.try_to_date(F.nullif(F.trim(col), F.lit("")), "yyyyMMdd")


def parse_time(col: Column | str, formats: Sequence[str]) -> Column:
    """First format that parses wins; text that fits none gives NULL."""
    text = F.nullif(F.trim(col), F.lit(""))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def epoch_time(col: Column | str, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds as an instant."""
    num = F.expr(f"try_cast({col} as bigint)") if isinstance(col, str) else col.try_cast("bigint")
    return F.timestamp_millis(num) if unit == "ms" else F.timestamp_seconds(num)


def clock_time(text: Column | str) -> Column:
    """``HH:mm:ss`` or ``HH:mm`` clock text normalised to ``HH:mm:ss``; other forms give NULL."""
    t = F.trim(text)
    return (F.when(t.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"), t)
            .when(t.rlike(r"^([01]\d|2[0-3]):[0-5]\d$"), F.concat(t, F.lit(":00"))))


def date_at_clock(day: Column | str, clock: Column | str) -> Column:
    """Instant of a date at a clock time (UTC); NULL when the clock text is not a time."""
    hms = clock_time(clock)
    return F.try_to_timestamp(F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), hms),
                              F.lit("yyyy-MM-dd HH:mm:ss"))


def duration_seconds(iso: Column | str) -> Column:
    """Seconds of the hours, minutes and seconds parts of an ISO-8601 duration.

    Days are ignored, as are weeks and years; a non-empty text without those
    parts gives 0, and NULL or empty text gives NULL.
    """
    text = iso if isinstance(iso, Column) else F.col(iso)

    def part(letter: str) -> Column:
        return F.coalesce(
            F.regexp_extract(text, rf"T(?:.*?)(\d+){letter}", 1).try_cast("bigint"), F.lit(0))

    total = part("H") * 3600 + part("M") * 60 + part("S")
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("bigint")).otherwise(total)


def day_type(day_of_week: Column) -> Column:
    """``Weekday`` for Monday..Friday (2..6), else ``Weekend`` (Sunday is 1)."""
    return F.when(day_of_week.between(2, 6), F.lit("Weekday")).otherwise(F.lit("Weekend"))


def time_period(hour: Column) -> Column:
    """Morning Peak is hours 6-9 and Evening Peak 16-19, both inclusive."""
    return (F.when(hour.between(6, 9), F.lit("Morning Peak"))
            .when(hour.between(16, 19), F.lit("Evening Peak"))
            .otherwise(F.lit("Off-Peak")))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)
