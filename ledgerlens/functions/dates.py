"""Date and time expressions over transaction timestamps.

Timestamps are kept as the text that was written.  The calendar date of a
transaction is read from the start of that text, with no time zone
conversion, so ``2025-03-09 23:30:00-05:00`` belongs to 9 March.  Every
expression here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Leading/trailing white space of any kind, no-break and wide spaces among it (Spark's trim only strips blanks).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# A date at the start of the text, then nothing, or a space or 'T' and anything.
_WRITTEN_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$"
# Full event time: date, space or 'T', time, optional fraction, optional offset.
_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,9})?([+-]\d{2}:\d{2})?$"


def strip_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, _OUTER_SPACE, "")


def written_date(text: Column) -> Column:
    """Calendar date written at the start of a timestamp text, or NULL.

    Invalid calendar dates (``2025-02-30``, ``0000-00-00``), other layouts and
    junk give NULL instead of failing under ANSI mode.
    """
    stripped = strip_outer_space(text)
    head = F.regexp_extract(stripped, "(?s)" + _WRITTEN_DATE, 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def date_bound(text: Column) -> Column:
    """A request's date bound, read like a written transaction date."""
    return written_date(text)


def event_time(text: Column) -> Column:
    """Instant described by a timestamp text, or NULL when it is not one.

    Accepts ``YYYY-MM-DD HH:MM:SS`` with a space or ``T``, an optional
    fraction and an optional ``+HH:MM``/``-HH:MM`` offset; no offset means UTC.
    """
    stripped = strip_outer_space(text)
    matched = F.regexp_like(stripped, F.lit(_EVENT_TIME))
    date_part = F.regexp_extract(stripped, _EVENT_TIME, 1)
    time_part = F.regexp_extract(stripped, _EVENT_TIME, 2)
    fraction = F.regexp_extract(stripped, _EVENT_TIME, 3)
    offset = F.regexp_extract(stripped, _EVENT_TIME, 4)
    normal = F.concat(
        date_part,
        F.lit(" "),
        time_part,
        F.when(fraction == "", F.lit(".0")).otherwise(fraction),
        F.when(offset == "", F.lit("+00:00")).otherwise(offset),
    )
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSSSSXXX"))
    return F.when(matched, parsed)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_iso_text(ts: Column) -> Column:
    """Render a timestamp as UTC text ``YYYY-MM-DDTHH:MM:SS[.ffffff]``.

    The fraction is written with six digits and left out when it is zero.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rem = micros - day * F.lit(_MICROS_PER_DAY)
    hours = F.floor(rem / F.lit(3_600_000_000))
    minutes = F.floor((rem % F.lit(3_600_000_000)) / F.lit(60_000_000))
    seconds = F.floor((rem % F.lit(60_000_000)) / F.lit(1_000_000))
    fraction = rem % F.lit(1_000_000)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit("T"),
            two(hours),
            F.lit(":"),
            two(minutes),
            F.lit(":"),
            two(seconds),
            F.when(fraction == 0, F.lit("")).otherwise(
                F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
            ),
        ),
    )
