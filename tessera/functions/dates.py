"""Date parsing, date-time parts and calendar buckets.

Times are wall-clock (TIMESTAMP_NTZ); nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field orders a text date may be read in, each a ladder tried top to bottom:
# (regular expression the trimmed text must match, Spark datetime pattern).
DATE_LADDERS = {
    "DMY": [
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
        (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
        (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ],
    "MDY": [
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
        (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
        (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ],
    "YMD": [
        (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
        (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    ],
}

GRAINS = ("hour", "day", "week", "month", "quarter")


def parse_date(c: Column, order: str = "DMY") -> Column:
    """Parse trimmed text to a date by field order; the first matching rung wins.

    Impossible dates, blanks and other text give null; the job never fails on a value.
    """
    s = F.trim(c)
    out = None
    for regex, pattern in DATE_LADDERS[order.upper()]:
        branch = F.when(s.rlike(regex), F.try_to_date(s, pattern))
        out = branch if out is None else F.coalesce(out, branch)
    return out


_CLOCK = r" ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def parse_datetime(c: Column, order: str = "DMY") -> Column:
    """Trimmed text to TIMESTAMP_NTZ: a date as in :func:`parse_date`, then, after one space, HH:mm:ss or nothing (midnight).

    Other text and impossible dates or times give null.
    """
    s = F.trim(c)
    date_text = F.regexp_replace(s, _CLOCK, "")
    day = F.when(~date_text.endswith(" "), parse_date(date_text, order))
    part = lambda i: F.coalesce(F.regexp_extract(s, _CLOCK, i).try_cast("int"), F.lit(0))
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), part(1), part(2), part(3))


_ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_timestamp(c: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to TIMESTAMP_NTZ by a pattern; unreadable text gives null.

    The common 'yyyy-MM-dd HH:mm:ss' form is assembled from its fields, so no time
    zone is involved (a wall-clock time inside a daylight-saving gap stays as written).
    """
    if pattern == "yyyy-MM-dd HH:mm:ss":
        part = lambda i: F.regexp_extract(c, _ISO_SECONDS, i).try_cast("int")
        return F.when(c.rlike(_ISO_SECONDS), F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))
    return F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")


def time_12h(ts: Column) -> Column:
    """'h:m:s a' on the 12-hour clock without leading zeros, e.g. '3:4:5 PM'; times that the session's zone skips stay as they are."""
    parts = [c.cast("string") for c in (hour_12h(ts), F.minute(ts), F.second(ts))]
    return F.concat(parts[0], F.lit(":"), parts[1], F.lit(":"), parts[2], F.when(F.hour(ts) < 12, " AM").otherwise(" PM"))


def hour_12h(ts: Column) -> Column:
    """Hour on the 12-hour clock, 1 to 12."""
    return F.pmod(F.hour(ts) + 11, F.lit(12)) + 1


def micros_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS', with the clock as written."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def period_start(ts: Column, grain: Column) -> Column:
    """Bucket of a wall-clock time by grain.

    second, minute, hour -> their start; day -> midnight; week -> the Sunday on or after the day;
    month -> first day of the month; quarter, year -> their first day.
    Any other grain is an error, so that no series is lost unseen.
    """
    day = F.to_date(ts)
    sunday = F.date_add(day, F.pmod(F.lit(8) - F.dayofweek(day), F.lit(7)))
    return (
        F.when(grain == "second", F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.floor(F.second(ts))))
        .when(grain == "minute", F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)))
        .when(grain == "hour", F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)))
        .when(grain == "day", day.cast("timestamp_ntz"))
        .when(grain == "week", sunday.cast("timestamp_ntz"))
        .when(grain == "month", F.trunc(day, "month").cast("timestamp_ntz"))
        .when(grain == "quarter", F.trunc(day, "quarter").cast("timestamp_ntz"))
        .when(grain == "year", F.trunc(day, "year").cast("timestamp_ntz"))
        .when(grain.isNotNull(), F.raise_error(F.concat(F.lit("unknown grain: "), grain)).cast("timestamp_ntz"))
    )


def add_periods(bucket: Column, grain: Column, n: Column) -> Column:
    """``bucket`` moved ``n`` periods of its grain, keeping the anchor (day 1, Sunday)."""
    return (
        F.when(grain == "second", F.timestamp_add("SECOND", n, bucket))
        .when(grain == "minute", F.timestamp_add("MINUTE", n, bucket))
        .when(grain == "hour", F.timestamp_add("HOUR", n, bucket))
        .when(grain == "day", F.timestamp_add("DAY", n, bucket))
        .when(grain == "week", F.timestamp_add("WEEK", n, bucket))
        .when(grain == "month", F.timestamp_add("MONTH", n, bucket))
        .when(grain == "quarter", F.timestamp_add("QUARTER", n, bucket))
        .when(grain == "year", F.timestamp_add("YEAR", n, bucket))
    )


def period_sequence(first: Column, last: Column, grain: Column) -> Column:
    """Every bucket from ``first`` to ``last`` inclusive for the grain."""
    def seq(step: str) -> Column:
        return F.sequence(first, last, F.expr(f"INTERVAL {step}"))

    return (
        F.when(grain == "second", seq("1 SECOND"))
        .when(grain == "minute", seq("1 MINUTE"))
        .when(grain == "hour", seq("1 HOUR"))
        .when(grain == "day", seq("1 DAY"))
        .when(grain == "week", seq("7 DAYS"))
        .when(grain == "month", seq("1 MONTH"))
        .when(grain == "quarter", seq("3 MONTHS"))
        .when(grain == "year", seq("1 YEAR"))
    )


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals a TIMESTAMP_NTZ value, for event-time
    features (watermarks, windows) that need TIMESTAMP; independent of the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts))


def instant_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC wall clock of an instant as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
