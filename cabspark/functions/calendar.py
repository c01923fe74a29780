"""Calendar keys, durations and time shifts on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """The full hour of a local time, whatever the session's time zone and its clock changes."""
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def weekday_name(ts: Column | str) -> Column:
    """English full weekday name, such as ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds between two local times.

    Subtracting them keeps the session's time zone out of it, which
    ``timestamp_diff`` would use where clocks skip an hour.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Hours between two local times, with microsecond resolution."""
    return elapsed_micros(start, end) / F.lit(3_600_000_000.0)


def legacy_speed_index(pickup: Column | str, dropoff: Column | str, miles: Column | str) -> Column:
    """The clock-part ratio the original mileage report labelled as speed.

    ``((hour(drop) - hour(pick)) + minute(drop) - minute(pick) / 60) / miles``.
    It is not a speed (only the pickup minute is scaled and the ratio is
    inverted); it is kept so old reports can be reproduced.
    """
    p, d = _col(pickup), _col(dropoff)
    clock = (F.hour(d) - F.hour(p)) + F.minute(d) - F.minute(p) / F.lit(60.0)
    return F.try_divide(clock, _col(miles).cast("double"))


def shift_weeks(ts: Column | str, weeks: int = 156) -> Column:
    """Move a time whole weeks ahead, keeping weekday and clock time."""
    return F.timestamp_add("WEEK", F.lit(weeks), _col(ts))


def shift_near(ts: Column | str, as_of: Column | str = "2017-03-01 00:00:00") -> Column:
    """Move a time to the same weekday and clock time 8 to 14 days after ``as_of``.

    Adds ``floor(whole days from ts to as_of / 7) + 2`` weeks. ``as_of`` is
    one time for all rows, as text, or a column.
    """
    ts = _col(ts)
    anchor = F.lit(as_of).cast("timestamp_ntz")
    weeks = F.floor((anchor - ts).cast("interval day").cast("int") / F.lit(7)) + 2
    return F.timestamp_add("WEEK", weeks.cast("int"), ts)
