"""Time column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-free timestamp.

    Computed from the value's own date and clock fields, so it does not depend
    on the session time zone (Spark's ``timestamp_diff`` on zone-free values
    does, and is off by an hour across a daylight-saving change)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start, end) -> Column:
    """Signed whole seconds from start to end (end - start); null if either is null."""
    return epoch_seconds(end) - epoch_seconds(start)


def hour_start(ts) -> Column:
    """A zone-free timestamp truncated to its hour.

    Built from the value's own fields, so the result does not depend on the
    session time zone (``date_trunc`` returns a zoned timestamp and would move
    local times inside a daylight-saving gap)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def from_epoch_seconds(seconds) -> Column:
    """The zone-free timestamp so many whole seconds after 1970-01-01 00:00:00."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    day, second = F.date_from_unix_date(F.floor(s / 86400).cast("int")), F.pmod(s, F.lit(86400)).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(second / 3600).cast("int"), F.floor(second / 60).cast("int") % 60, second % 60)


def exact_seconds(time) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-free timestamp, with their fraction."""
    t = F.col(time) if isinstance(time, str) else time
    return epoch_seconds(t) - F.second(t) + F.extract(F.lit("SECOND"), t).cast("double")
