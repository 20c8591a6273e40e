"""Event time, which KPIs ignore but trends and windows use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time counts only when it is exactly yyyy-MM-dd'T'HH:mm:ss and a real time.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def event_timestamp(event_time: Column) -> Column:
    """Event time as a UTC timestamp when well formed and real; otherwise null.

    Independent of the session time zone.
    """
    ts = F.try_to_timestamp(F.concat(event_time, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(event_time.rlike(EVENT_TIME_SHAPE), ts)


def event_day(event_time: Column) -> Column:
    """The UTC date of a well-formed event time; null otherwise."""
    ok = event_timestamp(event_time).isNotNull()
    return F.when(ok, F.to_date(F.substring(event_time, 1, 10)))
