"""Wall-clock timestamps (TIMESTAMP_NTZ) for event-time streaming.

Arrival times are wall-clock values without a zone.  Watermarks need a
TIMESTAMP, so the wall-clock value is mapped to the instant whose UTC reading
is that wall clock, and back.  Both directions go through epoch microseconds
and never consult the session time zone, so one-day windows start at
wall-clock midnight wherever the job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_time(wall_clock: Column | str) -> Column:
    """TIMESTAMP instant whose UTC wall clock equals the NTZ value."""
    wall_clock = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), wall_clock)
    return F.timestamp_micros(micros)


def wall_clock(instant: Column | str) -> Column:
    """Inverse of ``event_time``: the UTC wall clock of an instant, as NTZ."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def wall_clock_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or an ISO string.

    Comparing wall-clock columns with this literal never involves the
    session time zone.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
