"""ISO-8601-style durations to minutes.

Durations are pattern-matched rather than parsed: each of hours, minutes and
seconds is the first run of ASCII digits directly followed by the capital
unit letter anywhere in the string.  A missing part, or one that does not fit
a 32-bit signed integer, counts as 0, so NULL, empty and junk input give 0.
Days, signs, decimals and lower-case letters are not understood, which is the
behaviour the published figures were computed with ('P1DT2H' is 120 minutes,
'PT1.5H' is 300).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed duration: 'P', optional days, then optionally 'T' with hours,
# minutes and seconds in that order; upper case, no sign, no fraction.
ISO_DURATION_PATTERN = r"^P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?\z"


INT_MAX = 2147483647


def _part(raw: Column, unit: str) -> Column:
    # Leading zeros do not count towards the size of the number.  A run of at
    # most ten significant digits always fits a long, so the cast cannot fail
    # and no per-row error handling is needed.
    digits = F.ltrim(F.regexp_extract(raw, f"([0-9]+){unit}", 1), F.lit("0"))
    value = F.when((F.length(digits) > 0) & (F.length(digits) <= 10), digits.cast("long"))
    return F.when(value <= INT_MAX, value.cast("double")).otherwise(F.lit(0.0))


def duration_minutes(raw: Column | str) -> Column:
    """Minutes of a raw duration string as ``60*H + M + S/60``; never NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return _part(raw, "H") * 60.0 + _part(raw, "M") + _part(raw, "S") / 60.0


def is_iso_duration(raw: Column | str) -> Column:
    """True when the string is a well-formed ISO-8601 day/time duration."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return (
        raw.rlike(ISO_DURATION_PATTERN)
        & (raw != F.lit("P"))
        & ~raw.endswith("T")
    )
