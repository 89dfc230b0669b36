"""Lenient publication dates.

A date is read from the start of the string, after optional leading spaces:
four digits, '-', one or two digits, '-', one or two digits, then a non-digit
or the end.  Anything after the date (a time, an offset, junk) is ignored.
Impossible dates and every other form give NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEADING_DATE_PATTERN = r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([^0-9]|$)"


def published_date(raw: Column | str) -> Column:
    """Calendar date at the start of ``raw``, or NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.regexp_extract(raw, LEADING_DATE_PATTERN, 1)
    # Year 0000 has no calendar date; everything else is validated by the
    # parser, which is only called on text of the right shape.
    return F.when((text != "") & ~text.startswith("0000"), F.try_to_date(text, "yyyy-M-d"))
