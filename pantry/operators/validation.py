"""Corrupt-record detection, judged on raw values before any cleaning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.schema import RAW_FIELDS


def is_corrupt(fields=RAW_FIELDS) -> Column:
    """True when every raw recipe field is NULL or exactly the empty string.

    A blank value such as '   ' counts as content.
    """
    empty = [F.coalesce(F.col(c) == F.lit(""), F.lit(True)) for c in fields]
    return reduce(lambda a, b: a & b, empty)


def corrupt_rows(raw: DataFrame) -> DataFrame:
    """Rows that carry no recipe data and must be quarantined."""
    return raw.where(is_corrupt())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Exact complement of ``corrupt_rows``."""
    return raw.where(~is_corrupt())
