"""Checks on raw recipe fields, run before cleaning to validate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions import duration_minutes, is_iso_duration, published_date
from pantry.functions.text import ENTITY_REFERENCE_PATTERN
from pantry.schema import DURATION_FIELDS, RAW_FIELDS, TEXT_FIELDS

# Characters a blank value is made of: space, tab, CR, LF and no-break space.
BLANK_PATTERN = "^[ \\t\\r\\n\\u00A0]+\\z"


def _long_form(raw: DataFrame, fields, extra=()) -> DataFrame:
    """One row per (input row, field): field name and raw value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields])
    return raw.select(*extra, F.inline(pairs))


def field_quality_profile(raw: DataFrame) -> DataFrame:
    """NULL, empty, blank and filled counts per raw field, in one scan.

    Each value falls in exactly one class, so the four counts of a field add
    up to the row count.
    """
    aggs = []
    for f in RAW_FIELDS:
        v = F.col(f)
        aggs += [
            F.count_if(v.isNull()).alias(f"{f}__null"),
            F.count_if(v == "").alias(f"{f}__empty"),
            F.count_if(v.rlike(BLANK_PATTERN)).alias(f"{f}__blank"),
            F.count(F.lit(1)).alias(f"{f}__all"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__null").alias("null_rows"),
                F.col(f"{f}__empty").alias("empty_rows"),
                F.col(f"{f}__blank").alias("blank_rows"),
                (
                    F.col(f"{f}__all") - F.col(f"{f}__null") - F.col(f"{f}__empty") - F.col(f"{f}__blank")
                ).alias("filled_rows"),
            )
            for f in RAW_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def unparseable_durations(raw: DataFrame) -> DataFrame:
    """Raw durations that are not well-formed ISO-8601, with counts and minutes."""
    values = _long_form(raw, DURATION_FIELDS).where(
        F.col("raw_value").isNotNull() & ~is_iso_duration("raw_value")
    )
    return values.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "minutes", duration_minutes("raw_value")
    )


def invalid_publish_dates(raw: DataFrame) -> DataFrame:
    """Non-empty raw dates that cannot be read, with their frequency."""
    bad = raw.where(
        F.col("datePublished").isNotNull()
        & (F.col("datePublished") != "")
        & published_date("datePublished").isNull()
    )
    return bad.groupBy(F.col("datePublished").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def duration_outliers(records: DataFrame, limit_minutes: float = 1440.0) -> DataFrame:
    """Records whose total time exceeds the limit, with their raw durations."""
    total = duration_minutes("cookTime") + duration_minutes("prepTime")
    return records.select(
        "record_id", "url", "cookTime", "prepTime", total.alias("totalCookTime")
    ).where(F.col("totalCookTime") > F.lit(float(limit_minutes)))


def entity_usage(raw: DataFrame) -> DataFrame:
    """Occurrences of each closed HTML character reference per text field."""
    values = _long_form(raw, TEXT_FIELDS)
    refs = values.select(
        "field",
        F.explode(F.regexp_extract_all("raw_value", F.lit(ENTITY_REFERENCE_PATTERN), 0)).alias(
            "reference"
        ),
    )
    return refs.groupBy("field", "reference").agg(F.count(F.lit(1)).alias("occurrences"))
