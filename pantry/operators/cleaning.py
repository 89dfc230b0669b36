"""Raw recipe records to the cleaned recipe schema."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions import duration_minutes, published_date
from pantry.functions.text import decoded_or_null, squeezed_lower
from pantry.schema import DURATION_FIELDS, TEXT_FIELDS


def run_date_column(run_date: dt.date | str | None) -> Column:
    """Literal run date, or the processing date when none is given."""
    if run_date is None:
        return F.current_date()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date)


def clean_recipes(raw: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Clean raw recipe rows; one row out per row in.

    Durations become minutes (never NULL), the publication date is parsed
    leniently, the four text fields are cleaned, image and url keep their text
    but an empty string becomes NULL, and two columns are appended:
    ``totalCookTime`` (cook plus prep minutes) and ``executionDate`` (the run
    date).  Columns other than the nine recipe fields pass through unchanged.
    """
    cleaned = {c: duration_minutes(c) for c in DURATION_FIELDS}
    cleaned["datePublished"] = published_date("datePublished")
    cleaned.update({c: decoded_or_null(c) for c in TEXT_FIELDS})
    for c in ("image", "url"):
        cleaned[c] = F.nullif(F.col(c).cast("string"), F.lit(""))
    out = raw.withColumns({c: squeezed_lower(c) for c in TEXT_FIELDS}).withColumns(cleaned)
    return out.withColumns(
        {
            "totalCookTime": F.col("cookTime") + F.col("prepTime"),
            "executionDate": run_date_column(run_date),
        }
    )


def with_durations(raw: DataFrame) -> DataFrame:
    """Add cook, prep and total minutes without touching the other fields."""
    return raw.withColumns(
        {
            "cookMinutes": duration_minutes("cookTime"),
            "prepMinutes": duration_minutes("prepTime"),
        }
    ).withColumn("totalCookTime", F.col("cookMinutes") + F.col("prepMinutes"))
