"""Validation jobs over the delivered recipe records and raw lines."""

from pyspark.sql import DataFrame, SparkSession

from pantry.functions.text import ENTITY_REFERENCE_PATTERN
from pantry.operators import feed_checks, quality
from pantry.plans.cleaning import distinct_records, feed
from pantry.plans.sql_restatements import date_sql, minutes_sql
from pantry.schema import RAW_FIELDS
from pantry.sources.tables import read_table

FIELD_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {f} = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_matches({f}, '^[ \\t\\r\\n\\xA0]+$')) AS blank_rows,
       count(*) FILTER (WHERE {f} <> '' AND NOT regexp_matches({f}, '^[ \\t\\r\\n\\xA0]+$'))
         AS filled_rows
FROM recipe_feed"""
    for f in RAW_FIELDS
)

UNPARSEABLE_DURATIONS_SQL = f"""
SELECT field, raw_value, count(*) AS rows, {minutes_sql('raw_value')} AS minutes FROM (
  SELECT 'cookTime' AS field, cookTime AS raw_value FROM recipe_feed
  UNION ALL SELECT 'prepTime', prepTime FROM recipe_feed) v
WHERE raw_value IS NOT NULL AND NOT (
  regexp_matches(raw_value, '^P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?$')
  AND raw_value <> 'P' AND NOT ends_with(raw_value, 'T'))
GROUP BY 1, 2
"""

INVALID_PUBLISH_DATES_SQL = f"""
SELECT datePublished AS raw_value, count(*) AS rows FROM recipe_feed
WHERE datePublished IS NOT NULL AND datePublished <> '' AND {date_sql('datePublished')} IS NULL
GROUP BY 1
"""

DURATION_OUTLIERS_SQL = f"""
SELECT DISTINCT record_id, url, cookTime, prepTime,
       {minutes_sql('cookTime')} + {minutes_sql('prepTime')} AS totalCookTime
FROM recipe_feed WHERE {minutes_sql('cookTime')} + {minutes_sql('prepTime')} > 1440
"""

ENTITY_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, reference, count(*) AS occurrences FROM (
  SELECT unnest(regexp_extract_all({f}, '{ENTITY_REFERENCE_PATTERN}')) AS reference
  FROM recipe_feed) r GROUP BY 1, 2"""
    for f in ("description", "ingredients", "name", "recipeYield")
)


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty, blank and filled counts for each raw recipe field."""
    return quality.field_quality_profile(feed(spark, data_dir))


def unparseable_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw durations that are not well-formed, with counts and assigned minutes."""
    return quality.unparseable_durations(feed(spark, data_dir))


def invalid_publish_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw publication dates that cannot be read, with counts."""
    return quality.invalid_publish_dates(feed(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str, limit_minutes: float = 1440.0) -> DataFrame:
    """Records with an implausibly long total time."""
    records = distinct_records(feed(spark, data_dir), ["url", "cookTime", "prepTime"])
    return quality.duration_outliers(records, limit_minutes)


def entity_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each HTML character reference appears per raw text field."""
    return quality.entity_usage(feed(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def json_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that are not valid JSON objects."""
    return feed_checks.json_parse_failures(_lines(spark, data_dir))


def unknown_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON keys the fixed recipe schema does not know."""
    return feed_checks.unknown_json_keys(_lines(spark, data_dir))


def json_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe fields delivered as a number, object, array or boolean."""
    return feed_checks.json_type_mismatches(_lines(spark, data_dir))


def quarantine_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file, the lines the ingest quarantines."""
    return feed_checks.quarantine_rate_by_file(_lines(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why delivered lines are quarantined, per file and reason."""
    return feed_checks.quarantine_reasons(_lines(spark, data_dir))
