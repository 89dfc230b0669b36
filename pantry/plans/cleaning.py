"""Cleaning jobs over the parsed recipe feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions import clean_text, decode_html_entities, duration_minutes, published_date
from pantry.functions.text import clean_text_once, may_contain_after_cleaning
from pantry.operators import cleaning, difficulty, validation
from pantry.plans.sql_restatements import date_sql, label_sql, minutes_sql
from pantry.schema import CLEANED_FIELDS, TEXT_FIELDS
from pantry.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2022, 1, 1)

DURATION_MINUTES_SQL = f"""
SELECT record_id, cookTime, prepTime, cookTime + prepTime AS totalCookTime FROM (
  SELECT DISTINCT record_id, {minutes_sql('cookTime')} AS cookTime,
         {minutes_sql('prepTime')} AS prepTime FROM recipe_feed) d
"""

PUBLISHED_DATE_SQL = f"""
SELECT DISTINCT record_id, {date_sql('datePublished')} AS datePublished FROM recipe_feed
"""

CORRUPT_RECORDS_SQL = "SELECT record_id, source_file, line_no, arrived_at FROM recipe_feed WHERE " + (
    " AND ".join(f"coalesce({c}, '') = ''" for c in (
        "cookTime", "datePublished", "description", "image", "ingredients",
        "name", "prepTime", "recipeYield", "url"))
)

DIFFICULTY_LABEL_SQL = f"""
SELECT record_id, totalCookTime, {label_sql('totalCookTime')} AS difficulty
FROM ({DURATION_MINUTES_SQL}) m
"""


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipe_feed")


def distinct_records(raw: DataFrame, columns) -> DataFrame:
    """One row per record_id, keeping only ``columns``.

    Rows that share a record_id are exact copies, so a plain ``distinct`` of
    the projection keeps one row per record.  It is a hash aggregation whose
    map-side partial collapses copies before the shuffle, however many there
    are.  The projection comes first so only the needed columns are shuffled.
    """
    return raw.select("record_id", *columns).distinct()


def cleaned_feed(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every recipe_feed row cleaned, with its provenance columns kept."""
    return cleaning.clean_recipes(feed(spark, data_dir), run_date)


def clean_recipes(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """All feed rows in the cleaned recipe schema, keyed by record_id."""
    return cleaned_feed(spark, data_dir, run_date).select("record_id", *CLEANED_FIELDS)


def duration_minutes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook, prep and total minutes per record."""
    rec = distinct_records(feed(spark, data_dir), ["cookTime", "prepTime"])
    return rec.select(
        "record_id",
        duration_minutes("cookTime").alias("cookTime"),
        duration_minutes("prepTime").alias("prepTime"),
    ).withColumn("totalCookTime", F.col("cookTime") + F.col("prepTime"))


def published_date_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed publication date per record."""
    rec = distinct_records(feed(spark, data_dir), ["datePublished"])
    return rec.select("record_id", published_date("datePublished").alias("datePublished"))


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cleaned free-text fields per record."""
    rec = distinct_records(feed(spark, data_dir), TEXT_FIELDS)
    return rec.select("record_id", *[clean_text(c).alias(c) for c in TEXT_FIELDS])


def decode_page_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web page markup with every HTML character reference decoded once."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", decode_html_entities(F.col("html")).alias("html"))


def corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with no recipe data at all, the rows ingest quarantines."""
    return validation.corrupt_rows(feed(spark, data_dir)).select(
        "record_id", "source_file", "line_no", "arrived_at"
    )


VALID_RECORDS_SQL = "SELECT record_id, source_file, line_no, arrived_at FROM recipe_feed WHERE NOT (" + (
    " AND ".join(f"coalesce({c}, '') = ''" for c in (
        "cookTime", "datePublished", "description", "image", "ingredients",
        "name", "prepTime", "recipeYield", "url"))
) + ")"


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with some recipe data: the rows ingest validates."""
    return validation.valid_rows(feed(spark, data_dir)).select(
        "record_id", "source_file", "line_no", "arrived_at"
    )


def ingredient_filter(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    """Cleaned rows containing the term with a non-zero total time.

    The zero-time test and a JVM test that drops rows which cannot contain
    the term run on the raw columns first; the remaining ingredients are
    decoded once and matched exactly.
    """
    raw = feed(spark, data_dir).select("record_id", "ingredients", "cookTime", "prepTime")
    total = duration_minutes("cookTime") + duration_minutes("prepTime")
    timed = raw.withColumn("totalCookTime", total).where(
        (F.col("totalCookTime") != 0) & may_contain_after_cleaning("ingredients", term)
    )
    rows = timed.select(
        "record_id", clean_text_once("ingredients").alias("ingredients"), "totalCookTime"
    )
    return difficulty.ingredient_filter(rows, term)


def difficulty_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty label of every record by its total time."""
    return duration_minutes_table(spark, data_dir).select(
        "record_id",
        "totalCookTime",
        difficulty.difficulty_label("totalCookTime").alias("difficulty"),
    )
