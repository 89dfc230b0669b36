"""Difficulty reports over cleaned recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.text import may_contain_after_cleaning
from pantry.functions.times import wall_clock_literal
from pantry.operators.cleaning import clean_recipes
from pantry.operators import difficulty, terms
from pantry.plans.cleaning import DEFAULT_RUN_DATE, cleaned_feed
from pantry.plans.sql_restatements import TIMED_FEED_SQL, half_up_sql, label_sql
from pantry.sources import recipe_tables
from pantry.sources.storage import new_work_dir
from pantry.sources.tables import read_table

RECORD_ID = T.StructField("record_id", T.LongType(), True)

MEAN_TIMES_BY_DIFFICULTY_SQL = f"""
SELECT {label_sql('total')} AS difficulty, count(*) AS recipes,
       {half_up_sql('avg(prep)', 2)} AS mean_prep_minutes,
       {half_up_sql('avg(cook)', 2)} AS mean_cook_minutes
FROM ({TIMED_FEED_SQL}) t WHERE total <> 0 GROUP BY 1
"""

TOTAL_TIME_HISTOGRAM_SQL = f"""
SELECT CAST(floor(total / 15.0) * 15.0 AS DOUBLE) AS bucket_start, count(*) AS recipes
FROM ({TIMED_FEED_SQL}) t GROUP BY 1
"""


def report_from_validated_table(
    spark: SparkSession, validated_path: str, csv_path: str, term: str = "beef"
) -> DataFrame:
    """Report stage: read every run date of the validated table, write the CSV.

    Returns the CSV read back, so callers see exactly what was exported.
    """
    validated = recipe_tables.read_recipe_table(spark, validated_path)
    report = difficulty.difficulty_report(validated, term)
    recipe_tables.write_csv_report(report, csv_path)
    return recipe_tables.read_csv_report(spark, csv_path)


def difficulty_report(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    """The ingredient difficulty report, through the validated table to CSV.

    The cleaned feed is appended to a validated table partitioned by run date,
    the report is computed from that table across all partitions, and the CSV
    export is read back.
    """
    work = new_work_dir(spark, "difficulty-report")
    validated = f"{work}/validated"
    rows = cleaned_feed(spark, data_dir, DEFAULT_RUN_DATE)
    recipe_tables.write_recipe_rows(rows, validated, batch_id=0, extra_fields=[RECORD_ID])
    return report_from_validated_table(spark, validated, f"{work}/report.csv", term)


RELOAD_CUT = "2020-07-01"


def validated_table_reload(
    spark: SparkSession, data_dir: str, run_dates=("2020-07-01", "2022-01-01")
) -> DataFrame:
    """Append the cleaned feed to a validated table in two runs, read it back.

    Rows that arrived before the first run date are written under that run
    date, the rest under 2022-01-01.  The table is then read with its declared
    schema, keeping only ``run_dates``; only those partitions are listed.
    """
    path = f"{new_work_dir(spark, 'validated-reload')}/validated"
    raw = cleaned_feed(spark, data_dir).drop("executionDate")
    early = F.col("arrived_at") < wall_clock_literal(RELOAD_CUT)
    for batch_id, (rows, run_date) in enumerate(
        [(raw.where(early), "2020-07-01"), (raw.where(~early), "2022-01-01")]
    ):
        stamped = rows.withColumn("executionDate", F.lit(run_date).cast("date"))
        recipe_tables.write_recipe_rows(stamped, path, batch_id, extra_fields=[RECORD_ID])
    table = recipe_tables.read_recipe_table(spark, path, run_dates, extra_fields=[RECORD_ID])
    return table.select("record_id", "executionDate", "totalCookTime", "ingredients")


def term_candidates(spark: SparkSession, data_dir: str, term: str) -> DataFrame:
    """Cleaned feed rows that may contain ``term``.

    Rows that surely do not contain the term after cleaning are dropped on
    the JVM first, so only the rest have their text decoded.
    """
    raw = read_table(spark, data_dir, "recipe_feed")
    return clean_recipes(raw.where(may_contain_after_cleaning("ingredients", term)), DEFAULT_RUN_DATE)


def difficulty_report_by_month(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    """The report per calendar month of arrival."""
    rows = term_candidates(spark, data_dir, term)
    month = F.trunc(F.to_date("arrived_at"), "month").alias("arrival_month")
    return difficulty.difficulty_report_by(rows, [month], term)


def difficulty_report_by_year(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    """The report per publication year; rows without a date are left out."""
    rows = term_candidates(spark, data_dir, term).where(F.col("datePublished").isNotNull())
    return difficulty.difficulty_report_by(rows, [F.year("datePublished").alias("year")], term)


def mean_times_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return difficulty.mean_times_by_difficulty(cleaned_feed(spark, data_dir))


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return difficulty.approx_time_quantiles(cleaned_feed(spark, data_dir))


def total_time_histogram(spark: SparkSession, data_dir: str, width: float = 15.0) -> DataFrame:
    return difficulty.total_time_histogram(cleaned_feed(spark, data_dir), width)


def report_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """The difficulty report for every requested ingredient term in one scan."""
    search_terms = read_table(spark, data_dir, "search_terms")
    return terms.report_per_term(cleaned_feed(spark, data_dir), search_terms)


def term_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matching each requested term, and their share of all rows."""
    search_terms = read_table(spark, data_dir, "search_terms")
    return terms.term_match_counts(cleaned_feed(spark, data_dir), search_terms)


def term_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's recipes that contain each requested term."""
    search_terms = read_table(spark, data_dir, "search_terms")
    return terms.term_share_by_year(cleaned_feed(spark, data_dir), search_terms)
