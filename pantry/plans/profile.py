"""Published dataset statistics over the cleaned recipe feed."""

from pyspark.sql import DataFrame, SparkSession

from pantry.operators import profile
from pantry.plans.cleaning import cleaned_feed
from pantry.plans.sql_restatements import TIMED_FEED_SQL, half_up_sql

ZERO_TIME_SHARE_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE total = 0) AS zero_time_rows,
       {half_up_sql("100.0 * count(*) FILTER (WHERE total = 0) / count(*)", 2)} AS zero_time_pct
FROM ({TIMED_FEED_SQL}) t
"""

MEAN_PREP_COOK_TIME_SQL = f"""
SELECT {half_up_sql("avg(prep)", 1)} AS mean_prep_minutes,
       {half_up_sql("avg(cook)", 1)} AS mean_cook_minutes
FROM ({TIMED_FEED_SQL}) t
"""

RECIPES_PER_YEAR_SQL = f"""
SELECT CAST(year(published) AS INTEGER) AS year, count(*) AS recipes
FROM ({TIMED_FEED_SQL}) t WHERE published IS NOT NULL GROUP BY 1
"""

RECIPES_PER_MONTH_SQL = f"""
SELECT CAST(year(published) AS INTEGER) AS year, CAST(month(published) AS INTEGER) AS month,
       count(*) AS recipes
FROM ({TIMED_FEED_SQL}) t WHERE published IS NOT NULL GROUP BY 1, 2
"""

PUBLICATION_TREND_SQL = f"""
WITH y AS ({RECIPES_PER_YEAR_SQL}),
peak AS (SELECT year FROM y ORDER BY recipes DESC, year ASC LIMIT 1)
SELECT y.year, y.recipes, CAST(coalesce(p.recipes, 0) AS BIGINT) AS previous_year_recipes,
       y.recipes - coalesce(p.recipes, 0) AS change, y.year = (SELECT year FROM peak) AS is_peak
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""

ZERO_TIME_SHARE_BY_YEAR_SQL = f"""
SELECT CAST(year(published) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE total = 0) AS zero_time_rows,
       {half_up_sql("100.0 * count(*) FILTER (WHERE total = 0) / count(*)", 2)} AS zero_time_pct
FROM ({TIMED_FEED_SQL}) t GROUP BY 1
"""


def zero_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with a total cooking time of zero."""
    return profile.zero_time_share(cleaned_feed(spark, data_dir))


def ingredient_share(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    """Share of rows whose ingredients contain the term."""
    return profile.ingredient_share(cleaned_feed(spark, data_dir), term)


def recipes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.recipes_per_year(cleaned_feed(spark, data_dir))


def recipes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.recipes_per_month(cleaned_feed(spark, data_dir))


def mean_prep_cook_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.mean_prep_cook_time(cleaned_feed(spark, data_dir))


def publication_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.publication_trend(cleaned_feed(spark, data_dir))


def zero_time_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.zero_time_share_by_year(cleaned_feed(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    return profile.dataset_profile(cleaned_feed(spark, data_dir), term)


def approx_distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_recipes(cleaned_feed(spark, data_dir))
