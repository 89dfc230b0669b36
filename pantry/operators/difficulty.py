"""Difficulty labels and the ingredient difficulty report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.schema import EASY_BELOW, HARD_ABOVE


def difficulty_label(total: Column | str = "totalCookTime") -> Column:
    """'easy' below 30 minutes, 'medium' from 30 to 60 inclusive, 'hard' above."""
    total = F.col(total) if isinstance(total, str) else total
    return (
        F.when(total < EASY_BELOW, "easy")
        .when(total <= HARD_ABOVE, "medium")
        .when(total > HARD_ABOVE, "hard")
    )


def contains_term(term: str | Column, ingredients: str = "ingredients") -> Column:
    """Literal, case-insensitive substring match of a term in cleaned ingredients.

    The term is lower-cased but not trimmed; an empty term matches every
    non-NULL value and NULL ingredients never match.
    """
    term = F.lit(term) if isinstance(term, str) else term
    return F.col(ingredients).contains(F.lower(term))


def ingredient_filter(cleaned: DataFrame, term: str = "beef") -> DataFrame:
    """Cleaned rows whose ingredients contain ``term`` and whose total is not 0."""
    return cleaned.where(contains_term(term) & (F.col("totalCookTime") != 0))


def labelled(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("difficulty", difficulty_label("totalCookTime"))


def _report_aggs(with_counts: bool):
    aggs = [F.round(F.avg("totalCookTime"), 2).alias("avg_total_cooking_time")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("recipes"))
    return aggs


def difficulty_report(
    cleaned: DataFrame, term: str = "beef", with_counts: bool = False
) -> DataFrame:
    """Average total cooking time per difficulty for recipes containing ``term``.

    Rows with a total of 0 are left out.  The average is rounded half-up to
    two places; a label with no kept row is absent.  Rows are ordered by the
    average, descending, which gives hard, medium, easy.  The aggregation has
    at most three keys, so each task sends at most three partial rows to the
    shuffle whatever the data size or key skew.
    """
    kept = labelled(ingredient_filter(cleaned, term))
    return (
        kept.groupBy("difficulty")
        .agg(*_report_aggs(with_counts))
        .orderBy(F.desc("avg_total_cooking_time"))
    )


def difficulty_report_by(
    cleaned: DataFrame, keys: list[Column], term: str = "beef"
) -> DataFrame:
    """The difficulty report split by extra grouping keys, with row counts."""
    kept = labelled(ingredient_filter(cleaned, term))
    return kept.groupBy(*keys, "difficulty").agg(*_report_aggs(True))


def mean_times_by_difficulty(cleaned: DataFrame) -> DataFrame:
    """Mean prep and cook minutes per label over rows with a known time."""
    known = labelled(cleaned.where(F.col("totalCookTime") != 0))
    return known.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.round(F.avg("prepTime"), 2).alias("mean_prep_minutes"),
        F.round(F.avg("cookTime"), 2).alias("mean_cook_minutes"),
    )


def approx_time_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total time per label.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per label
    and returns values from the data; with the default accuracy its rank error
    is at most n / 10000.
    """
    known = labelled(cleaned.where(F.col("totalCookTime") != 0))
    q = F.percentile_approx("totalCookTime", [0.5, 0.9], accuracy)
    return (
        known.groupBy("difficulty")
        .agg(F.count(F.lit(1)).alias("recipes"), q.alias("q"))
        .select(
            "difficulty",
            "recipes",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )


def total_time_histogram(cleaned: DataFrame, width: float = 15.0) -> DataFrame:
    """Row counts in fixed-width buckets of total time; bucket_start is a double."""
    start = (F.floor(F.col("totalCookTime") / F.lit(float(width))) * F.lit(float(width)))
    return cleaned.groupBy(start.cast("double").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("recipes")
    )
