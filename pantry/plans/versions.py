"""Jobs over recipe versions, current state and recipe identity."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions import is_blank_url, norm_url
from pantry.functions.text import cleans_to_null
from pantry.functions.times import wall_clock_literal
from pantry.operators import (
    cleaning, components, current, difficulty, difficulty_history, model, similarity, versions, word_index
)
from pantry.operators.quality import BLANK_PATTERN
from pantry.operators.sequencing import number_within_key
from pantry.plans.cleaning import DEFAULT_RUN_DATE, cleaned_feed, feed
from pantry.sources.state_table import CurrentStateTable
from pantry.sources.storage import new_work_dir
from pantry.sources.tables import read_table

# Arrival time that splits the archive into the delivered history and the
# later deliveries that extend it.
DEFAULT_CUT = dt.datetime(2020, 7, 1)

RECIPE_CHANGE_COUNTS_SQL = """
SELECT url, count(DISTINCT record_id) AS versions, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at
FROM recipe_feed WHERE url IS NOT NULL AND trim(url, ' ') <> '' GROUP BY 1
"""

TOP_CHANGED_RECIPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY versions DESC, url ASC) AS INTEGER) AS rank, url, versions
FROM ({RECIPE_CHANGE_COUNTS_SQL}) c ORDER BY versions DESC, url ASC LIMIT 10
"""

URL_VARIANT_GROUPS_SQL = """
SELECT norm_url, list_sort(list(DISTINCT url)) AS spellings, count(*) AS rows FROM (
  SELECT url, regexp_replace(lower(trim(url, ' ')), '/$', '') AS norm_url FROM recipe_feed
  WHERE url IS NOT NULL AND trim(url, ' ') <> '') u
GROUP BY 1 HAVING count(DISTINCT url) >= 2
"""


def recipe_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per url and the span of their arrivals."""
    return versions.recipe_change_counts(feed(spark, data_dir))


def top_changed_recipes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most often re-delivered recipes."""
    return versions.top_changed_recipes(feed(spark, data_dir), k)


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe urls spelled in several ways."""
    return versions.url_variant_groups(feed(spark, data_dir))


def same_name_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names shared by several recipe urls."""
    # Rows whose name cleans to NULL are dropped before any text is decoded.
    named = feed(spark, data_dir).where(~cleans_to_null("name"))
    cleaned = cleaning.clean_recipes(named, DEFAULT_RUN_DATE)
    return versions.same_name_recipes(cleaned, drop_null_names=False)


def _history_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("url", "record_id", "arrived_at", "name", "totalCookTime")


def extend_history(history: DataFrame, new_cleaned: DataFrame) -> DataFrame:
    """History after adding newly delivered records.

    Only urls that receive new records are renumbered; the rows of every
    other url are carried over unchanged.
    """
    known = history.select("record_id")
    fresh = (
        versions.keyed(_history_rows(new_cleaned))
        .distinct()
        .join(known, "record_id", "left_anti")
    )
    touched = fresh.select("url").distinct()
    old = history.join(touched, "url", "left_semi").select(
        "url", "record_id", F.col("valid_from").alias("arrived_at"), "name", "totalCookTime"
    )
    renumbered = versions.change_history(
        number_within_key(old.unionByName(fresh), "url", ["arrived_at", "record_id"])
    )
    return history.join(touched, "url", "left_anti").unionByName(renumbered)


def recipe_change_history(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Versioned recipe history, written as a table and extended by later deliveries.

    Records that arrived before ``cut`` build the first history table; the
    later records extend it into a second snapshot, which is returned.
    """
    work = new_work_dir(spark, "recipe-history")
    cleaned = cleaned_feed(spark, data_dir)
    early = F.col("arrived_at") < wall_clock_literal(cut)
    first = versions.change_history(versions.numbered_versions(cleaned.where(early)))
    first.write.mode("overwrite").parquet(f"{work}/v=1")
    stored = spark.read.schema(first.schema).parquet(f"{work}/v=1")
    extended = extend_history(stored, cleaned.where(~early))
    extended.write.mode("overwrite").parquet(f"{work}/v=2")
    return spark.read.schema(first.schema).parquet(f"{work}/v=2")


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new version of a recipe, the cleaned fields that changed."""
    return versions.changed_fields(versions.numbered_versions(cleaned_feed(spark, data_dir)))


def recipe_current_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Merge the feed into a persistent current-state table in two deliveries."""
    table = CurrentStateTable(spark, new_work_dir(spark, "recipe-current"))
    cleaned = cleaned_feed(spark, data_dir)
    early = F.col("arrived_at") < wall_clock_literal(cut)
    table.merge(cleaned.where(early))
    table.merge(cleaned.where(~early))
    return table.read()


def report_current_recipes(spark: SparkSession, data_dir: str, term: str = "beef") -> DataFrame:
    """Difficulty report over the latest version of each recipe."""
    state = current.current_state(cleaned_feed(spark, data_dir))
    return difficulty.difficulty_report(state, term, with_counts=True)


def near_duplicate_recipes(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current recipes with nearly the same ingredient lists."""
    state = current.current_state(cleaned_feed(spark, data_dir))
    return similarity.near_duplicate_recipes(state, threshold)


def recipe_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records grouped by shared normalised url or image, transitively."""
    records = feed(spark, data_dir).select("record_id", "url", "image").distinct()
    keys = {
        "url": F.when(~is_blank_url("url") & ~F.col("url").rlike(BLANK_PATTERN), norm_url("url")),
        "image": F.when(~F.col("image").rlike(BLANK_PATTERN) & (F.col("image") != ""), F.col("image")),
    }
    memberships = components.linked_memberships(records, keys)
    edges = components.star_edges(memberships)
    return components.connected_components(records.select("record_id"), edges)


def zero_time_difficulty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted difficulty for recipes whose cooking times are missing.

    The model is trained on the distinct records with a known total time and
    applied to the distinct records whose total is 0.
    """
    columns = ["record_id", "url", "name", "ingredients", "recipeYield", "totalCookTime"]
    records = cleaned_feed(spark, data_dir).select(*columns).distinct()
    known = records.where(F.col("totalCookTime") != 0)
    missing = records.where(F.col("totalCookTime") == 0).select("record_id", "url", "name", "ingredients", "recipeYield")
    fitted = model.fit_difficulty_model(known)
    return model.predict_difficulty(fitted, missing).select(
        "record_id", "url", "name", "predicted_difficulty", "confidence"
    )


def difficulty_model_evaluation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every recipe card with a known time, and the difficulty that its text suggests.

    No card is judged by a model that saw it or another card of the same url.
    Both the predictions and the shares of right ones, with what always giving
    the commonest label would reach, are written under ``path``.
    """
    cards = cleaning.clean_recipes(read_table(spark, data_dir, "recipe_cards"), DEFAULT_RUN_DATE)
    key = F.when(~is_blank_url("url") & ~F.col("url").rlike(BLANK_PATTERN), F.concat(F.lit("url:"), "url"))
    known = cards.where(F.col("totalCookTime") != 0).select(
        "card_id", "totalCookTime", "name", "ingredients", "recipeYield", "description",
        F.coalesce(key, F.concat(F.lit("card:"), F.col("card_id").cast("string"))).alias("key"),
    )
    path = path or new_work_dir(spark, "difficulty-model")
    model.write_evaluation(known, "key", path)
    return spark.read.parquet(f"{path}/predictions").select("card_id", "difficulty", "predicted")


def difficulty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recipes move between difficulty levels when they are changed."""
    return difficulty_history.difficulty_transitions(cleaned_feed(spark, data_dir))


def recipe_catalogue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available recipes and their mean time per difficulty at the end of every month."""
    return difficulty_history.catalogue_by_month(cleaned_feed(spark, data_dir))


def ingredient_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index over the ingredients of all current recipes; return it."""
    path = f"{new_work_dir(spark, 'ingredient-index')}/words"
    word_index.write_word_index(word_index.ingredient_words(current.current_state(cleaned_feed(spark, data_dir))), path)
    return word_index.read_word_index(spark, path)
