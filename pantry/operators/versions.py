"""Recipe versions: a recipe (keyed by its exact url) is re-sent when it changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions import is_blank_url, norm_url
from pantry.operators.sequencing import number_within_key

# Cleaned fields compared between versions, in ascending name order.
COMPARED_FIELDS = (
    "cookTime",
    "datePublished",
    "description",
    "image",
    "ingredients",
    "name",
    "prepTime",
    "recipeYield",
)


def keyed(feed: DataFrame) -> DataFrame:
    """Rows whose url identifies a recipe (not NULL, empty or only spaces)."""
    return feed.where(~is_blank_url("url"))


def recipe_change_counts(feed: DataFrame) -> DataFrame:
    """Distinct versions per url and the span of their arrivals.

    The distinct count is planned as a two-level aggregation on
    (url, record_id) then url; both levels combine map side.
    """
    return keyed(feed).groupBy("url").agg(
        F.countDistinct("record_id").alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def top_changed_recipes(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k urls with the most versions; ties by url in code point order.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by a merge of
    k rows per task; the rank is then numbered over those k rows only.
    """
    top = recipe_change_counts(feed).orderBy(F.desc("versions"), F.asc("url")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("versions"), F.asc("url")))
    return top.select(rank.alias("rank"), "url", "versions")


def url_variant_groups(feed: DataFrame) -> DataFrame:
    """Normalised urls written in two or more different ways."""
    rows = keyed(feed).withColumn("norm_url", norm_url("url"))
    groups = rows.groupBy("norm_url").agg(
        F.array_sort(F.collect_set("url")).alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return groups.where(F.size("spellings") >= 2)


def same_name_recipes(cleaned: DataFrame, drop_null_names: bool = True) -> DataFrame:
    """Cleaned names used by two or more distinct urls.

    A caller that has already removed rows whose name cleans to NULL (for
    example with ``cleans_to_null`` on the raw name, before decoding) passes
    ``drop_null_names=False``; a filter on the decoded name would otherwise
    make Spark decode the names twice.
    """
    rows = keyed(cleaned)
    if drop_null_names:
        rows = rows.where(F.col("name").isNotNull())
    out = rows.groupBy("name").agg(
        F.countDistinct("url").alias("urls"), F.count(F.lit(1)).alias("rows")
    )
    return out.where(F.col("urls") >= 2)


def numbered_versions(cleaned: DataFrame) -> DataFrame:
    """Distinct records of each url with their 1-based version number.

    Versions are ordered by arrival time, then record_id.
    """
    records = keyed(cleaned).distinct()
    return number_within_key(records, "url", ["arrived_at", "record_id"])


def change_history(numbered: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the next one arrives."""
    following = numbered.select(
        "url", (F.col("version") - 1).alias("version"), F.col("arrived_at").alias("valid_to")
    )
    return numbered.join(following, ["url", "version"], "left").select(
        "url",
        "version",
        "record_id",
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "name",
        "totalCookTime",
    )


def changed_fields(numbered: DataFrame) -> DataFrame:
    """For each version after the first, the cleaned fields that changed.

    NULL equals NULL and differs from any value; names are listed ascending.
    """
    previous = numbered.select(
        "url",
        (F.col("version") + 1).alias("version"),
        *[F.col(c).alias(f"prev_{c}") for c in COMPARED_FIELDS],
    )
    pairs = numbered.join(previous, ["url", "version"])
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in COMPARED_FIELDS]
    return pairs.select(
        "url", "version", "record_id", F.array_compact(F.array(*flags)).alias("changed")
    )
