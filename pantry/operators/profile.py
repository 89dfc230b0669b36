"""Dataset statistics over cleaned recipes.

All of these are single-scan aggregations whose partial results combine map
side, so they cost one pass over the data and a tiny shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.difficulty import contains_term



def _zero():
    return F.col("totalCookTime") == 0


def _pct(part, whole, places: int = 2):
    return F.round(F.try_divide(part * 100.0, whole), places)


def zero_time_share(cleaned: DataFrame) -> DataFrame:
    out = cleaned.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_zero()).alias("zero_time_rows")
    )
    return out.withColumn("zero_time_pct", _pct(F.col("zero_time_rows"), F.col("rows")))


def ingredient_share(cleaned: DataFrame, term: str = "beef") -> DataFrame:
    out = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(contains_term(term), F.lit(False))).alias("term_rows"),
    )
    return out.withColumn("term_pct", _pct(F.col("term_rows"), F.col("rows")))


def mean_prep_cook_time(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(
        F.round(F.avg("prepTime"), 1).alias("mean_prep_minutes"),
        F.round(F.avg("cookTime"), 1).alias("mean_cook_minutes"),
    )


def recipes_per_year(cleaned: DataFrame) -> DataFrame:
    dated = cleaned.where(F.col("datePublished").isNotNull())
    return dated.groupBy(F.year("datePublished").alias("year")).agg(
        F.count(F.lit(1)).alias("recipes")
    )


def recipes_per_month(cleaned: DataFrame) -> DataFrame:
    dated = cleaned.where(F.col("datePublished").isNotNull())
    return dated.groupBy(
        F.year("datePublished").alias("year"), F.month("datePublished").alias("month")
    ).agg(F.count(F.lit(1)).alias("recipes"))


def _peak(year, count):
    """(year with the most rows, ties to the earlier year; its row count)."""
    order = F.when(year.isNotNull(), F.struct(count, -year))
    return F.max_by(year, order), F.max_by(count, order)


def publication_trend(cleaned: DataFrame) -> DataFrame:
    """Recipes per year, the change from the year before, and the peak year.

    The feed is scanned once; the per-year table has one row per distinct
    year, so ordering it in one window partition is cheap whatever the size
    of the feed.
    """
    per_year = recipes_per_year(cleaned)
    by_year = Window.orderBy("year")
    everything = Window.partitionBy()
    before = F.lag("year").over(by_year)
    previous = F.when(before == F.col("year") - 1, F.lag("recipes").over(by_year)).otherwise(F.lit(0))
    peak_year, _ = _peak(F.col("year"), F.col("recipes"))
    trend = per_year.select(
        "year",
        "recipes",
        previous.cast("long").alias("previous_year_recipes"),
        (F.col("year") == peak_year.over(everything)).alias("is_peak"),
    )
    return trend.select(
        "year",
        "recipes",
        "previous_year_recipes",
        (F.col("recipes") - F.col("previous_year_recipes")).alias("change"),
        "is_peak",
    )


def zero_time_share_by_year(cleaned: DataFrame) -> DataFrame:
    out = cleaned.groupBy(F.year("datePublished").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_zero()).alias("zero_time_rows")
    )
    return out.withColumn("zero_time_pct", _pct(F.col("zero_time_rows"), F.col("rows")))


def profile_parts(cleaned: DataFrame, term: str = "beef", counted=None) -> DataFrame:
    """Counts and sums per publication year, from which :func:`profile_of` makes the published statistics.

    Parts of several sets of rows can be put together with a union.
    """
    keep = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    return cleaned.groupBy(F.year("datePublished").alias("year")).agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(keep).alias("n"),
        F.count_if(keep & _zero()).alias("zero"),
        F.count_if(keep & F.coalesce(contains_term(term), F.lit(False))).alias("term"),
        F.sum(F.when(keep, F.col("prepTime"))).alias("prep"),
        F.sum(F.when(keep, F.col("cookTime"))).alias("cook"),
    )


def profile_of(by_year: DataFrame) -> DataFrame:
    """One row of statistics from parts that have one row per publication year."""
    peak_year, peak_rows = _peak(F.col("year"), F.col("n"))
    total = F.sum("n")
    return by_year.agg(
        F.coalesce(F.sum("all"), F.lit(0)).alias("rows"),
        _pct(F.sum("zero"), total).alias("zero_time_pct"),
        _pct(F.sum("term"), total).alias("term_pct"),
        peak_year.alias("peak_year"),
        peak_rows.alias("peak_year_recipes"),
        F.round(F.try_divide(F.sum("prep"), total), 1).alias("mean_prep_minutes"),
        F.round(F.try_divide(F.sum("cook"), total), 1).alias("mean_cook_minutes"),
    )


def dataset_profile(cleaned: DataFrame, term: str = "beef", counted=None) -> DataFrame:
    """The published statistics in one scan: a per-year partial aggregate
    (one row per publication year) folded into a single row.

    ``rows`` counts every input row.  The shares, the peak year and the means
    are over the rows where ``counted`` is true (all rows when it is None),
    for example only the rows the ingest validates.
    """
    return profile_of(profile_parts(cleaned, term, counted))


def approx_distinct_recipes(cleaned: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct urls per publication year.

    Each year keeps one HyperLogLog sketch (2^16 buckets, a few tens of KB)
    that merges map side.  The sketch counts exactly while it is small, and
    its relative error at full size is about 0.4%.
    """
    rows = cleaned.where(F.col("datePublished").isNotNull() & F.col("url").isNotNull())
    return rows.groupBy(F.year("datePublished").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)).alias("distinct_recipes")
    )
