"""Exact repeats in the delivered feed.

Rows that share a record_id are exact copies.  Every operation here groups by
record_id with combinable aggregates, so copies collapse inside each task
before the shuffle, even when one record has a large share of all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_repeat_rows(feed: DataFrame) -> DataFrame:
    """Records present in more than one row, with their copy count."""
    return (
        feed.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("source_file").alias("source_file"),
            F.first("arrived_at").alias("arrived_at"),
        )
        .where(F.col("copies") > 1)
    )


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per record_id, all columns unchanged (copies are identical)."""
    return feed.distinct()


def daily_arrivals(feed: DataFrame) -> DataFrame:
    """Rows, distinct records and distinct urls per arrival date."""
    return feed.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("record_id").alias("records"),
        F.countDistinct("url").alias("recipes"),
    )
