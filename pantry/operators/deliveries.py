"""The landing manifest: deliveries of files and what actually arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest(col):
    return F.max_by(col, F.struct("delivered_at", "file_id"))


def _earliest(col):
    return F.min_by(col, F.struct("delivered_at", "file_id"))


def ingest_file_reconciliation(
    deliveries: DataFrame, parsed: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Declared against observed line counts for every delivered file.

    Observed lines come from the parsed feed for 'parsed' files and from the
    raw lines for 'raw' files.  Both sides are first reduced to one count per
    file, so the joins are between small per-file tables and a file holding a
    large share of all rows costs no more than any other.
    """
    files = deliveries.groupBy("source_file").agg(
        _latest("feed").alias("feed"),
        F.count(F.lit(1)).alias("deliveries"),
        _latest("lines_declared").alias("lines_declared"),
    )
    parsed_counts = parsed.groupBy("source_file").agg(F.count(F.lit(1)).alias("parsed_lines"))
    raw_counts = raw_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_lines"))
    joined = files.join(parsed_counts, "source_file", "left").join(raw_counts, "source_file", "left")
    observed = F.coalesce(
        F.when(F.col("feed") == "parsed", F.col("parsed_lines"))
        .when(F.col("feed") == "raw", F.col("raw_lines")),
        F.lit(0),
    ).cast("long")
    return joined.select(
        "source_file",
        "feed",
        "deliveries",
        "lines_declared",
        observed.alias("lines_observed"),
        (F.col("lines_declared") == observed).alias("matches"),
    )


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Files whose first delivery landed after the date of their folder."""
    first = deliveries.groupBy("source_file").agg(
        _earliest("folder_date").alias("folder_date"),
        _earliest("delivered_at").alias("first_delivered_at"),
    )
    lag = F.datediff(F.to_date("first_delivered_at"), F.col("folder_date"))
    return first.select("source_file", "folder_date", "first_delivered_at", lag.alias("lag_days")).where(
        F.col("lag_days") > 0
    )


def redelivered_files(deliveries: DataFrame) -> DataFrame:
    """Files delivered two or more times."""
    return (
        deliveries.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
