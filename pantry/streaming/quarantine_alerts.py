"""Quarantine share per delivered file, kept up to date while lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators.feed_checks import quarantine_rate_by_file
from pantry.streaming.feed_streams import run_to_end

ALERT_SCHEMA = "source_file string, lines long, quarantined long, quarantined_pct double, alert boolean, batch_id long"


def _write_updates(batch: DataFrame, batch_id: int, table: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(table)


def run_quarantine_alerts(stream: DataFrame, table: str, checkpoint: str, limit_pct: float = 10.0) -> None:
    """Add to ``table``, after every micro-batch, a new row for each file whose lines it held.

    ``stream`` holds source_file and line.  ``alert`` is set where more than
    ``limit_pct`` percent of a file's lines so far are quarantined.  The counts
    of every file stay in the checkpoint: some dozens of bytes each.
    """
    alert = F.col("quarantined") * 100.0 > F.col("lines") * F.lit(float(limit_pct))
    counts = quarantine_rate_by_file(stream).withColumn("alert", alert)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(lambda b, n: _write_updates(b, n, table)), checkpoint)


def read_quarantine_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of each file."""
    rows = spark.read.schema(ALERT_SCHEMA).parquet(table)
    columns = ("source_file", "lines", "quarantined", "quarantined_pct", "alert")
    latest = F.max_by(F.struct(*columns), "batch_id").alias("latest")
    return rows.groupBy("source_file").agg(latest).select("latest.*")
