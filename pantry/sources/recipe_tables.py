"""The validated and quarantine recipe tables, and the CSV report.

Both recipe tables are Parquet, partitioned by ``executionDate`` (the run
date) and then by ``batch_id`` (the write that produced the rows).  Each write
replaces only its own ``batch_id`` partition (dynamic partition overwrite), so
repeating a write, for example when a streaming micro-batch is replayed after
a failure, never duplicates rows.  Readers always declare the schema: an empty
quarantine table is the normal case and must read as zero rows, not fail.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.schema import CLEANED_SCHEMA, REPORT_SCHEMA
from pantry.sources.storage import path_exists

CORRUPT_RECORD = "_corrupt_record"
BATCH_ID = "batch_id"

STORED_FIELDS = [f for f in CLEANED_SCHEMA.fields if f.name != "executionDate"] + [
    T.StructField(CORRUPT_RECORD, T.StringType(), True)
]
PARTITION_FIELDS = [
    T.StructField("executionDate", T.DateType(), True),
    T.StructField(BATCH_ID, T.LongType(), True),
]


def table_schema(extra_fields=()) -> T.StructType:
    return T.StructType(list(extra_fields) + STORED_FIELDS + PARTITION_FIELDS)


def write_recipe_rows(rows: DataFrame, path: str, batch_id: int, extra_fields=()) -> None:
    """Write rows as one idempotent batch of a recipe table."""
    fields = list(extra_fields) + STORED_FIELDS
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in rows.columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in fields
    ]
    out = rows.select(*cols, "executionDate").withColumn(BATCH_ID, F.lit(int(batch_id)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("executionDate", BATCH_ID)
        .parquet(path)
    )


def read_recipe_table(
    spark: SparkSession,
    path: str,
    run_dates=None,
    extra_fields=(),
) -> DataFrame:
    """Read a recipe table with its declared schema, across run-date partitions.

    ``run_dates`` keeps only those run dates; the filter is on the partition
    column, so Spark lists and reads only the matching folders.  A missing or
    empty table, or an empty set of dates, gives zero rows.
    """
    schema = table_schema(extra_fields)
    if not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    if run_dates is not None:
        dates = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in run_dates]
        df = df.where(F.col("executionDate").isin(dates) if dates else F.lit(False))
    names = [f.name for f in extra_fields] + [
        f.name for f in CLEANED_SCHEMA.fields
    ] + [CORRUPT_RECORD]
    return df.select(*names)


SUMMARY_SCHEMA = "files_read long, validated_rows long, quarantined_rows long, executionDate date, batch_id long"


def write_run_summary(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch's counts per run date to the summary table, or replace them."""
    rows.withColumn(BATCH_ID, F.lit(int(batch_id))).coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("executionDate", BATCH_ID).parquet(path)


def read_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """Files read and rows validated and quarantined per run date; an idle run has zeros."""
    counts = ("files_read", "validated_rows", "quarantined_rows")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).groupBy("executionDate").agg(
        *[F.sum(c).alias(c) for c in counts]
    )


def write_csv_report(report: DataFrame, path: str) -> None:
    """Replace the CSV report: one part file with a header, rows in order.

    The report has at most a handful of rows, so collapsing it into one
    partition is free; ``coalesce`` keeps the sorted partition order.
    """
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema=REPORT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
