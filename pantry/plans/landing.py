"""Jobs over the landing manifest and the delivered feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.times import wall_clock_literal
from pantry.operators import deliveries, repeats
from pantry.operators.cleaning import clean_recipes
from pantry.operators.validation import is_corrupt
from pantry.plans.cleaning import feed
from pantry.sources.recipe_tables import read_recipe_table, write_recipe_rows
from pantry.sources.storage import new_work_dir
from pantry.sources.tables import read_table

INGEST_FILE_RECONCILIATION_SQL = """
WITH files AS (
  SELECT source_file, arg_max(feed, (delivered_at, file_id)) AS feed, count(*) AS deliveries,
         arg_max(lines_declared, (delivered_at, file_id)) AS lines_declared
  FROM deliveries GROUP BY 1),
p AS (SELECT source_file, count(*) AS n FROM recipe_feed GROUP BY 1),
r AS (SELECT source_file, count(*) AS n FROM feed_lines GROUP BY 1)
SELECT f.source_file, f.feed, f.deliveries, f.lines_declared,
       CAST(coalesce(CASE WHEN f.feed = 'parsed' THEN p.n WHEN f.feed = 'raw' THEN r.n END, 0)
            AS BIGINT) AS lines_observed,
       f.lines_declared = coalesce(CASE WHEN f.feed = 'parsed' THEN p.n
                                        WHEN f.feed = 'raw' THEN r.n END, 0) AS matches
FROM files f LEFT JOIN p USING (source_file) LEFT JOIN r USING (source_file)
"""

LATE_DELIVERIES_SQL = """
SELECT * FROM (
  SELECT source_file, arg_min(folder_date, (delivered_at, file_id)) AS folder_date,
         min(delivered_at) AS first_delivered_at,
         CAST(date_diff('day', arg_min(folder_date, (delivered_at, file_id)),
                        CAST(min(delivered_at) AS DATE)) AS INTEGER) AS lag_days
  FROM deliveries GROUP BY 1) WHERE lag_days > 0
"""

REDELIVERED_FILES_SQL = """
SELECT source_file, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM deliveries GROUP BY 1 HAVING count(*) >= 2
"""

EXACT_REPEAT_ROWS_SQL = """
SELECT record_id, count(*) AS copies, any_value(source_file) AS source_file,
       any_value(arrived_at) AS arrived_at
FROM recipe_feed GROUP BY 1 HAVING count(*) > 1
"""

DEDUP_FEED_SQL = "SELECT DISTINCT * FROM recipe_feed"

DAILY_ARRIVALS_SQL = """
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS rows,
       count(DISTINCT record_id) AS records, count(DISTINCT url) AS recipes
FROM recipe_feed GROUP BY 1
"""


def ingest_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against observed lines for every delivered file."""
    return deliveries.ingest_file_reconciliation(
        read_table(spark, data_dir, "deliveries"),
        feed(spark, data_dir),
        read_table(spark, data_dir, "feed_lines"),
    )


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_deliveries(read_table(spark, data_dir, "deliveries"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.redelivered_files(read_table(spark, data_dir, "deliveries"))


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.exact_repeat_rows(feed(spark, data_dir))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.daily_arrivals(feed(spark, data_dir))


def dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed without exact repeats as a Parquet table; return it."""
    path = f"{new_work_dir(spark, 'dedup-feed')}/recipe_feed"
    raw = feed(spark, data_dir)
    repeats.dedup_feed(raw).write.mode("overwrite").parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


RECORD_ID = (T.StructField("record_id", T.LongType()),)


def store_arrival_days(records: DataFrame, table: str) -> None:
    """Replace the days of ``table`` on which ``records`` arrived; all other days stay.

    Corrupt records are left out.  The new files take the place of the old ones
    when all are written, so a job that fails on the way leaves the table as it was.
    """
    valid = clean_recipes(records.where(~is_corrupt()))
    by_day = valid.withColumn("executionDate", F.col("arrived_at").cast("date"))
    write_recipe_rows(by_day.repartitionByRange("executionDate", "record_id"), table, 0, RECORD_ID)


def repair_arrival_days(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2020, 1, 1),
    last: dt.date = dt.date(2020, 12, 31),
) -> DataFrame:
    """Store the feed by arrival day, then store the days from ``first`` to ``last`` again without repeats."""
    table = f"{new_work_dir(spark, 'arrival-days')}/validated"
    records = feed(spark, data_dir)
    store_arrival_days(records, table)
    start, end = (dt.datetime.combine(d, dt.time()) for d in (first, last + dt.timedelta(days=1)))
    arrived = F.col("arrived_at")
    again = records.where((arrived >= wall_clock_literal(start)) & (arrived < wall_clock_literal(end)))
    store_arrival_days(repeats.dedup_feed(again), table)
    return read_recipe_table(spark, table, extra_fields=RECORD_ID).select("record_id", "executionDate", "url", "totalCookTime")
