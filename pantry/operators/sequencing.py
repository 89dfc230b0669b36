"""Position of each row within its key, without putting a key in one task.

A window ``row_number() over (partition by key order by ...)`` sends every row
of a key to one task; a recipe url that holds a large share of the feed would
then be numbered by a single core.  Here the rows are range-partitioned on
(key, order columns), so a hot key is split over several partitions by its
order columns.  Each partition numbers its rows locally, a small summary (one
row per partition and key) turns the local numbers into offsets, and a join
on (partition, key) adds them back.  The join key includes the partition, so
it is as evenly spread as the range partitioning itself.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.sources.storage import materialize


def _shuffle_width(spark) -> int:
    # Without a default of its own, an unset value reads as Spark's; a default that is no number is refused.
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism


def number_within_key(
    df: DataFrame, key: str, order_by: list[str], out: str = "version", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``key``.

    Rows must be unique on (key, *order_by); the numbering follows that order.
    """
    spark = df.sparkSession
    n = partitions or _shuffle_width(spark)
    cols = [key, *order_by]
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The tags depend on physical partitioning, so fix them once in the
    # shared folder; both uses below then read the same rows.
    tagged = materialize(tagged, "numbered")
    summary = tagged.groupBy("_part", key).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(summary.drop("_n"), ["_part", key])
    position = F.col("_pos") - F.col("_first") + F.col("_offset") + 1
    return joined.withColumn(out, position.cast("int")).drop("_part", "_pos", "_first", "_offset")
