"""Streaming jobs over the parsed recipe feed, read from a folder of Parquet files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions import duration_minutes
from pantry.functions.times import event_time, wall_clock, wall_clock_literal
from pantry.operators.cleaning import clean_recipes
from pantry.operators.difficulty import difficulty_label, ingredient_filter
from pantry.sources.state_table import CurrentStateTable
from pantry.sources.storage import path_exists
from pantry.streaming.ingest import NO_AGE_LIMIT


def read_feed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Recipe feed rows from new Parquet files under ``source``, oldest first.

    With ``None`` a micro-batch takes every new file, so their order doesn't matter.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_AGE_LIMIT)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything that is new since the checkpoint, then stop; a failure raises."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_difficulty_report(stream: DataFrame, term: str = "beef") -> DataFrame:
    """The difficulty report as a streaming aggregation over cleaned rows.

    The running state per label is a sum and a count, kept in the
    checkpoint; the result does not depend on how the input is split.
    """
    kept = ingredient_filter(clean_recipes(stream), term).withColumn(
        "difficulty", difficulty_label("totalCookTime")
    )
    return kept.groupBy("difficulty").agg(
        F.round(F.avg("totalCookTime"), 2).alias("avg_total_cooking_time"),
        F.count(F.lit(1)).alias("recipes"),
    )


def _replace_report(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(path)


def run_difficulty_report(stream: DataFrame, report_path: str, checkpoint: str, term: str = "beef") -> None:
    """Keep ``report_path`` equal to the report over everything seen so far."""
    report = running_difficulty_report(stream, term)
    writer = report.writeStream.outputMode("complete").foreachBatch(
        partial(_replace_report, path=report_path)
    )
    run_to_end(writer, checkpoint)


def deduplicated_records(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """First copy of each record; state is bounded by a watermark on arrival.

    Copies of a record share record_id and arrived_at, so the pair is the
    deduplication key and state for a pair is dropped once the watermark
    passes its arrival time.
    """
    total = duration_minutes("cookTime") + duration_minutes("prepTime")
    return (
        stream.withColumn("_event", event_time("arrived_at"))
        .withWatermark("_event", delay)
        .dropDuplicates(["record_id", "_event"])
        .select("record_id", "source_file", "arrived_at", "url", total.alias("totalCookTime"))
    )


def run_dedup(stream: DataFrame, table: str, checkpoint: str, delay: str = "1 hour") -> None:
    """Append each record once to the Parquet table at ``table``."""
    writer = deduplicated_records(stream, delay).writeStream.outputMode("append").format("parquet").option(
        "path", table
    )
    run_to_end(writer, checkpoint)


def daily_windows(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Rows per one-day tumbling window of arrival time."""
    return (
        stream.withColumn("_event", event_time("arrived_at"))
        .withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            wall_clock("window.start").alias("window_start"),
            wall_clock("window.end").alias("window_end"),
            "rows",
        )
    )


def run_daily_windows(stream: DataFrame, table: str, checkpoint: str, delay: str = "1 hour") -> None:
    """Append each day window to ``table`` once the watermark closes it."""
    writer = daily_windows(stream, delay).writeStream.outputMode("append").format("parquet").option(
        "path", table
    )
    run_to_end(writer, checkpoint)


def closed_and_open_windows(spark: SparkSession, table: str, source: str, schema) -> DataFrame:
    """All day windows at the end of the input.

    Closed windows come from the table the stream appended to; the windows
    still open when the input ended are computed from the rows at or after
    the end of the last closed window (a range filter on the source).
    """
    win_schema = "window_start timestamp_ntz, window_end timestamp_ntz, rows long"
    closed = (
        spark.read.schema(win_schema).parquet(table)
        if path_exists(spark, table)
        else spark.createDataFrame([], win_schema)
    )
    last_end = closed.agg(F.max("window_end")).first()[0]
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    if last_end is not None:
        rows = rows.where(F.col("arrived_at") >= wall_clock_literal(last_end))
    open_windows = (
        rows.groupBy(F.window("arrived_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "rows",
        )
    )
    return closed.unionByName(open_windows)


def _merge_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    batch.persist()
    try:
        CurrentStateTable(batch.sparkSession, table_path).merge(batch)
    finally:
        batch.unpersist()


def run_recipe_upsert(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Merge every micro-batch of cleaned rows into the current-state table."""
    cleaned = clean_recipes(stream)
    writer = cleaned.writeStream.foreachBatch(partial(_merge_batch, table_path=table_path))
    run_to_end(writer, checkpoint)
