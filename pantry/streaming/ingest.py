"""Incremental ingest of delivered JSON Lines files.

The landing folder is read as a file stream of text lines, so each run
processes only files its checkpoint has not yet committed.  Every non-blank
line becomes one row: the nine recipe fields are read with the fixed schema,
a line that is not exactly one complete JSON object gives nine NULLs, and a
row whose nine values are all NULL or empty is quarantined with its raw line
in ``_corrupt_record``.  Both kinds of row are cleaned and stamped with the
run date, then written by ``foreachBatch`` to two Parquet tables partitioned
by run date and micro-batch id.  A replayed micro-batch rewrites only its own
partitions, so it adds no duplicate rows.  Any failure raises.

A run can extend a summary table with the files it read and the rows it wrote.
"""

import datetime as dt
import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.json_lines import is_blank_line
from pantry.operators.cleaning import clean_recipes
from pantry.operators.feed_checks import with_recipe_fields
from pantry.operators.validation import is_corrupt
from pantry.sources.recipe_tables import CORRUPT_RECORD, write_recipe_rows, write_run_summary
from pantry.sources.storage import path_exists


# Spark's file streams skip files older than a week unless told otherwise.
NO_AGE_LIMIT = "36500d"
# No micro-batch gets this number.
IDLE_BATCH = 2**32 - 1


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered lines from every file under ``landing``.

    Files count as new however old their modification time is.  The checkpoint
    therefore keeps the path of every file ever read.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_AGE_LIMIT)
        .option("lineSep", "\n")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("landed_file"))


def route_lines(lines: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Parse, flag and clean delivered lines (batch or streaming).

    ``_quarantined`` is NULL for a blank line, which goes to neither table.
    """
    parsed = with_recipe_fields(lines)
    flagged = parsed.withColumn("_quarantined", F.when(~is_blank_line("line"), is_corrupt()))
    cleaned = clean_recipes(flagged, run_date)
    return cleaned.withColumn(
        CORRUPT_RECORD, F.when(F.col("_quarantined"), F.col("line"))
    ).drop("line")


def first_run_date(batch: DataFrame, batch_id: int, checkpoint: str, run_date: dt.date | str) -> DataFrame:
    """The batch stamped with the run date of its first attempt.

    That date is saved beside the checkpoint before anything is written, so a
    batch replayed by a later run replaces its own rows.
    """
    saved = f"{checkpoint.rstrip('/')}/run-dates/batch={batch_id}"
    spark = batch.sparkSession
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        date = F.lit(str(run_date)).cast("date").alias("executionDate")
        spark.range(1).select(date).write.mode("overwrite").parquet(saved)
    date = spark.read.schema("executionDate date").parquet(saved).first()[0]
    return batch.withColumn("executionDate", F.lit(date))


def writer_number(spark: SparkSession, checkpoint: str) -> int:
    """The random number of the stream that owns ``checkpoint``, saved there by its first run.

    It stays the same however the path is spelled.
    """
    saved = f"{checkpoint.rstrip('/')}/writer"
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        number = F.lit(secrets.randbits(31)).cast("long").alias("number")
        spark.range(1).select(number).write.mode("overwrite").parquet(saved)
    return spark.read.schema("number long").parquet(saved).first()[0]


def stream_batch_id(writer: int, batch_id: int) -> int:
    """A partition number of this stream's own: several feeds may write to one table."""
    return writer << 32 | batch_id


def write_routed_batch(
    batch: DataFrame,
    batch_id: int,
    validated: str,
    quarantine: str,
    checkpoint: str,
    run_date: dt.date | str | None = None,
    summary: str | None = None,
) -> None:
    """Write one micro-batch to the quarantine and validated tables."""
    if run_date is not None:
        batch = first_run_date(batch, batch_id, checkpoint, run_date)
    batch.persist()
    try:
        own_id = stream_batch_id(writer_number(batch.sparkSession, checkpoint), batch_id)
        write_recipe_rows(batch.where(F.col("_quarantined")), quarantine, own_id)
        write_recipe_rows(batch.where(~F.col("_quarantined")), validated, own_id)
        if summary:
            write_run_summary(
                batch.groupBy("executionDate").agg(
                    F.countDistinct("landed_file").alias("files_read"),
                    F.count_if(~F.col("_quarantined")).alias("validated_rows"),
                    F.count_if("_quarantined").alias("quarantined_rows"),
                ),
                summary,
                own_id,
            )
    finally:
        batch.unpersist()


def run_ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    validated: str,
    quarantine: str,
    run_date: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
    summary: str | None = None,
) -> None:
    """Process every new file under ``landing``, then stop.

    Without a run date, each micro-batch is stamped with its own processing
    date, which the checkpoint records, so a replay keeps the date.

    ``summary`` names a table that the run extends; see ``read_run_summary``.
    """
    rows = route_lines(read_landing(spark, landing, max_files_per_trigger), run_date)
    query = (
        rows.writeStream.foreachBatch(
            partial(
                write_routed_batch, validated=validated, quarantine=quarantine, checkpoint=checkpoint,
                run_date=run_date, summary=summary,
            )
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if summary:
        # A row of zeros, so that a run without new files is on record too.
        date = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
        none = F.lit(0).cast("long")
        idle = spark.range(1).select(
            date.alias("executionDate"), none.alias("files_read"), none.alias("validated_rows"), none.alias("quarantined_rows")
        )
        write_run_summary(idle, summary, stream_batch_id(writer_number(spark, checkpoint), IDLE_BATCH))
