"""Jobs on the recipe archive: ingest landed files, report on them, recover cut-off lines.

The ingest admits a file only when as many lines have landed as its sender
declared, so a file that is still being delivered loses nothing.  What was read
of each file is a table of the archive, committed in the same version as the
rows.  A run therefore compares the landing folder with that table in Spark and
keeps no list of old files in memory, however old a file's folder date is.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.functions.cut_json import repaired_object
from pantry.functions.json_lines import is_blank_line
from pantry.operators.cleaning import clean_recipes
from pantry.operators.feed_checks import with_recipe_fields
from pantry.operators.profile import profile_of, profile_parts
from pantry.operators.validation import is_corrupt
from pantry.session import ship_package
from pantry.sources.archive import RecipeArchive
from pantry.sources.recipe_tables import CORRUPT_RECORD
from pantry.sources.storage import materialize, plain_path, subfolders
from pantry.streaming.ingest import route_lines

PROFILE_TERM = "beef"
NOTHING = "source_file string, lines_declared long"


def declared_lines(deliveries: DataFrame) -> DataFrame:
    """(source_file, lines_declared) by each file's latest delivery."""
    latest = F.max_by("lines_declared", F.struct("delivered_at", "file_id"))
    return deliveries.groupBy("source_file").agg(latest.alias("lines_declared"))


def within(landing: str, path: Column | str, spark: SparkSession) -> Column:
    """A file's path relative to the landing folder."""
    folder = plain_path(spark, landing) + "/"
    path = F.col(path) if isinstance(path, str) else path
    return F.substr(path, F.instr(path, folder) + len(folder)).alias("source_file")


def known_files(archive: RecipeArchive, version: int) -> DataFrame:
    """The last that is known of each file."""
    state = F.struct((~F.col("waiting")).alias("stored"), "lines_landed", "bytes", "waiting", "stored_rows")
    files = archive.read("files", version).groupBy("source_file").agg(F.max(state).alias("known"))
    return files.select("source_file", "known.bytes", "known.lines_landed", "known.waiting", "known.stored_rows")


def numbered_lines(spark: SparkSession, paths: list[str], landing: str) -> DataFrame:
    """(source_file, line_no, line) of the files as they are now.

    The lines are copied first, because a file may grow while it is read.  Rows
    of one file split follow each other, so a line's number is its place within
    the split plus the lines of the splits before.
    """
    # This path has its special characters encoded, but leaves a plus as it is.
    read_from = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = spark.read.format("text").option("lineSep", "\n").load(paths)
    copy = materialize(
        text.select(
            within(landing, read_from, spark), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        ),
        "landed-lines",
    )
    splits = copy.groupBy("source_file", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return copy.join(splits, ["source_file", "split"]).select("source_file", number.alias("line_no"), "line")


def files_to_read(archive: RecipeArchive, landing: str, declared: DataFrame, version: int) -> list[str]:
    """Paths of files that are new, have grown, or are no longer short of lines.

    One folder of the landing folder is listed at a time.
    """
    known = known_files(archive, version).withColumnRenamed("bytes", "known_bytes")
    complete = F.col("waiting") & (F.coalesce("lines_declared", F.lit(0)) <= F.col("lines_landed"))
    fresh = F.col("known_bytes").isNull() | (F.col("bytes") > F.col("known_bytes")) | complete
    paths = []
    for folder in subfolders(archive.spark, landing):
        found = archive.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        files = found.select("path", within(landing, "path", archive.spark), F.col("length").alias("bytes")).join(known, "source_file", "left")
        paths += [r.path for r in files.join(declared, "source_file", "left").where(fresh).select("path").collect()]
    return sorted(paths)


def ingest_landing(
    archive: RecipeArchive,
    landing: str,
    deliveries: DataFrame | None = None,
    run_date: dt.date | str | None = None,
    files_per_version: int = 10_000,
) -> list[int]:
    """Take in every landed file that is complete; returns the new versions, none if nothing has changed.

    ``deliveries`` (source_file, file_id, delivered_at, lines_declared) says how
    many lines each file should have.  A file that it doesn't list, or lists
    without a number, is stored as far as it has landed; lines that land later
    follow in the next run.  Such files should grow by whole lines.
    """
    spark = archive.spark
    run_date = dt.date.fromisoformat(str(run_date)) if run_date else spark.range(1).select(F.current_date()).first()[0]
    declared = spark.createDataFrame([], NOTHING) if deliveries is None else materialize(declared_lines(deliveries), "declared-lines")
    base, versions = archive.latest(), []
    paths = files_to_read(archive, landing, declared, base)
    for start in range(0, len(paths), files_per_version):
        base = ingest_files(archive, landing, paths[start : start + files_per_version], declared, run_date, base)
        versions.append(base)
    return versions


def figures(validated: DataFrame, term: str = PROFILE_TERM) -> DataFrame:
    """What the dataset profile needs to know of some validated rows."""
    return profile_parts(validated, term).withColumn("ingredient", F.lit(term))


def ingest_files(archive: RecipeArchive, landing: str, paths: list[str], declared: DataFrame, run_date: dt.date, base: int) -> int:
    """Commit the complete ones of some files, and what is known of all of them, as one version."""
    spark = archive.spark
    lines = numbered_lines(spark, paths, landing)
    sizes = spark.read.format("binaryFile").load(paths).select(within(landing, "path", spark), F.col("length").alias("bytes"))
    counts = lines.groupBy("source_file").agg(F.count("*").alias("lines_landed"), F.count_if(~is_blank_line("line")).alias("rows"))
    stored = known_files(archive, base).where("not waiting").select("source_file", F.col("lines_landed").alias("lines_stored"))
    landed = F.coalesce("lines_landed", F.lit(0))
    files = sizes.join(counts, "source_file", "left").join(declared, "source_file", "left").join(stored, "source_file", "left")
    files = files.select(
        "source_file", "bytes", landed.alias("lines_landed"), F.coalesce("lines_stored", F.lit(0)).alias("lines_stored"),
        # A file that was once complete stays so, whatever is declared later.
        (F.col("lines_stored").isNull() & F.coalesce(landed < F.col("lines_declared"), F.lit(False))).alias("waiting"), "rows",
    )
    files = materialize(files.withColumn("stored_rows", F.when(F.col("waiting"), 0).otherwise(F.coalesce("rows", F.lit(0)))), "landed-files")
    new = lines.join(files.where("not waiting").select("source_file", "lines_stored"), "source_file").where("line_no > lines_stored")
    routed = route_lines(new.select("source_file", "line_no", "line"), run_date).persist()
    validated = routed.where(~F.col("_quarantined"))
    try:
        entries = [
            archive.add("validated", validated, run_date),
            archive.add("quarantine", routed.where("_quarantined"), run_date),
            archive.add("figures", figures(validated), run_date),
            archive.add("files", files, run_date, feed=plain_path(spark, landing)),
        ]
    finally:
        routed.unpersist()
    return archive.commit(entries, base)


def delivery_status(archive: RecipeArchive, deliveries: DataFrame, version: int | None = None) -> DataFrame:
    """Per landed or declared file: lines declared and landed, whether it is waiting, and its rows in the archive."""
    version = archive.latest() if version is None else version
    both = known_files(archive, version).drop("bytes").join(declared_lines(deliveries), "source_file", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "source_file", "lines_declared", F.coalesce("lines_landed", zero).alias("lines_landed"),
        F.coalesce("waiting", F.col("lines_declared") > 0, F.lit(False)).alias("waiting"), F.coalesce("stored_rows", zero).alias("stored_rows"),
    )


def recover_cut_lines(archive: RecipeArchive) -> list[int]:
    """Move quarantined lines that lost their end to the validated table, repaired; returns the new versions.

    Lines without any usable field stay.  Each run date is a version of its own,
    which takes a line from one table and adds it to the other at once.
    Recovered rows keep their run date, source file and line number.
    """
    ship_package()
    versions = []
    for run_date in sorted({e.run_date for e in archive.entries() if e.table == "quarantine"}):
        base = archive.latest()
        old = [e for e in archive.entries(base) if (e.table, e.run_date) == ("quarantine", run_date)]
        lines = archive.rows_of("quarantine", old)
        repaired = lines.select("source_file", "line_no", CORRUPT_RECORD, repaired_object(CORRUPT_RECORD).alias("line"))
        parsed = materialize(with_recipe_fields(repaired).withColumn("lost", is_corrupt()), "repaired-lines")
        if parsed.where("not lost").isEmpty():
            continue
        left = route_lines(parsed.where("lost").select("source_file", "line_no", F.col(CORRUPT_RECORD).alias("line")), run_date)
        found = clean_recipes(parsed.where("not lost").drop(CORRUPT_RECORD, "line", "lost"), run_date)
        new = [
            archive.add("validated", found, run_date),
            archive.add("figures", figures(found), run_date),
            archive.add("quarantine", left, run_date),
        ]
        versions.append(archive.replace(old, new, base))
    return versions


def archive_profile(archive: RecipeArchive, version: int | None = None) -> DataFrame:
    """The dataset profile of all validated recipes, from the figures stored with each batch.

    It reads a few rows per batch and no recipes.
    """
    return profile_of(archive.read("figures", version).where(F.col("ingredient") == PROFILE_TERM).groupBy("year").agg(
        *(F.sum(c).alias(c) for c in ("all", "n", "zero", "term", "prep", "cook"))
    ))
