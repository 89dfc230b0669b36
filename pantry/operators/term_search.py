"""Search the archive's recipes for any text in their ingredients.

An index lists which pieces of three characters each data file holds.  A file
can only hold a term if it holds all of its pieces, so a search leaves out the
other files and checks the rows of the rest.  Rare terms read few files.

Data files never change, so the index never goes out of date.  Files that it
doesn't cover yet are always read, as are all files for a term of under three
characters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.difficulty import contains_term
from pantry.sources.archive import TABLES, RecipeArchive

PIECE = 3
# Stands for each file that is in the index.
COVERED = ""


def pieces_of(term: str) -> set[str]:
    return {term[k : k + PIECE] for k in range(len(term) - PIECE + 1)}


def folder_of(file: str) -> str:
    return file.rsplit("/", 1)[0]


def covered_folders(archive: RecipeArchive, version: int) -> set[str]:
    rows = archive.read("pieces", version).where(F.col("piece") == COVERED)
    return {r.folder for r in rows.select(F.substring_index("file", "/", 3).alias("folder")).distinct().collect()}


def index_ingredients(archive: RecipeArchive) -> int | None:
    """Add the data files that the index lacks; returns the new version, if there is one."""
    base = archive.latest()
    covered = covered_folders(archive, base)
    missing = [e for e in archive.entries(base) if e.table == "validated" and e.folder not in covered]
    starts = F.sequence(F.lit(1), F.length("ingredients") - PIECE + 1)
    pieces = F.when(F.length("ingredients") >= PIECE, F.transform(starts, lambda k: F.substr("ingredients", k, F.lit(PIECE))))
    added = []
    for run_date in sorted({e.run_date for e in missing}):
        rows = archive.rows_of("validated", [e for e in missing if e.run_date == run_date])
        # The path within the archive: table, run date, folder and file.
        file = F.substring_index("_metadata.file_path", "/", -4).alias("file")
        found = rows.select(file, F.explode(F.concat(F.array(F.lit(COVERED)), F.coalesce(pieces, F.array()))).alias("piece"))
        added.append(archive.add("pieces", found.distinct(), run_date))
    return archive.commit(added, base) if added else None


def files_with(archive: RecipeArchive, term: str, version: int) -> list[str]:
    """Files and whole folders of the validated table that may hold a lower-case term."""
    live = {e.folder for e in archive.entries(version) if e.table == "validated"}
    wanted = sorted(pieces_of(term) or {COVERED})
    held = archive.read("pieces", version).where(F.col("piece").isin(wanted)).groupBy("file").agg(F.count_distinct("piece").alias("n"))
    files = [r.file for r in held.where(F.col("n") == len(wanted)).collect()]
    return sorted([f for f in files if folder_of(f) in live] + list(live - covered_folders(archive, version)))


def recipes_with(archive: RecipeArchive, term: str, version: int | None = None) -> DataFrame:
    """The validated recipes whose ingredients contain a term, in any case."""
    version = archive.latest() if version is None else version
    lower = archive.spark.range(1).select(F.lower(F.lit(term))).first()[0]
    files = files_with(archive, lower, version)
    if not files:
        return archive.spark.createDataFrame([], TABLES["validated"])
    rows = archive.spark.read.schema(TABLES["validated"]).parquet(*(f"{archive.path}/{f}" for f in files))
    return rows.where(contains_term(term))
