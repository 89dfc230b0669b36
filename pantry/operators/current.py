"""Current state of each recipe: the latest version per exact url.

The latest version is the one with the latest arrival, ties broken by the
larger record_id; ``versions`` counts the distinct record_ids seen for the
url.  Both are combinable aggregates, so a url holding a large share of all
rows is reduced inside each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.versions import keyed

STATE_FIELDS = ("record_id", "arrived_at", "name", "ingredients", "datePublished", "totalCookTime")
STATE_COLUMNS = ("url",) + STATE_FIELDS + ("versions",)



def _latest_struct(df: DataFrame):
    return F.max_by(F.struct(*STATE_FIELDS), F.struct("arrived_at", "record_id")).alias("latest")


def current_state(cleaned: DataFrame) -> DataFrame:
    """Latest version and version count per url, in one aggregation."""
    out = keyed(cleaned).groupBy("url").agg(
        _latest_struct(cleaned), F.countDistinct("record_id").alias("versions")
    )
    return out.select("url", "latest.*", "versions")


def new_record_pairs(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """(url, record_id) pairs of the batch not counted before."""
    pairs = keyed(batch).select("url", "record_id").distinct()
    return pairs.join(seen, ["url", "record_id"], "left_anti")


def merge_current_state(state: DataFrame, batch: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Merge a batch of cleaned rows into the current state.

    ``state`` has ``STATE_COLUMNS``; ``new_pairs`` are the batch's
    (url, record_id) pairs not counted before (``new_record_pairs``).  A newer
    version replaces the stored one, a new url is inserted, and a repeated or
    older row changes nothing, so merging the same batch twice, or batches in
    any order, ends in the same state.
    """
    rows = keyed(batch)
    added = new_pairs.groupBy("url").agg(F.count(F.lit(1)).alias("added"))
    incoming = rows.groupBy("url").agg(_latest_struct(rows)).join(added, "url", "left")

    old = state.select("url", F.struct(*STATE_FIELDS).alias("old"), "versions")
    merged = old.join(incoming, "url", "full_outer")
    newer = F.col("old").isNull() | (
        F.col("latest").isNotNull()
        & (
            F.struct(F.col("latest.arrived_at"), F.col("latest.record_id"))
            > F.struct(F.col("old.arrived_at"), F.col("old.record_id"))
        )
    )
    chosen = F.when(newer, F.col("latest")).otherwise(F.col("old"))
    versions = F.coalesce(F.col("versions"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))
    return merged.select(
        "url", chosen.alias("row"), versions.cast("long").alias("versions")
    ).select("url", "row.*", "versions")
