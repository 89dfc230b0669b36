"""Connected components of records linked through shared keys.

Records are linked when they share a key value (a normalised url, an image
url, ...).  Each key group is turned into a star: every member is linked to
the group's smallest record_id, found with a combinable ``min`` aggregate, so
no pairs within a group are ever formed.

Components come from alternating large-star and small-star steps: the first
links every larger neighbour of a record to the smallest one it knows, the
second does so for the smaller neighbours.  Both keep components as they are
and shorten every path quickly, so a chain of n records takes about log n
rounds.  Each round's links are written to the shared folder, which cuts the
lineage, and rounds end when the links no longer change.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.sources.storage import materialize


def star_edges(memberships: DataFrame) -> DataFrame:
    """(src, dst) edges from (record_id, key) memberships."""
    memberships = materialize(memberships, "component-members")
    centres = memberships.groupBy("key").agg(F.min("record_id").alias("centre"))
    spokes = memberships.join(centres, "key").where(F.col("record_id") != F.col("centre"))
    return spokes.select(F.col("record_id").alias("src"), F.col("centre").alias("dst")).distinct()


def _star(links: DataFrame) -> DataFrame:
    """(node, other, least): every link with the smallest record that ``node`` knows."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links."""
    digest = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``edges`` holds (src, dst) in any direction; ``component`` is the smallest node reachable.
    """
    larger_first = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")
    )
    links = materialize(larger_first.distinct(), "component-links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        # Small-star: a record and its smaller neighbours all link to the smallest one.
        small = _star(large.distinct())
        neighbours = small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = small.select("node", F.col("least").alias("other"))
        links = materialize(neighbours.unionByName(own).distinct(), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("node", F.col("other").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(record_id, cluster_id): cluster_id is the smallest record_id in the component."""
    labels = component_labels(edges).withColumnRenamed("node", "record_id")
    return nodes.select("record_id").join(labels, "record_id", "left").select(
        "record_id", F.coalesce("component", "record_id").alias("cluster_id")
    )


def linked_memberships(records: DataFrame, keys: dict) -> DataFrame:
    """Union of (record_id, key) for each named key expression that is not NULL.

    Keys of different kinds are tagged with their name so they never collide.
    """
    parts = [
        records.select("record_id", F.concat(F.lit(f"{name}:"), expr).alias("key")).where(
            F.col("key").isNotNull()
        )
        for name, expr in keys.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
