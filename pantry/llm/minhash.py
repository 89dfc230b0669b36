"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

A document is the set of its word shingles.  Documents whose sets overlap by at
least a given share of their union (the Jaccard index) are linked, and the
linked ones form groups.

1. Equal sets are one from the start.  Each distinct set gets min-hashes, in
   bands.  Sets that agree in a whole band are candidates; a pair at the
   threshold agrees in none with a chance below one in 100,000.
2. Sets that agree in a band know the first set of that band, their pivot, and
   gather there.  So a set travels to its few pivots, not to every partner.
3. Signatures are compared in batches.  After each batch the posterior of the
   index, given how many min-hashes agree, tells whether the pair can still
   reach the threshold.  Below a chance of ``MISS`` it is given up.
4. Survivors are checked on their full sets.

Only the groups matter, so two sets that are already connected are never
compared.  That keeps a large group of near copies cheap: most of its members
link to one of the first they meet.  A pivot that gathers many sets is cut into
blocks of bounded size; a second pass then compares across blocks those sets
that are not yet part of the pivot's main group.  All tables here grow with the
corpus, so joins merge both sides and broadcast none.

Words are split at ASCII white space, with A-Z in lower case.  A document of
fewer words than a shingle is one shingle, and one without words (or with a NULL
text) is linked with nothing.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import slices
from pantry.llm.repeats import rolling
from pantry.llm.simhash import mixed
from pantry.operators.components import component_labels
from pantry.sources.storage import materialize
from pantry.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS, BAND_ROWS = 30, 5
BATCH_HASHES = 25
MISS = 1e-6
# A block of candidates holds about so many sets and shingles at most.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2 << 20
STEP = 1 << 12

FACTORS = np.random.default_rng(12).integers(0, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
MARKED = "row long, doc_id long, text string, n_shingles long, digest binary, bands array<long>"


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    return np.unique(mixed(rolling(hashes, min(words, len(found)))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One min-hash for each factor."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for low in range(0, len(shingles), STEP):
        np.minimum(least, (shingles[low : low + STEP, None] * FACTORS).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A hash of each band, different for equal values in different bands."""
    weights = FACTORS[:BAND_ROWS]
    return mixed((least.reshape(BANDS, BAND_ROWS) * weights).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_agreement(percent: int) -> list[int]:
    """How many min-hashes must agree after each batch for a pair to stay.

    With an even prior, m agreements in n leave the index a Beta(m + 1, n - m + 1)
    distribution.  It reaches the threshold t with the chance that of n + 1 draws
    with chance t at most m succeed.
    """
    t, out = percent / 100, []
    for n in range(BATCH_HASHES, BANDS * BAND_ROWS + 1, BATCH_HASHES):
        chance, m = (1 - t) ** (n + 1), 0
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def links_within(sets: list[np.ndarray], labels: np.ndarray, asking: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets; sets of one label count as connected.

    Each asking set is compared with those before it.
    """
    least = least_agreement(percent)
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([signature(s) for s in sets])
    for one in np.flatnonzero(asking):
        fits = 100 * np.minimum(sizes[:one], sizes[one]) >= percent * np.maximum(sizes[:one], sizes[one])
        others = np.flatnonzero(fits & (labels[:one] != labels[one]))
        agree = np.zeros(len(others), np.int64)
        for batch, enough in enumerate(least):
            part = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
            agree += (signatures[others, part] == signatures[one, part]).sum(1)
            others, agree = others[agree >= enough], agree[agree >= enough]
        for other in others[np.argsort(-agree, kind="stable")].tolist():
            if labels[other] != labels[one] and similar(sets[one], sets[other], percent):
                yield int(one), other
                labels[labels == labels[one]] = labels[other]


def marked_documents(docs: DataFrame, words: int) -> DataFrame:
    """The documents with a row number, the size and digest of their set, and its bands, as a table."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part, texts in slices(batches):
            sets = [shingle_set(t, words) for t in texts]
            columns = [
                pa.array(range(row, row + len(sets)), pa.int64()),
                part.column("doc_id"),
                part.column("text"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([band_keys(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            row += len(sets)
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in MARKED.split(", ")])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return materialize(docs.mapInArrow(mark, MARKED), "shingled-documents")


def gathered(distinct: DataFrame) -> DataFrame:
    """(pivot, row, block, blocks): the sets that agree in a band with others, at the first set of each such band."""
    keys = distinct.select("row", "n_shingles", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("row").alias("pivot"), F.max("row").alias("last")).where("pivot < last")
    members = keys.hint("merge").join(shared, "key").select("pivot", "row", "n_shingles").distinct()
    members = materialize(members, "gathered-sets")
    sizes = members.groupBy("pivot").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block")
    return members.join(sizes, "pivot").select("pivot", "row", block, "blocks")


def compared(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(src, dst) links within each (pivot, block, against) of ``members``, which have a label and may ask."""
    key = ("pivot", "block", "against")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part, texts in slices(batches) for row in zip(*(part.column(c).to_pylist() for c in (*key, "row", "label", "asks")), texts, strict=True))
        for _, group in groupby(rows, lambda r: r[:3]):
            ids, labels, asks, sets = zip(*((r[3], r[4], r[5], shingle_set(r[6], words)) for r in group), strict=True)
            found = [(ids[a], ids[b]) for a, b in links_within(list(sets), np.array(labels), np.array(asks), percent)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["src", "dst"])

    rows = members.hint("merge").join(texts, "row").select(*key, "asks", "row", "label", "text")
    return rows.repartition(*key).sortWithinPartitions(*key, "asks", "row").mapInArrow(link, "src long, dst long")


def across_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """What is left to compare: per pivot with several blocks, the sets outside its main group against all other blocks."""
    labels = component_labels(links).withColumnsRenamed({"node": "row", "component": "label"})
    members = members.where("blocks > 1").join(labels, "row", "left").withColumn("label", F.coalesce("label", "row"))
    members = materialize(members, "labelled-sets")
    counts = members.groupBy("pivot", "label").count()
    main = counts.groupBy("pivot").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    parts = F.ceil((F.col("all") - F.col("most")) / BLOCK_SETS)
    members = members.join(main.select("pivot", "main", parts.alias("parts")), "pivot").where("parts > 0")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1))
    there = members.select("pivot", "block", every("parts").alias("against"), F.lit(False).alias("asks"), "row", "label")
    asking = members.where("label != main").select(
        "pivot", every("blocks").alias("block"), F.pmod(F.xxhash64("row", F.lit(1)), "parts").alias("against"),
        F.lit(True).alias("asks"), "row", "label", F.col("block").alias("own"),
    )
    return there.unionByName(asking.where("block != own").drop("own"))


def near_duplicate_sets(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id reachable over links, itself included.

    Rows that repeat a doc_id are returned each.  A group whose rows all lack a
    doc_id has component NULL.
    """
    marked = marked_documents(docs, words)
    sets = marked.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("least"))
    sets = materialize(sets, "distinct-sets")
    distinct = marked.hint("merge").join(sets.select("row"), "row", "left_semi")
    members = gathered(distinct.select("row", "n_shingles", "bands"))
    members = materialize(members, "candidate-blocks")
    gathering = members.select("row").distinct()
    texts = materialize(marked.select("row", "text").hint("merge").join(gathering, "row", "left_semi"), "gathered-texts")
    first = members.select("pivot", "block", F.lit(0).cast("long").alias("against"), F.lit(True).alias("asks"), "row", F.col("row").alias("label"))
    links = materialize(compared(first, texts, words, percent), "near-duplicate-links")
    if not members.where("blocks > 1").isEmpty():
        links = links.unionByName(compared(across_blocks(members, links), texts, words, percent))
    labels = component_labels(links).withColumnRenamed("node", "row")
    sets = sets.join(labels, "row", "left").withColumn("component", F.coalesce("component", "row"))
    components = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = sets.join(components, "component").select("digest", "component_id")
    found = marked.select("doc_id", "n_shingles", "digest").hint("merge").join(of_set, "digest", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of four-word shingles, its group, and whether it is the one to keep."""
    groups = near_duplicate_sets(read_table(spark, data_dir, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
