"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Words are split at ASCII white space, with A-Z in lower case.  Each run of
``words`` consecutive words is hashed to 64 bits; a bit of the fingerprint is
set if it is set in over half of these hashes.  A document of fewer words is
hashed as a whole, and one without words has fingerprint zero.

Fingerprints at a distance of at most three bits are linked.  Each one emits
variants of itself, so that two near ones meet in the middle:

* all 64 that differ in one bit;
* if its number of set bits is odd, also those that differ in two bits of the
  same half.  Of three bits in which an odd and an even fingerprint differ, two
  lie in one half: flipping them here and the third there gives one variant.

Variants are mixed, so that those of alike fingerprints spread evenly, and
sorted into buckets.  The number of set bits tells which members
of a variant's group are near each other: all of those one bit away, and if
there are any, all of those two bits away as well.  So a star links the group,
every link is checked, and no pairs are listed.  Identical fingerprints are one
from the start; a group never has more members than a fingerprint has variants.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import extended, slices
from pantry.llm.chunks import bucket_slices, pack_sorted, unpack_sorted
from pantry.operators.components import component_labels
from pantry.sources.storage import materialize
from pantry.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
# Fingerprints expanded at once, and variants per bucket on average.
GROUP = 2048
BUCKET_VARIANTS = 2 << 20
VARIANTS_EACH = 560

BITS = [1 << b for b in range(64)]
PAIRS = [a | b for half in (BITS[:32], BITS[32:]) for a, b in combinations(half, 2)]
MASKS = np.array(BITS + PAIRS, np.uint64)
MIXER = 0x9E3779B97F4A7C15
UNMIXER = pow(MIXER, -1, 1 << 64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number."""
    found = text.lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (long); one of that name is replaced."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            yield extended(part, fingerprint=pa.array([fingerprint(t, words) for t in texts], pa.int64()))

    docs = docs.drop("fingerprint").withColumn("fingerprint", F.lit(0).cast("long"))
    return docs.mapInArrow(add, docs.schema)


def mixed(values: np.ndarray, factor: int = MIXER) -> np.ndarray:
    """Each value as another whose leading bits depend on all of its bits; the factor ``UNMIXER`` undoes it."""
    half = np.uint64(32)
    values = (values ^ (values >> half)) * np.uint64(factor)
    return values ^ (values >> half)


def _emit(pdfs: Iterable[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """One row per bucket: ascending mixed variants, and for each the number of its mask."""
    for pdf in pdfs:
        prints = pdf["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for low in range(0, len(prints), GROUP):
            part = prints[low : low + GROUP]
            odd = np.bitwise_count(part) % 2 == 1
            one = part[:, None] ^ MASKS[:64]
            two = part[odd][:, None] ^ MASKS[64:]
            variants = mixed(np.concatenate([one.ravel(), two.ravel()]))
            masks = np.concatenate([np.tile(np.arange(64), len(part)), np.tile(np.arange(64, len(MASKS)), odd.sum())])
            order = np.argsort(variants)
            variants, masks = variants[order], masks[order].astype("<u2")
            rows = [(b, pack_sorted(variants[s]), masks[s].tobytes()) for b, s in bucket_slices(variants, buckets)]
            yield pd.DataFrame(rows, columns=["bucket", "variants", "masks"])


def _meet(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links between fingerprints that share a variant, as a star for each variant."""
    variants = np.concatenate([unpack_sorted(v) for v in pdf["variants"]])
    masks = np.concatenate([np.frombuffer(m, "<u2") for m in pdf["masks"]])
    order = np.lexsort((masks, variants))  # those one bit away come first
    variants, masks = variants[order], masks[order]
    heads = np.flatnonzero(np.append(True, variants[1:] != variants[:-1]))
    head = np.repeat(heads, np.diff(np.append(heads, len(variants))))
    near = (masks[head] < 64) & (head != np.arange(len(head)))
    members = mixed(variants, UNMIXER) ^ MASKS[masks]
    a, b = members[head[near]], members[near]
    near = np.bitwise_count(a ^ b) <= MOST_BITS
    links = np.unique(np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]], axis=1), axis=0)
    return pd.DataFrame(links.view(np.int64), columns=["src", "dst"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints at most three bits apart."""
    buckets = max(
        int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        prints.count() * VARIANTS_EACH // BUCKET_VARIANTS,
    )
    variants = prints.select("fingerprint").mapInPandas(
        lambda pdfs: _emit(pdfs, buckets), "bucket long, variants binary, masks binary"
    )
    return variants.groupBy("bucket").applyInPandas(_meet, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id reachable over links.

    A NULL text has no words.  Rows that repeat a doc_id are returned each; a
    group whose rows all lack a doc_id has component NULL.
    """
    marked = materialize(with_fingerprint(docs.select("doc_id", "text"), words).drop("text"), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    components = prints.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = prints.join(components, "component").select("fingerprint", "component_id")
    return marked.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows without doc_id stay.  A repeated doc_id goes only if each of its rows is a near copy.
    """
    groups = near_duplicate_groups(docs, words)
    copies = groups.groupBy("doc_id").agg(F.max("component_id").alias("first")).where("first < doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the group of near-duplicates it is in."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
