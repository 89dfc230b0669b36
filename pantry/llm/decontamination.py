"""Find benchmark passages in training documents and remove the documents.

Words are runs of letters and digits (every non-ASCII character counts as a
letter), compared without regard to the case of A-Z.  A window is ``words``
consecutive words of a benchmark item; a shorter item is one window, and an
item without words is none.

Documents are searched a few megabytes at a time.  Such a shard gets a suffix
array: its word positions, sorted by the words that follow.  Positions that no
window can match, because a word that the benchmark lacks comes too soon, are
left out.  Every suffix of every item is then looked up by binary search, and
hits that continue each other are joined into the longest verbatim matches.

The benchmark reaches the tasks in blocks of at most ``BLOCK_WORDS`` words,
whatever its size; each further block takes another pass over the documents.
A NULL text has no words.  Items without an id mark words but aren't listed.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import extended, slices
from pantry.sources.storage import materialize
from pantry.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_WORDS = 1 << 20
MATCHES = "array<struct<item_id:string,start:long,item_start:long,length:long>>"
MATCH_TYPE = pa.list_(
    pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())])
)
# Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Block(NamedTuple):
    """Suffixes of some benchmark items, each cut to a window: one row of word numbers."""

    vocabulary: dict[bytes, int]
    items: list[str | None]
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def make_block(items: list[tuple[str | None, list[bytes]]], window: int) -> Block:
    vocabulary: dict[bytes, int] = {}
    rows = []
    for k, (_, words) in enumerate(items):
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        length = min(window, len(words))
        rows += [(k, s, length, numbers[s : s + length]) for s in range(len(words) - length + 1)]
    numbers = np.zeros((len(rows), window), np.int64)
    for r, row in enumerate(rows):
        numbers[r, : row[2]] = row[3]
    item, start, length = (np.array([r[c] for r in rows], np.int64) for c in range(3))
    unused = np.arange(window) >= length[:, None]
    return Block(
        vocabulary, [i for i, _ in items], item, start, length, keys(numbers), keys(np.where(unused, 2**32 - 1, numbers))
    )


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Block]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words((row.text or "").encode())
        if held and size + len(words) > BLOCK_WORDS:
            yield make_block(held, window)
            held, size = [], 0
        if words:
            held.append((row.item_id, words))
            size += len(words)
    yield make_block(held, window)


def shard_matches(words: list[list[bytes]], block: Block, window: int) -> dict[int, list[dict]]:
    """Longest matches by document, through the shard's suffix array."""
    if not len(block.item):
        return {}
    lengths = [len(w) for w in words]
    ends = np.cumsum([n + 1 for n in lengths])  # a zero ends each document
    numbers = np.zeros(int(ends[-1]) + window, np.int64)
    for doc, end in zip(words, ends.tolist(), strict=True):
        found = map(block.vocabulary.get, doc, repeat(0))
        numbers[end - 1 - len(doc) : end - 1] = np.fromiter(found, np.int64, len(doc))
    gaps = np.flatnonzero(numbers == 0)
    run = gaps[np.searchsorted(gaps, np.arange(ends[-1]))] - np.arange(ends[-1])
    suffixes = np.flatnonzero(run >= block.length.min())
    suffix_keys = keys(numbers[suffixes[:, None] + np.arange(window)])
    order = np.argsort(suffix_keys, kind="stable")
    suffixes, suffix_keys = suffixes[order], suffix_keys[order]
    first = np.searchsorted(suffix_keys, block.low, "left")
    count = np.searchsorted(suffix_keys, block.high, "right") - first
    test = np.repeat(np.arange(len(count)), count)
    at = suffixes[np.arange(len(test)) - np.repeat(np.cumsum(count) - count, count) + first[test]]
    if not len(at):
        return {}
    # Hits of one item at one distance, one word after the other, are one match.
    item, distance = block.item[test], at - block.start[test]
    order = np.lexsort((at, distance, item))
    test, at, item, distance = test[order], at[order], item[order], distance[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(distance) != 0) | (np.diff(at) != 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at)) - 1
    out: dict[int, list[dict]] = {}
    docs = np.searchsorted(ends, at[heads], "right")
    for doc, head, tail in zip(docs.tolist(), heads.tolist(), tails.tolist(), strict=True):
        out.setdefault(doc, []).append({
            "item_id": block.items[item[head]],
            "start": int(at[head] - (ends[doc] - lengths[doc] - 1)),
            "item_start": int(block.start[test[head]]),
            "length": int(at[tail] - at[head] + block.length[test[tail]]),
        })
    return out


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with n_words and ``matches``: item, word positions on both sides, and length.

    Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    found = docs.drop("n_words", "matches").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches")
    )
    passes = 0
    for block in benchmark_blocks(benchmark, window):
        if passes:
            found = materialize(found, "benchmark-matches")
        passes += 1
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches):
                words = [split_words(t) for t in texts]
                new = shard_matches(words, sent.value, window)
                old = part.column("matches").to_pylist()
                yield extended(
                    part,
                    n_words=pa.array([len(w) for w in words], pa.int64()),
                    matches=pa.array([o + new.get(k, []) for k, o in enumerate(old)], MATCH_TYPE),
                )

        found = found.mapInArrow(search, found.schema)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns."""
    own = {c: f"own {c}" for c in ("n_words", "matches") if c in docs.columns}
    clean = find_matches(docs.withColumnsRenamed(own), benchmark, window).where("size(matches) = 0")
    return clean.drop("n_words", "matches").withColumnsRenamed({n: o for o, n in own.items()}).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words lie in benchmark windows, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_matches(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.expr("size(array_distinct(flatten(transform(matches, m -> sequence(m.start, m.start + m.length - 1)))))")
    items = F.expr("array_sort(array_distinct(filter(transform(matches, m -> m.item_id), i -> i is not null)))")
    return found.select(
        "doc_id",
        "n_words",
        hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
