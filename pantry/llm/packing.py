"""Pack tokenized documents into training sequences of fixed length.

Each document becomes the ids of its text and an end id.  Within a group of
documents of a few megabytes:

* a document longer than a sequence is first cut into full windows;
* the rest, longest first, goes to the open window that it fills best.  A
  segment tree indexed by remaining capacity finds that window;
* pieces of the emptiest windows are then cut to close the gaps of the fullest,
  which leaves one window with room at most.  That one is cut into sequences
  whose lengths are powers of two and need no padding.

Groups are formed within an input split and packed where they are read, so
nothing is shuffled and a task holds one group at a time.  A NULL text counts
as empty and yields the end id alone; repeated rows are packed each.
"""

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.chunks import document_batches, with_rest
from pantry.sources.tables import read_table

SEQUENCE_TOKENS = 1024
GROUP_BYTES = 8 << 20
# Gaps below this many tokens are left open rather than filled with crumbs.
SMALLEST_CUT = 8
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of white space from this length are cut out first: the pattern can't match them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class CapacityTree:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (window, capacity) of the least capacity that holds ``size``."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def _close_gaps(windows: list[list[tuple]], fill: list[int], size: int) -> None:
    """Move pieces, cut where needed, from the emptiest windows into the fullest ones."""
    order = sorted((w for w in range(len(windows)) if fill[w] < size), key=lambda w: -fill[w])
    full, empty = 0, len(order) - 1
    while full < empty:
        to, source = order[full], order[empty]
        gap = size - fill[to]
        if gap < SMALLEST_CUT:
            full += 1
            continue
        doc, start, length = windows[source].pop()
        moved = min(gap, length)
        windows[to].append((doc, start, moved))
        if moved < length:
            windows[source].append((doc, start + moved, length - moved))
        fill[to] += moved
        fill[source] -= moved
        full += fill[to] == size
        empty -= fill[source] == 0


def _cut_at_powers(window: list[tuple], filled: int) -> list[list[tuple]]:
    """One window as several, each as long as a power of two."""
    out, left = [], list(reversed(window))
    for power in (1 << b for b in range(filled.bit_length() - 1, -1, -1)):
        if filled & power:
            room, part = power, []
            while room:
                doc, start, length = left.pop()
                taken = min(room, length)
                part.append((doc, start, taken))
                if taken < length:
                    left.append((doc, start + taken, length - taken))
                room -= taken
            out.append(part)
    return out


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold each token once."""
    windows, fill, rests = [], [], []
    for doc, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            windows.append([(doc, start, size)])
            fill.append(size)
        if length % size:
            rests.append((length % size, doc))
    tree = CapacityTree(size)
    for length, doc in sorted(rests, key=lambda r: (-r[0], r[1])):
        window, capacity = tree.take_tightest(length) or (len(windows), size)
        if window == len(windows):
            windows.append([])
            fill.append(0)
        windows[window].append((doc, lengths[doc] - length, length))
        fill[window] += length
        if capacity > length:
            tree.put(window, capacity - length)
    _close_gaps(windows, fill, size)
    done = []
    for window, filled in zip(windows, fill, strict=True):
        if size - filled < SMALLEST_CUT:
            done.append(window)
        elif filled:
            done += _cut_at_powers(window, filled)
    return done


class Vocabulary:
    """Token ids by the byte-level vocabulary in a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        name = os.path.basename(path)
        self.split = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.whole = tiktoken.Encoding(name, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
                end -= 1  # the last space goes with the word that follows
            ids += self.split.encode(text[start : run.start()], allowed_special="all")
            ids += self.whole.encode_ordinary(text[run.start() : end])
            start = end
        return ids + self.split.encode(text[start:], allowed_special="all")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it came from and where it went.

    ``vocabulary`` is a rank file that every executor can open.  ``ids`` holds
    the piece's tokens as little-endian 32-bit numbers; the pieces of a
    sequence follow each other by ``offset`` without a gap.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(vocabulary)
        sequence = TaskContext.get().partitionId() << 32
        for group in document_batches(batches, GROUP_BYTES):
            tokens = [
                np.array([*known.encode(text.decode()), end_id], "<u4") for _, text, _ in group
            ]
            rows = []
            for window in pack_lengths([len(t) for t in tokens], size):
                offset = 0
                for doc, start, length in window:
                    ids = tokens[doc][start : start + length].tobytes()
                    rows.append((group[doc][0], start, length, ids, len(tokens[doc]), sequence, offset))
                    offset += length
                sequence += 1
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return with_rest(docs.select("doc_id", "text")).mapInArrow(packed, SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
