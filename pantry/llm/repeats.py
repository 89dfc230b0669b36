"""Find windows of text that occur more than once in a corpus, by difference-cover anchors.

A difference cover D modulo a period v has, for every distance between two
positions, two residues in D that far apart.  So if two windows of ``width``
symbols are equal, then within their first v symbols lies a pair of aligned
cover positions, and the ``width - v + 1`` symbols from there on are equal too.
The search goes in two steps:

1. hash the anchors, which start at cover positions only, and find those that
   occur more than once;
2. extend them: hash whole windows only where a repeated anchor can lie inside,
   and find the windows that repeat.

Each step sends hashes from the chunks to hash buckets, where one bucket at a
time is sorted, and returns two bits for each: does it occur in other chunks,
and in an earlier place.  A chunk sends each distinct hash once, so a passage
that a third of all documents share adds one entry per chunk, not one per
document.  No pairs of occurrences are formed.  Whole texts are hashed with the
anchors: where every copy goes, only the first of identical texts is extended.

Windows are compared by 64-bit hashes; for N candidate windows a given window
is wrongly taken for a repeat with a chance of about N / 2^64.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.chunks import (
    NO_ID,
    Chunk,
    bucket_slices,
    from_planes,
    pack,
    pack_sorted,
    planes,
    unpack,
    unpack_sorted,
)
from pantry.sources.storage import materialize

# Perfect difference sets: every distance modulo the period occurs exactly once.
COVER_13 = (13, (0, 1, 3, 9))
COVER_273 = (273, (1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256))

BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 18
# Text bytes per hash bucket: keeps a bucket's hashes to some tens of megabytes.
BUCKET_BYTES = 8 << 20
SENT = "bucket long, chunk_id long, hashes binary, owners binary"
REPLY = "chunk_id long, bucket long, elsewhere binary, later binary"


class Sequence(NamedTuple):
    """Symbols of a chunk's documents in a row; ``ends`` are counted in symbols."""

    ends: np.ndarray
    symbols: Callable[[int, int], np.ndarray]


class Search(NamedTuple):
    """What repeats: ``read`` turns a chunk into symbols, ``width`` is the window length.

    With ``keep_first``, the first occurrence by (doc_id, position) is not a repeat.
    """

    read: Callable[[Chunk], Sequence]
    width: int
    cover: tuple[int, tuple[int, ...]]
    keep_first: bool


def rolling(part: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hashes of all windows, built from windows of 1, 2, 4, ... symbols."""
    total, done, block, size, power = None, 0, part, 1, BASE
    while True:
        if width & size:
            m = len(part) - done - size + 1
            tail = block[done : done + m]
            total = tail if total is None else total[:m] * np.uint64(power) + tail
            done += size
        if done == width:
            return total
        block = block[:-size] * np.uint64(power) + block[size:]
        size, power = size * 2, power * power % 2**64


def window_hashes(seq: Sequence, width: int, starts: np.ndarray) -> np.ndarray:
    """Hashes of the windows at ascending ``starts``, computed a segment at a time."""
    out = np.empty(len(starts), np.uint64)
    length = int(seq.ends[-1]) if len(seq.ends) else 0
    for low in range(0, length, SEGMENT):
        a, b = np.searchsorted(starts, (low, low + SEGMENT))
        if a < b:
            part = seq.symbols(low, min(length, low + SEGMENT + width - 1))
            out[a:b] = rolling(part, width)[starts[a:b] - low]
    return out


def inside(seq: Sequence, starts: np.ndarray, width: int) -> np.ndarray:
    """The starts whose window ends within its own document."""
    if not len(starts):
        return starts
    return starts[starts + width <= seq.ends[np.searchsorted(seq.ends, starts, "right")]]


def anchor_starts(seq: Sequence, search: Search) -> np.ndarray:
    period, cover = search.cover
    length = int(seq.ends[-1]) if len(seq.ends) else 0
    starts = (np.arange(0, length, period)[:, None] + np.array(cover)).ravel()
    return inside(seq, starts[starts < length], search.width - period + 1)


def marked(length: int, starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Mask of positions within [start - before, start + after) of any start."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, np.maximum(starts - before, 0), 1)
    np.add.at(steps, np.minimum(starts + after, length), -1)
    return np.cumsum(steps[:-1]) > 0


def anchor_hashes(chunk: Chunk, seq: Sequence, search: Search) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors start; their hashes, followed by one for each whole text."""
    starts = anchor_starts(seq, search)
    hashes = window_hashes(seq, search.width - search.cover[0] + 1, starts)
    whole = np.fromiter(map(xxhash.xxh64_intdigest, chunk.texts()), np.uint64, len(chunk.ids))
    return starts, np.concatenate([hashes, whole])


def owners_of(chunk: Chunk, seq: Sequence, starts: np.ndarray) -> np.ndarray:
    ids = np.array([NO_ID if i is None else i for i in chunk.ids], np.int64)
    return ids[np.searchsorted(seq.ends, starts, "right")]


def rows_to_send(chunk_id: int, hashes: np.ndarray, buckets: int, owner: Callable | None = None) -> pd.DataFrame:
    """One row per bucket: the chunk's distinct hashes and, if asked for, the first document of each."""
    values, first = np.unique(hashes, return_index=True)
    rows = [
        (bucket, chunk_id, pack_sorted(values[part]), planes(owner(first[part])) if owner else None)
        for bucket, part in bucket_slices(values, buckets)
    ]
    return pd.DataFrame(rows, columns=["bucket", "chunk_id", "hashes", "owners"])


def answer_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sort one bucket and tell each chunk, hash by hash, what other chunks hold.

    Places are ordered by owner, if there are any, and then by chunk.
    """
    pdf = pdf.sort_values("chunk_id")
    parts = [unpack_sorted(h) for h in pdf["hashes"]]
    hashes = np.concatenate(parts)
    if pdf["owners"].iloc[0] is None:
        order = np.argsort(hashes, kind="stable")
    else:
        order = np.lexsort((np.concatenate([from_planes(o).view(np.int64) for o in pdf["owners"]]), hashes))
    same = hashes[order[1:]] == hashes[order[:-1]]
    later, elsewhere = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    elsewhere[order[:-1]] = same
    elsewhere |= later
    ends = np.cumsum([len(p) for p in parts])
    bits = [[np.packbits(x).tobytes() for x in np.split(flags, ends[:-1])] for flags in (elsewhere, later)]
    return pd.DataFrame({"chunk_id": pdf["chunk_id"], "bucket": pdf["bucket"], "elsewhere": bits[0], "later": bits[1]})


def answers(back: pd.DataFrame, values: np.ndarray, buckets: int, flag: str) -> np.ndarray:
    """The returned bits, in the order of the distinct hashes that were sent."""
    found = dict(zip(back["bucket"], back[flag], strict=True))
    parts = [
        np.unpackbits(np.frombuffer(found[bucket], np.uint8), count=part.stop - part.start)
        for bucket, part in bucket_slices(values, buckets)
    ]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


class Candidates(NamedTuple):
    """Window starts to compare, and which documents have a copy of their whole text."""

    starts: np.ndarray
    copied: np.ndarray


def candidates(chunk: Chunk, seq: Sequence, search: Search, back: pd.DataFrame, buckets: int) -> Candidates:
    """Windows that hold a repeated anchor, outside later copies of whole texts."""
    anchors, hashes = anchor_hashes(chunk, seq, search)
    values, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = (counts > 1) | answers(back, values, buckets, "elsewhere")
    length = int(seq.ends[-1])
    near = marked(length, anchors[repeated[inverse[: len(anchors)]]], search.cover[0] - 1, 1)
    whole = inverse[len(anchors) :]
    if not search.keep_first:
        not_first = first[whole] != np.arange(len(anchors), len(hashes))
        not_first |= answers(back, values, buckets, "later")[whole]
        near &= ~np.repeat(not_first, np.diff(seq.ends, prepend=0))
    return Candidates(inside(seq, np.flatnonzero(near), search.width), repeated[whole])


def _send_anchors(pdfs, search: Search, buckets: int):
    for pdf in pdfs:
        for row in pdf.itertuples():
            chunk = unpack(row)
            yield rows_to_send(row.chunk_id, anchor_hashes(chunk, search.read(chunk), search)[1], buckets)


def _send_windows(pdf: pd.DataFrame, back: pd.DataFrame, search: Search, buckets: int) -> pd.DataFrame:
    row = next(pdf.itertuples())
    chunk = unpack(row)
    seq = search.read(chunk)
    starts = candidates(chunk, seq, search, back, buckets).starts
    owner = (lambda first: owners_of(chunk, seq, starts[first])) if search.keep_first else None
    return rows_to_send(row.chunk_id, window_hashes(seq, search.width, starts), buckets, owner)


def _finish(pdf: pd.DataFrame, back: pd.DataFrame, search: Search, buckets: int, finish: Callable) -> pd.DataFrame:
    chunk = unpack(next(pdf.itertuples()))
    seq = search.read(chunk)
    starts, copied = candidates(chunk, seq, search, back[~back["whole"]], buckets)
    hashes = window_hashes(seq, search.width, starts)
    values, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    back = back[back["whole"]]
    if search.keep_first:
        repeat = np.ones(len(starts), bool)
        repeat[first] = answers(back, values, buckets, "later")
    else:
        repeat = ((counts > 1) | answers(back, values, buckets, "elsewhere"))[inverse]
    covered = marked(int(seq.ends[-1]), starts[repeat], 0, search.width)
    if not search.keep_first:
        sizes = np.diff(seq.ends, prepend=0)
        covered |= np.repeat(copied & (sizes >= search.width), sizes)
    return finish(chunk, covered, seq.ends)


def bucket_count(chunks: DataFrame) -> int:
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)


def map_chunks(docs: DataFrame, search: Search, finish: Callable, schema: str) -> DataFrame:
    """``finish(chunk, covered, ends)`` over all documents, a chunk at a time.

    ``covered`` marks the symbols that lie in a repeated window, and ``ends``
    says where each document's symbols end.  ``finish`` returns a pandas frame
    with the columns of ``schema``.
    """
    chunks = pack(docs)
    buckets = bucket_count(chunks)
    by_chunk = chunks.groupBy("chunk_id")
    anchors = chunks.mapInPandas(partial(_send_anchors, search=search, buckets=buckets), SENT)
    anchors = materialize(anchors.groupBy("bucket").applyInPandas(answer_bucket, REPLY), "repeated-anchors")
    windows = by_chunk.cogroup(anchors.groupBy("chunk_id")).applyInPandas(
        lambda pdf, back: _send_windows(pdf, back, search, buckets), SENT
    )
    windows = windows.groupBy("bucket").applyInPandas(answer_bucket, REPLY)
    back = anchors.withColumn("whole", F.lit(False)).unionByName(windows.withColumn("whole", F.lit(True)))
    return by_chunk.cogroup(back.groupBy("chunk_id")).applyInPandas(
        lambda pdf, back: _finish(pdf, back, search, buckets, finish), schema
    )


def runs(mask: np.ndarray) -> np.ndarray:
    """(start, end) of each maximal run of True, as rows."""
    return np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]))).reshape(-1, 2)
