"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places into prefix, middle and suffix, counted in code
points.  Most are then written with the middle last, each part behind its mark:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle;
* ``plain``: as it is, for a share of the documents, for empty ones, and for
  those whose text already holds a mark.

All choices follow from a hash of the seed and the doc_id, so a repeated or
restarted job gives the same output.

The places are found without decoding whole texts.  A rolling hash over the
last bytes cuts a text into chunks where its content says so, which gives the
passages that documents share the same chunks wherever they stand.  A chunk's
summary (its code points, and whether it holds a mark) is remembered by the
chunk's content and computed once per task while it stays in memory.  Adding up
the counts finds the chunk that holds a cut, and only that one is searched.
Marks that lie across chunks are sought at their boundaries.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import extended, map_batches, slices
from pantry.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
MARK_BYTES = 3
# Documents in a hundred that are rearranged, and those of them written suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20
SEED = "1"

# A chunk ends where the hash of the last 16 bytes has ten zero bits, so after 1 KiB on average.
WINDOW_STEPS = (1, 2, 4, 8)
END_BITS = 10
LONGEST_CHUNK = 1 << 14
SEGMENT = 1 << 20
CACHE_BYTES = 32 << 20
BYTE_HASHES = np.random.default_rng(13).integers(0, 2**32, 256, np.uint32)


def chunk_ends(data: bytes) -> np.ndarray:
    """Ascending ends of the chunks of ``data``; they depend on the bytes before them only."""
    reach = sum(WINDOW_STEPS)
    found = []
    for low in range(0, len(data), SEGMENT):
        first = max(0, low - reach)
        hashes = BYTE_HASHES[np.frombuffer(data, np.uint8, min(len(data), low + SEGMENT) - first, first)]
        for step in WINDOW_STEPS:
            hashes = np.concatenate([hashes[:step], hashes[step:] + (hashes[:-step] * np.uint32(0x9E3779B1 ** step % 2**32))])
        found.append(np.flatnonzero(hashes[low - first :] >> np.uint32(32 - END_BITS) == 0) + low + 1)
    ends = np.unique(np.concatenate([*found, [len(data)]]).astype(np.int64)) if data else np.zeros(0, np.int64)
    gaps = np.diff(ends, prepend=0)
    if gaps.max(initial=0) <= LONGEST_CHUNK:
        return ends
    starts = ends - gaps
    return np.concatenate([np.append(np.arange(a + LONGEST_CHUNK, b, LONGEST_CHUNK), b) for a, b in zip(starts, ends)])


def starts_of_code_points(data: bytes) -> np.ndarray:
    """True for each byte that begins a code point in UTF-8."""
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80


class ChunkSummaries:
    """(code points, holds a mark) of chunks, remembered by content up to a number of bytes."""

    def __init__(self, most: int = CACHE_BYTES):
        self.most, self.held, self.known = most, 0, {}

    def of(self, chunk: bytes) -> tuple[int, bool]:
        found = self.known.get(chunk)  # compares the bytes themselves, not only their hash
        if found is None:
            found = int(starts_of_code_points(chunk).sum()), any(mark in chunk for mark in MARKS)
            if self.held + len(chunk) > self.most:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


class MeasuredText:
    """A text with the code points in each of its chunks."""

    def __init__(self, data: bytes, summaries: ChunkSummaries):
        self.data, self.ends = data, chunk_ends(data)
        starts = [0, *self.ends.tolist()]
        counts, self.marked = [], False
        for start, end in zip(starts, starts[1:]):
            count, marked = summaries.of(data[start:end])
            across = data[max(0, start - MARK_BYTES + 1) : start + MARK_BYTES - 1]
            self.marked |= marked or any(mark in across for mark in MARKS)
            counts.append(count)
        self.until = np.cumsum(counts, dtype=np.int64)
        self.n = int(self.until[-1]) if counts else 0

    def byte_of(self, place: int) -> int:
        """Where the code point number ``place`` begins, or the text's end."""
        if place == self.n:
            return len(self.data)
        chunk = int(np.searchsorted(self.until, place, "right"))
        start, before = (int(self.ends[chunk - 1]), int(self.until[chunk - 1])) if chunk else (0, 0)
        inside = starts_of_code_points(self.data[start : int(self.ends[chunk])])
        return start + int(np.flatnonzero(inside)[place - before])


def rearranged(doc_id: int | None, text: bytes, summaries: ChunkSummaries, seed: str = SEED) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    measured = MeasuredText(text, summaries)
    n = measured.n
    if not text or measured.marked or plain % 100 >= REARRANGED:
        return n, "plain", None, None, text
    first, second = sorted((one % (n + 1), two % (n + 1)))
    a, b = measured.byte_of(first), measured.byte_of(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return n, "spm", first, second - first, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return n, "psm", first, second - first, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, seed: str = SEED) -> DataFrame:
    """``docs`` with n, form, prefix_chars, middle_chars and output; columns of these names are replaced.

    A NULL text counts as empty.  Rows without doc_id are cut alike, as are rows
    that repeat one.
    """
    new = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    docs = docs.drop(*new).withColumns({name: F.lit(None).cast(kind) for name, kind in new.items()})

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for part, texts in slices(batches):
            ids = part.column("doc_id").to_pylist()
            columns = zip(*(rearranged(i, t, summaries, seed) for i, t in zip(ids, texts, strict=True)), strict=True)
            kinds = {name: pa.int64() if kind == "long" else pa.string() for name, kind in new.items()}
            yield extended(
                part,
                **{
                    name: pa.array(values, pa.binary()).cast(kind) if name == "output" else pa.array(values, kind)
                    for (name, kind), values in zip(kinds.items(), columns, strict=True)
                },
            )

    return map_batches(docs, rearrange)


def original_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, "|".join(mark.decode() for mark in MARKS))  # the first is empty
    one, two, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut, with digests of its new form and of the text rebuilt from that."""
    done = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
