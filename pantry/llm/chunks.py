"""Documents grouped into chunks of bounded size, the unit of the array operators.

A chunk row holds a few megabytes of text: the documents' ids, the size of each
text in bytes, and all texts joined and compressed.  Operators that hash every
position of a text run numpy over one chunk at a time, so a task's memory does
not depend on the size of its partition.  The table is written once to the
shared folder: later passes see the same chunks, and a lost executor costs no
more than rereading its files.

Columns other than the id and the text travel along as one JSON string.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.sources.storage import materialize

CHUNK_BYTES = 4 << 20
CHUNK_SCHEMA = "chunk_id long, ids array<long>, sizes array<long>, rest array<string>, n_bytes long, body binary"
# Keeps what JSON would cut off by default.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
NO_ID = np.iinfo(np.int64).max


class Chunk(NamedTuple):
    """Documents in order of their id (NULL last); ``ends`` are byte offsets in ``data``."""

    ids: list
    rest: list
    ends: np.ndarray
    data: bytes

    def texts(self) -> Iterator[bytes]:
        start = 0
        for end in self.ends.tolist():
            yield self.data[start:end]
            start = end


def carried_columns(docs: DataFrame) -> list[T.StructField]:
    return [f for f in docs.schema.fields if f.name not in ("doc_id", "text")]


def with_rest(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): all further columns packed into one JSON string."""
    extra = [F.col(f"`{f.name}`") for f in carried_columns(docs)]
    rest = F.to_json(F.struct(*extra), JSON_OPTIONS) if extra else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), rest.alias("rest"))


def restore_rest(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo :func:`with_rest`: ``docs``'s columns in their order, then the new ones."""
    fields = carried_columns(docs)
    new = [c for c in df.columns if c not in ("doc_id", "text", "rest") and c not in docs.columns]
    parsed = F.from_json("rest", T.StructType(fields), JSON_OPTIONS) if fields else F.lit(None)
    names = {f.name for f in fields}
    return df.withColumn("rest", parsed).select(
        *(F.col("rest").getField(c).alias(c) if c in names else F.col(c) for c in docs.columns), *new
    )


def document_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[list[tuple]]:
    """Lists of (doc_id, text bytes, rest), each closed once it holds ``limit`` bytes."""
    held, size = [], 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for k in range(batch.num_rows):
            text = texts[k].as_py() or b""
            held.append((batch.column("doc_id")[k].as_py(), text, batch.column("rest")[k].as_py()))
            size += len(text)
            if size >= limit:
                yield held
                held, size = [], 0
    if held:
        yield held


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for n, docs in enumerate(document_batches(batches, CHUNK_BYTES)):
        docs.sort(key=lambda d: NO_ID if d[0] is None else d[0])
        body = b"".join(d[1] for d in docs)
        columns = [
            pa.array([first + n], pa.int64()),
            pa.array([[d[0] for d in docs]], pa.list_(pa.int64())),
            pa.array([[len(d[1]) for d in docs]], pa.list_(pa.int64())),
            pa.array([[d[2] for d in docs]], pa.list_(pa.string())),
            pa.array([len(body)], pa.int64()),
            pa.array([squeeze(body)], pa.binary()),
        ]
        names = ["chunk_id", "ids", "sizes", "rest", "n_bytes", "body"]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def pack(docs: DataFrame) -> DataFrame:
    """The chunk table of ``docs``, written to the shared folder; a NULL text is empty."""
    return materialize(with_rest(docs).mapInArrow(_pack, CHUNK_SCHEMA), "text-chunks")


def unpack(row) -> Chunk:
    """The chunk in one row of the chunk table (a tuple from ``itertuples``)."""
    ids = [None if i is None or i != i else int(i) for i in row.ids]
    body = zstandard.ZstdDecompressor().decompress(row.body, max_output_size=max(1, row.n_bytes))
    return Chunk(ids, list(row.rest), np.cumsum(np.asarray(row.sizes, np.int64)), body)


def planes(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all first bytes first: like bytes lie together and compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending hashes as the planes of their differences."""
    return planes(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)


def bucket_slices(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Split ascending hashes into ``buckets`` equal ranges; yields those that hold any."""
    of = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(of)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(hashes)], strict=True):
        if b > a:
            yield int(of[a]), slice(a, b)

