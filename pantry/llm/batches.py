"""Arrow batches of documents cut to a bounded amount of text."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with the column's values as UTF-8 bytes; NULL is empty.

    A part ends once it holds ``SLICE_BYTES``, so a long text is at most one part of its own.
    """
    for batch in batches:
        values = batch.column(column).cast(pa.large_binary())
        start, size, texts = 0, 0, []
        for k in range(batch.num_rows):
            texts.append(values[k].as_py() or b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES or k == batch.num_rows - 1:
                yield batch.slice(start, k + 1 - start), texts
                start, size, texts = k + 1, 0, []


def extended(part: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with further columns; one of the same name takes the place of the old."""
    kept = {n: part.column(n) for n in part.schema.names if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def map_batches(docs: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``docs`` with new values in its columns, which keep their names and types.

    Names with a dot or a backtick, which ``mapInArrow`` can't look up, are set aside meanwhile.
    """
    plain = {name: f"column {k}" for k, name in enumerate(docs.columns) if "." in name or "`" in name}
    renamed = docs.withColumnsRenamed(plain)
    return renamed.mapInArrow(function, renamed.schema).toDF(*docs.columns)
