"""Remove every copy of long byte strings that occur more than once.

A text is a string of UTF-8 bytes.  Every byte covered by a string of ``width``
bytes that also starts anywhere else (in another document or elsewhere in the
same one, overlaps included) is removed, the first copy too.  Matches never
cross documents and are judged on the input.

No suffix array is built.  To sort suffixes of the whole corpus by their text, each
would have to carry that text, or the ranks of the cover positions in it, to its
bucket: many times the size of the input.  Only equality matters here, so
``repeats`` looks for anchors at the positions of a difference cover that occur
more than once, and then compares the strings around them by 64-bit hashes, one
hash bucket at a time.  Memory depends on the bucket, not the corpus.

A NULL text is empty.  Repeated rows are documents of their own.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.chunks import Chunk, restore_rest
from pantry.llm.repeats import COVER_273, Search, Sequence, map_chunks, runs
from pantry.sources.tables import read_table

WINDOW_BYTES = 400
SCHEMA = "doc_id long, text binary, rest string, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>"
# A random 64-bit number for each byte value.
BYTE_SYMBOLS = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def read_bytes(chunk: Chunk) -> Sequence:
    data = np.frombuffer(chunk.data, np.uint8)
    return Sequence(chunk.ends, lambda a, b: BYTE_SYMBOLS[data[a:b]])


def _keep(chunk: Chunk, covered: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    rows, start = [], 0
    for doc_id, rest, text, end in zip(chunk.ids, chunk.rest, chunk.texts(), ends.tolist(), strict=True):
        mask = covered[start:end]
        removed = runs(mask).tolist()
        kept = np.frombuffer(text, np.uint8)[~mask].tobytes() if removed else text
        spans = [{"start": a, "end": b} for a, b in removed]
        rows.append((doc_id, kept, rest, len(text), len(text) - len(kept), spans))
        start = end
    out = pd.DataFrame(rows, columns=["doc_id", "text", "rest", "n_bytes", "n_removed", "removed"])
    return out.astype({"doc_id": "Int64"})


def remove_repeated_strings(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with ``text`` as the remaining bytes (binary: a cut may split a letter).

    Adds n_bytes (before), n_removed and the removed runs as byte positions.
    ``width`` must be at least 273, the period of the difference cover.
    """
    search = Search(read_bytes, width, COVER_273, keep_first=False)
    return restore_rest(map_chunks(docs, search, _keep, SCHEMA), docs)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated strings, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
