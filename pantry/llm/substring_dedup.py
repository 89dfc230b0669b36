"""Remove word passages that already occurred earlier in the corpus.

A window is a run of consecutive words within one document.  Every word that
lies in a window whose words also start earlier (in a document with a smaller
doc_id, or further up in the same one) is removed, so the first copy of a
passage stays.  Windows are judged on the input, not on what is left of it.

Words are split at ASCII white space and compared unchanged.  A NULL or empty
text has no words.  Of rows that repeat a doc_id, one counts as the earlier;
rows without doc_id come last.
"""

from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.chunks import Chunk, restore_rest
from pantry.llm.repeats import COVER_13, Search, Sequence, map_chunks, runs
from pantry.sources.tables import read_table

WINDOW_WORDS = 20
SCHEMA = "doc_id long, text string, rest string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def read_words(chunk: Chunk) -> Sequence:
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, t.split()), np.uint64) for t in chunk.texts()]
    symbols = np.concatenate(hashes)
    return Sequence(np.cumsum([len(h) for h in hashes]), lambda a, b: symbols[a:b])


def _keep(chunk: Chunk, covered: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    rows, start = [], 0
    for doc_id, rest, text, end in zip(chunk.ids, chunk.rest, chunk.texts(), ends.tolist(), strict=True):
        mask, words = covered[start:end], text.split()
        kept = (b" ".join(compress(words, ~mask)) if mask.any() else text).decode()
        removed = [{"start": a, "end": b} for a, b in runs(mask).tolist()]
        rows.append((doc_id, kept, rest, len(words), int(mask.sum()), removed))
        start = end
    out = pd.DataFrame(rows, columns=["doc_id", "text", "rest", "n_words", "n_removed", "removed"])
    return out.astype({"doc_id": "Int64"})


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``text`` reduced to the words that stay.

    They are joined by one space; a text that loses nothing stays as it is, and
    NULL becomes empty.

    Adds n_words (before), n_removed and the removed runs as word positions.
    ``window`` must be at least 13, the period of the difference cover.
    """
    search = Search(read_words, window, COVER_13, keep_first=True)
    return restore_rest(map_chunks(docs, search, _keep, SCHEMA), docs)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat earlier text, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )
