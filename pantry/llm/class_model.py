"""Score texts with a class-based bigram model in the manner of Brown et al.

Every word belongs to a class, and P(word | before) is the chance of its class
after the class before, times the chance of the word within its class.  Tokens
are words split at ASCII white space, with A-Z in lower case, and one end mark
for each document.

Exchange clustering assigns the classes.  Words start in classes by their first
letters.  In each sweep, every word moves to the class that makes its
neighbours, over the whole corpus, the likeliest: chunks of documents send each
distinct word with counts of its neighbours' classes to hash buckets, and
buckets return the word's count and new class.  Each sweep starts from the
classes of the one before; there are ``SWEEPS`` of them.

Words seen once stand in for words never seen.  They form a class of their own,
whose mass they share evenly with the unknown word, as one more member.
"""

import json
import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.chunks import Chunk, bucket_slices, from_planes, pack, pack_sorted, planes, unpack, unpack_sorted
from pantry.llm.repeats import bucket_count
from pantry.sources.storage import materialize
from pantry.sources.tables import read_table

CLASSES = 32
SWEEPS = 2
END, RARE = 0, 1
END_HASH = xxhash.xxh64_intdigest(b" ")  # no word holds a space
# Weight of a class's overall share when it is mixed into what follows another class.
PRIOR = 5.0
SENT = "bucket long, chunk_id long, hashes binary, old binary, sizes binary, codes binary, counts binary"
RETURNED = "chunk_id long, bucket long, seen binary, classes binary, n_words long, n_once long, n_tokens long"


class Tokens:
    """A chunk's tokens: distinct hashes, each token's place among them, and its document."""

    def __init__(self, chunk: Chunk):
        words = [[*text.lower().split(), b" "] for text in chunk.texts()]
        sizes = [len(w) for w in words]
        flat = [w for doc in words for w in doc]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        self.values, first, self.at = np.unique(hashes, return_index=True, return_inverse=True)
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.learn = np.array([json.loads(r)["learn"] for r in chunk.rest], bool)[self.doc]
        begins = [zlib.crc32(flat[i][:3]) % (CLASSES - 2) + 2 for i in first.tolist()]
        self.classes = np.where(self.values == np.uint64(END_HASH), END, np.array(begins, np.int64))

    def pairs(self, classes: np.ndarray) -> np.ndarray:
        """Class before and class of every token as one number; each text starts after an end mark."""
        own = classes[self.at]
        return np.append(END, own[:-1]) * CLASSES + own


def _pair_rows(parts: Iterable[tuple[np.ndarray, np.ndarray | None]]) -> pd.DataFrame:
    """One row for each pair that occurs in any of the parts (pairs, and how often each counts)."""
    counts = np.zeros(CLASSES**2, np.int64)
    for codes, times in parts:
        counts += np.bincount(codes, times, minlength=CLASSES**2).astype(np.int64)
    return pd.DataFrame({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})


def pair_matrix(pairs: DataFrame) -> np.ndarray:
    """Counts of (class before, class), from at most CLASSES squared rows."""
    counts = np.zeros(CLASSES**2)
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row.pair] = row.n
    return counts.reshape(CLASSES, CLASSES)


def transitions(counts: np.ndarray) -> np.ndarray:
    """log10 P(class | class before), mixed with the class's overall share."""
    share = (counts.sum(0) + 1e-3) / (counts.sum() + CLASSES * 1e-3)
    return np.log10((counts + PRIOR * share) / (counts.sum(1, keepdims=True) + PRIOR))


def _word_rows(chunk_id: int, tokens: Tokens, classes: np.ndarray, buckets: int) -> pd.DataFrame:
    """Distinct words, their classes, and counts of the classes before (0-31) and after (32-63) them."""
    own = classes[tokens.at]
    at = tokens.at[tokens.learn]
    before = np.append(END, own[:-1])[tokens.learn]
    after = np.append(own[1:], END)[tokens.learn]
    keys = np.concatenate([at * 2 * CLASSES + before, at * 2 * CLASSES + CLASSES + after])
    keys, counts = np.unique(keys, return_counts=True)
    word = keys // (2 * CLASSES)
    rows = []
    for bucket, part in bucket_slices(tokens.values, buckets):
        a, b = np.searchsorted(word, (part.start, part.stop))
        sizes = np.bincount(word[a:b] - part.start, minlength=part.stop - part.start)
        codes = (keys[a:b] % (2 * CLASSES)).astype(np.uint8).tobytes()
        old = classes[part].astype(np.uint8).tobytes()
        rows.append((bucket, chunk_id, pack_sorted(tokens.values[part]), old, planes(sizes), codes, planes(counts[a:b])))
    return pd.DataFrame(rows, columns=["bucket", "chunk_id", "hashes", "old", "sizes", "codes", "counts"])


def _send_first(pdfs, buckets: int):
    for pdf in pdfs:
        for row in pdf.itertuples():
            tokens = Tokens(unpack(row))
            yield _word_rows(row.chunk_id, tokens, tokens.classes, buckets)


def _classes(back: pd.DataFrame) -> np.ndarray:
    """The classes that the buckets returned, in the order of a chunk's distinct words."""
    return np.frombuffer(b"".join(back.sort_values("bucket")["classes"]), np.uint8).astype(np.int64)


def _send_again(pdf: pd.DataFrame, back: pd.DataFrame, buckets: int) -> pd.DataFrame:
    row = next(pdf.itertuples())
    return _word_rows(row.chunk_id, Tokens(unpack(row)), _classes(back), buckets)


def _pairs_of(row) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(row.codes, np.uint8).astype(np.int64)
    own = np.repeat(np.frombuffer(row.old, np.uint8), from_planes(row.sizes).astype(np.int64))
    before = codes < CLASSES
    return (codes * CLASSES + own)[before], from_planes(row.counts)[before]


def _sent_pairs(pdfs):
    """A task's counts of (class before, class), from the words that were sent."""
    yield _pair_rows(_pairs_of(row) for pdf in pdfs for row in pdf.itertuples())


def _exchange(pdf: pd.DataFrame, matrix: np.ndarray) -> pd.DataFrame:
    """Count the words of one bucket and move each to its best class."""
    parts = [unpack_sorted(h) for h in pdf["hashes"]]
    values, at = np.unique(np.concatenate(parts), return_inverse=True)
    sizes = np.concatenate([from_planes(s) for s in pdf["sizes"]]).astype(np.int64)
    codes = np.frombuffer(b"".join(pdf["codes"]), np.uint8)
    counts = np.concatenate([from_planes(c) for c in pdf["counts"]]).astype(float)
    near = np.bincount(np.repeat(at, sizes) * 2 * CLASSES + codes, counts, len(values) * 2 * CLASSES)
    near = near.reshape(len(values), 2 * CLASSES)
    seen = near[:, :CLASSES].sum(1)
    chance = transitions(matrix)
    gain = near[:, :CLASSES] @ chance + near[:, CLASSES:] @ chance.T - seen[:, None] * np.log10(matrix.sum(0) + 1)
    classes = gain[:, RARE + 1 :].argmax(1) + RARE + 1
    classes[seen <= 1] = RARE
    classes[values == np.uint64(END_HASH)] = END
    ends = np.cumsum([len(p) for p in parts])[:-1]
    return pd.DataFrame({
        "chunk_id": pdf["chunk_id"],
        "bucket": pdf["bucket"],
        "seen": [planes(x) for x in np.split(seen[at].astype(np.int64), ends)],
        "classes": [x.tobytes() for x in np.split(classes[at].astype(np.uint8), ends)],
        # Each word is counted by the first chunk in its bucket.
        "n_words": np.append(np.count_nonzero(seen), np.zeros(len(parts) - 1, np.int64)),
        "n_once": np.append(np.count_nonzero(seen == 1), np.zeros(len(parts) - 1, np.int64)),
        "n_tokens": np.append(int(seen.sum()), np.zeros(len(parts) - 1, np.int64)),
    })


def _count_documents(pdf: pd.DataFrame, back: pd.DataFrame, total: int, words: int) -> pd.DataFrame:
    """What a document's score needs but for the final transitions."""
    chunk = unpack(next(pdf.itertuples()))
    tokens, back = Tokens(chunk), back.sort_values("bucket")
    seen = np.concatenate([from_planes(s) for s in back["seen"]]).astype(np.int64)
    classes = _classes(back)
    pairs, count = tokens.pairs(classes), seen[tokens.at]
    base = np.log10((count + 1) / (total + words + 1))
    within = np.where(classes[tokens.at] > RARE, np.log10(np.maximum(count, 1)), 0.0)
    n = len(chunk.ids)
    ends = np.cumsum(np.bincount(tokens.doc, minlength=n))
    return pd.DataFrame({
        "doc_id": pd.array(chunk.ids, "Int64"),
        "learn": [json.loads(r)["learn"] for r in chunk.rest],
        "n_tokens": np.bincount(tokens.doc, minlength=n),
        "n_known": np.bincount(tokens.doc, count > 0, n).astype(np.int64),
        "base_score": np.bincount(tokens.doc, base, n),
        "within": np.bincount(tokens.doc, within, n),
        "pairs": [np.sort(p).astype("<u2").tobytes() for p in np.split(pairs, ends[:-1])],
    })


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score) per document.

    ``learn`` selects the documents that the model learns from.  ``score`` is
    the log10 probability of the text and ``base_score`` that of single words
    with one added to each count.  A NULL text counts as empty: one end mark.
    """
    chunks = pack(docs.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn")))
    buckets = bucket_count(chunks)
    by_chunk, back = chunks.groupBy("chunk_id"), None
    for _ in range(SWEEPS):
        if back is None:
            sent = chunks.mapInPandas(lambda pdfs: _send_first(pdfs, buckets), SENT)
        else:
            again = by_chunk.cogroup(back.groupBy("chunk_id"))
            sent = again.applyInPandas(lambda pdf, back: _send_again(pdf, back, buckets), SENT)
        sent = materialize(sent, "class-neighbours")
        pairs = sent.select("old", "sizes", "codes", "counts").mapInPandas(_sent_pairs, "pair long, n long")
        matrix = pair_matrix(pairs)
        moved = sent.drop("old").groupBy("bucket").applyInPandas(lambda pdf: _exchange(pdf, matrix), RETURNED)
        back = materialize(moved, "word-classes")
    words, once, total = (x or 0 for x in back.agg(F.sum("n_words"), F.sum("n_once"), F.sum("n_tokens")).first())
    counted = by_chunk.cogroup(back.groupBy("chunk_id")).applyInPandas(
        lambda pdf, back: _count_documents(pdf, back, total, words),
        "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, within double, pairs binary",
    )
    counted = materialize(counted, "class-pairs")

    def learned_pairs(pdfs):
        yield _pair_rows((np.frombuffer(b"".join(pdf["pairs"]), "<u2"), None) for pdf in pdfs)

    matrix = pair_matrix(counted.where("learn").select("pairs").mapInPandas(learned_pairs, "pair long, n long"))
    spread = -np.log10(np.maximum(matrix.sum(0), 1))
    spread[END], spread[RARE] = 0, -np.log10(once + 1)
    chance = (transitions(matrix) + spread).ravel()

    def scored(pdfs):
        for pdf in pdfs:
            pdf["score"] = pdf["within"] + [chance[np.frombuffer(p, "<u2")].sum() for p in pdf["pairs"]]
            yield pdf[["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"]]

    schema = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"
    return counted.mapInPandas(scored, schema).withColumn("train_tokens", F.lit(total).cast("long"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its probability under the class model and under single words; a seventh is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
