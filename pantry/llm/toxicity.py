"""Score documents for toxicity with a linear-chain conditional random field.

Labels say of whole documents whether they are toxic; spans are not marked.
So the training tokens get their labels first: in a toxic document, a token is
toxic if its word or the beginning of its word occurs in toxic documents far
more often than chance allows (a likelihood-ratio test).  The field then learns
how much each such cue counts and how toxic tokens follow each other.

A text is tagged by the forward-backward algorithm.  Tokens without a cue all
look alike, so a run of them is one power of the transition matrix, and the
work follows the number of cues.  The score is the chance that any cue token is
toxic, taking tokens one by one; the offending spans come with it.

The model is fitted on at most ``SAMPLE_DOCS`` toxic documents and
``OTHERS_EACH`` times as many others, chosen by a hash of their ids.  Everything else runs over all documents.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import extended, slices
from pantry.sources.tables import read_table

SAMPLE_DOCS = 2000
# Documents that aren't toxic for each toxic one, to show which words are common.
OTHERS_EACH = 3
THRESHOLD = 0.3
STEM_LETTERS = (3, 4, 5, 6)
# Likelihood ratio above which a cue is no chance find (about one in 100,000).
LEAST_RATIO = 20.0
# Part of a cue's finds that must lie in toxic documents.
LEAST_SHARE = 0.9
SEQUENCE = 64
STEPS = 40
CACHED_WORDS = 1 << 19

TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
SPANS = "array<struct<start:int,end:int,score:double>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


class Field(NamedTuple):
    """Weight of each cue; log-potentials of a toxic token and of (before, after) pairs."""

    cues: dict[str, float]
    bias: float
    pairs: np.ndarray


@lru_cache(1 << 16)
def cues_of(token: str) -> list[str]:
    """The word of a token without case and outer punctuation, and the word's beginnings."""
    word = EDGES.sub("", token.lower())
    return [word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) >= n)] if word else []


def beyond_chance(bad: int, good: int, share: float) -> bool:
    """Whether ``bad`` of ``bad + good`` finds in toxic documents are too many for a toxic share of ``share``."""
    part = bad / (bad + good)
    if part <= max(LEAST_SHARE, share):
        return False
    ratio = 2 * bad * log(part / share)
    if good:
        ratio += 2 * good * log((1 - part) / (1 - share))
    return ratio >= LEAST_RATIO


def telling_cues(texts: list[str], toxic: list[int]) -> set[str]:
    """Cues that toxic documents hold more often than chance allows.

    Copies of a toxic document repeat all its words.  So a cue must pass the
    test a second time with its distinct neighbours counted, not its documents.
    """
    share = sum(toxic) / max(1, len(toxic))
    seen = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        seen[label].update({c for token in set(TOKEN.findall(text)) for c in cues_of(token)})
    found = {c for c, bad in seen[1].items() if beyond_chance(bad, seen[0][c], share)}
    contexts = (defaultdict(set), defaultdict(set))
    for text, label in zip(texts, toxic, strict=True):
        tokens = ["", *TOKEN.findall(text), ""]
        told = {t: hits for t in set(tokens) if (hits := found.intersection(cues_of(t)))}
        for before, token, after in zip(tokens, tokens[1:], tokens[2:], strict=False):
            for cue in told.get(token, ()):
                contexts[label][cue].add((before, after))
    return {c for c in found if beyond_chance(len(contexts[1][c]), len(contexts[0][c]), share)}


def marginals(scores: np.ndarray, pairs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a batch of sequences, padded at the end to equal length.

    Returns the chance of each token to be toxic and each sequence's expected
    pair counts; padding has chance zero and is in no pair.
    """
    length = scores.shape[1]
    real = np.arange(length) < lengths[:, None]
    emit = np.stack([np.ones_like(scores), np.exp(scores)], axis=2)
    step = np.exp(pairs)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, length):
        forward[:, t] = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        backward[:, t] = (backward[:, t + 1] * emit[:, t + 1]) @ step.T
        backward[:, t] /= backward[:, t].sum(1, keepdims=True)
        backward[~real[:, t + 1], t] = 1
    both = forward * backward
    pair = forward[:, :-1, :, None] * step * (emit * backward)[:, 1:, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(2) * real, (pair * real[:, 1:, None, None]).sum(1)


def fit(texts: list[str], toxic: list[int]) -> Field:
    """Maximise the likelihood of the tokens' labels by gradient steps, with a small penalty."""
    cues = sorted(telling_cues(texts, toxic))
    if not cues:
        return Field({}, -10.0, np.zeros((2, 2)))
    number = {c: k for k, c in enumerate(cues)}
    where, which, labels, lengths = [], [], [], []
    plain = Counter()
    for text, label in zip(texts, toxic, strict=True):
        tokens = TOKEN.findall(text)
        told = {t: [number[c] for c in cues_of(t) if c in number] for t in set(tokens)}
        held = [told[t] for t in tokens]
        for low in range(0, len(tokens), SEQUENCE):
            part = held[low : low + SEQUENCE]
            if not any(part):
                plain[len(part)] += 1
                continue
            for t, found in enumerate(part):
                where += [len(labels) * SEQUENCE + t] * len(found)
                which += found
            labels.append([bool(found) and label for found in part] + [0] * (SEQUENCE - len(part)))
            lengths.append(len(part))
    # Sequences without any cue differ only in length: one of each length stands for all.
    times = np.array([1] * len(labels) + list(plain.values()), float)
    y = np.array(labels + [[0] * SEQUENCE] * len(plain), float)
    lengths = np.array(lengths + list(plain))
    where, which = np.array(where, np.int64), np.array(which, np.int64)
    inside = np.arange(1, SEQUENCE) < lengths[:, None]
    true_pairs = np.array([
        [times @ ((y[:, :-1] == a) & (y[:, 1:] == b) & inside).sum(1) for b in (0, 1)] for a in (0, 1)
    ])
    weights = np.concatenate([np.full(len(cues), 2.0), [-5.0], np.zeros(4)])
    speed = np.full(len(weights), 1e-8)
    for _ in range(STEPS):
        scores = np.bincount(where, weights[which], y.size).reshape(y.shape) + weights[len(cues)]
        chance, pairs = marginals(np.clip(scores, -30, 30), weights[-4:].reshape(2, 2), lengths)
        off = y - chance
        slope = np.concatenate([
            np.bincount(which, off.ravel()[where], len(cues)),
            [times @ off.sum(1)],
            (true_pairs - np.tensordot(times, pairs, 1)).ravel(),
        ]) - 0.05 * weights
        speed += slope**2
        weights += 0.7 * slope / np.sqrt(speed)
    return Field(dict(zip(cues, weights[: len(cues)].tolist(), strict=True)), float(weights[len(cues)]), weights[-4:].reshape(2, 2))


class Tagger:
    """Applies a field to texts, remembering the weights of a bounded number of words."""

    def __init__(self, field: Field):
        self.field, self.known = field, {}
        self.plain = np.exp(field.pairs) * np.array([1.0, exp(field.bias)])
        self.plain /= abs(np.linalg.eigvals(self.plain)).max()

    def weight(self, token: str) -> float | None:
        """Summed weight of a token's cues; None if it has none."""
        if token not in self.known:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = [self.field.cues[c] for c in cues_of(token) if c in self.field.cues]
            self.known[token] = sum(found) if found else None
        return self.known[token]

    def tag(self, text: str) -> tuple[float, list[dict]]:
        """The score of a text and its toxic spans, in characters."""
        told = {t: w for t in set(TOKEN.findall(text)) if (w := self.weight(t)) is not None}
        if not told:
            return 0.0, []
        at, spans, scores, total = [], [], [], 0
        for total, match in enumerate(TOKEN.finditer(text), 1):
            if match[0] in told:
                at.append(total - 1)
                spans.append(match.span())
                scores.append(np.array([1.0, exp(min(30.0, told[match[0]] + self.field.bias))]))
        step = np.exp(self.field.pairs)
        gaps = [np.linalg.matrix_power(self.plain, b - a - 1) @ step for a, b in zip(at, at[1:], strict=False)]
        first = np.ones(2) if at[0] == 0 else np.array([1.0, exp(self.field.bias)]) @ np.linalg.matrix_power(self.plain, at[0] - 1) @ step
        forward = [first * scores[0]]
        for gap, score in zip(gaps, scores[1:], strict=True):
            forward.append(forward[-1] @ gap * score)
            forward[-1] /= forward[-1].sum()
        backward = [np.linalg.matrix_power(self.plain, total - at[-1] - 1) @ np.ones(2)]
        for gap, score in zip(gaps[::-1], scores[:0:-1], strict=True):
            backward.append(gap @ (score * backward[-1]))
            backward[-1] /= backward[-1].sum()
        both = np.array(forward) * np.array(backward[::-1])
        chance = both[:, 1] / both.sum(1)
        found = [{"start": a, "end": b, "score": float(c)} for (a, b), c in zip(spans, chance, strict=True) if c >= 0.5]
        return float(np.clip(1 - np.prod(1 - chance), 0, 1)), found


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> Field:
    """Fit on up to ``most`` toxic and ``OTHERS_EACH`` times as many other documents with a label.

    ``labels`` holds doc_id and toxic (0 or 1); of repeated rows the larger counts.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        for label, limit in ((1, most), (0, OTHERS_EACH * most))
    ]
    # Some thousand rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return fit([r.text or "" for r in rows], [int(r.toxic) for r in rows])


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and the toxic ``spans``; columns of these names are replaced.

    A NULL or empty text scores 0.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(field)
        for part, texts in slices(batches):
            done = [tagger.tag(t.decode()) for t in texts]
            yield extended(
                part, score=pa.array([s for s, _ in done], pa.float64()), spans=pa.array([s for _, s in done], SPAN_TYPE)
            )

    docs = docs.drop("score", "spans").select("*", F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))
    return docs.mapInArrow(score, docs.schema)


def held_out() -> Column:
    """A quarter of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, and the decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = fit_on_labels(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
