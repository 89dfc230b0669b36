"""Exact top-k search by inner product over sharded vectors.

Every shard builds a ball tree: a node knows the centre and radius of its
vectors, so no inner product below it can exceed q.centre + |q| * radius.  A
block of queries visits nodes in order of this bound.  Each query leaves a node
out if its bound is below the query's current k-th score, and the search ends
when all do.

Shards are stored as one row each.  A shard's own queries search it first; the
k-th scores found there travel with them to all shards, which then prune from
the start.  A shard meets one block of queries after another with the same tree,
and returns at most k hits per query.  These are ranked once more.
"""

import io
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.sources.storage import materialize
from pantry.sources.tables import read_table

TOP = 20
SHARD_ROWS = 1 << 14
LEAF_ROWS = 256
HITS = "query_id long, vec_id long, score long"
SHARDS = "shard long, width long, ids binary, vectors binary, query_ids binary, queries binary, least binary"


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple


def build(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Split at the median between two far-apart vectors until a leaf is small enough."""
    own = vectors[rows]
    centre = own.mean(0)
    away = ((own - centre) ** 2).sum(1)
    parts = ()
    if len(rows) > LEAF_ROWS and away.max() > 0:
        one = own[away.argmax()]
        other = own[((own - one) ** 2).sum(1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        half = len(rows) // 2
        parts = (build(vectors, rows[order[:half]]), build(vectors, rows[order[half:]]))
    return Ball(centre, float(np.sqrt(away.max())), rows, parts)


def search(tree: Ball, vectors: np.ndarray, ids: np.ndarray, block: "Block", k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query of a block the k best of one tree that score its ``least`` or more, ties to smaller ids.

    Returns the hits as arrays of query numbers, ids and scores.  ``block.least`` rises with the k-th scores.
    """
    queries, least = block.vectors, block.least
    lengths = np.sqrt((queries**2).sum(1))
    top = np.full((len(queries), k), -np.inf)
    found = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))]

    def entry(ball: Ball, asking: np.ndarray) -> tuple:
        bounds = queries[asking] @ ball.centre + lengths[asking] * ball.radius
        bounds += 1e-6 * (1 + np.abs(bounds))  # rounding must not lose a tie
        return -bounds.max(initial=-np.inf), next(order), ball, asking, bounds

    order = count()
    heap = [entry(tree, np.arange(len(queries)))]
    while heap:
        _, _, ball, asking, bounds = heappop(heap)
        asking = asking[bounds >= least[asking]]
        if not len(asking):
            continue
        for part in ball.parts:
            heappush(heap, entry(part, asking))
        if not ball.parts:
            scores = queries[asking] @ vectors[ball.rows].T
            scores[ids[ball.rows] == block.ids[asking, None]] = -np.inf
            top[asking] = -np.partition(-np.hstack([top[asking], scores]), k - 1)[:, :k]
            least[asking] = np.maximum(least[asking], top[asking].min(1))
            query, row = np.nonzero((scores >= least[asking, None]) & (scores > -np.inf))
            found.append((asking[query], ids[ball.rows[row]], scores[query, row]))
    query, hits, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((hits, -scores, query))
    query, hits, scores = query[order], hits[order], scores[order]
    good = (np.arange(len(query)) - np.searchsorted(query, query) < k) & (scores >= least[query])
    return query[good], hits[good], scores[good]


class Block(NamedTuple):
    """Queries with the least score that may still count for each."""

    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray


def _numbers(data: bytes, kind: type, width: int) -> np.ndarray:
    """Rows of a stored matrix, filled up with zeros to the given width."""
    rows = np.load(io.BytesIO(data))
    return np.pad(rows, [(0, 0), (0, width - rows.shape[1])]).astype(kind)


def _stored(array: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, array)
    return out.getvalue()


def _shard(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """One row for a shard: its vectors, and its queries with the k-th scores that it gives them."""
    ids, width = pdf["vec_id"].to_numpy(np.int64), pdf["vector"].map(len).max()
    vectors = np.array([np.pad(v, (0, width - len(v))) for v in pdf["vector"]], float).reshape(-1, width)
    asked = pdf["asked"].to_numpy(bool)
    block = Block(ids[asked], vectors[asked], np.full(asked.sum(), -np.inf))
    search(build(vectors, np.arange(len(ids))), vectors, ids, block, k)
    row = (pdf["shard"].iloc[0], width, *map(_stored, (ids, vectors, *block)))
    return pd.DataFrame([row], columns=[c.split()[0] for c in SHARDS.split(", ")])


def _search_shards(pdfs: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Rows come by shard: first its vectors, then all blocks of queries."""
    for pdf in pdfs:
        for row in pdf.itertuples():
            if row.source < 0:
                own, ids = row, np.load(io.BytesIO(row.ids))
                tree = None
                continue
            width = max(own.width, row.width)
            if tree is None or width > vectors.shape[1]:
                vectors = _numbers(own.vectors, float, width)
                tree = build(vectors, np.arange(len(ids)))
            block = Block(
                np.load(io.BytesIO(row.query_ids)), _numbers(row.queries, float, vectors.shape[1]), np.load(io.BytesIO(row.least))
            )
            query, hits, scores = search(tree, vectors, ids, block, k)
            yield pd.DataFrame({"query_id": block.ids[query], "vec_id": hits, "score": scores.astype(np.int64)})


def best_of(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: str, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows that the SQL condition ``queries`` selects.

    Each is compared with all rows but its own.  ``vectors`` holds vec_id and vector (integers).  Rows where either is NULL
    take no part; of rows that repeat a vec_id the smallest vector counts, and
    shorter vectors are filled up with zeros.
    """
    known = vectors.where("vec_id is not null and vector is not null")
    known = materialize(known.groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-vectors")
    shard_count = max(1, -(-known.count() // SHARD_ROWS))
    rows = known.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count)).alias("shard"), F.expr(queries).alias("asked"))
    shards = materialize(rows.groupBy("shard").applyInPandas(lambda pdf: _shard(pdf, k), SHARDS), "search-shards")
    stored = shards.select("shard", F.lit(-1).cast("long").alias("source"), "width", "ids", "vectors")
    asking = shards.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shard_count - 1).cast("long"))).alias("shard"), F.col("shard").alias("source"),
        "width", "query_ids", "queries", "least",
    )
    # A number of rows may hash to no shard, so only stored ones are asked.
    asking = asking.join(shards.select("shard"), "shard", "left_semi")
    both = stored.unionByName(asking, allowMissingColumns=True)
    hits = both.repartition("shard").sortWithinPartitions("shard", "source").mapInPandas(lambda pdfs: _search_shards(pdfs, k), HITS)
    return best_of(hits, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, with components in steps of 1/64."""
    rows = read_table(spark, data_dir, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    vectors = rows.select("vec_id", F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return top_inner_products(vectors, "vec_id % 20 = 0")
