"""Near-duplicate recipes: pairs of urls with almost the same ingredients.

Similarity is the Jaccard index of the sets of maximal Unicode letter runs in
the cleaned ingredients.  Candidates come from MinHash locality-sensitive
hashing (Broder 1997; banding as in Leskovec, Rajaraman and Ullman, "Mining
of Massive Datasets", ch. 3): each distinct token set gets ``bands * rows``
min-hashes, and two sets become candidates when all min-hashes of some band
agree.  Every candidate is then
checked with its exact Jaccard index, so no listed pair is below the
threshold.  Bands and rows are chosen by the threshold: at 0.8, with 31 bands
of 8 rows, a pair is found with probability 1 - (1 - 0.8^8)^31 > 0.99.

Identical token sets are merged before hashing, so a set shared by many urls
is hashed once; its url pairs all have Jaccard 1 and are listed from the
(set, url) table directly.
"""

import random
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.session import ship_package
from pantry.sources.storage import materialize

LETTER_RUN = r"\p{L}+"


def token_sets(current: DataFrame, min_tokens: int = 3) -> DataFrame:
    """(url, set_id, tokens) for recipes with at least ``min_tokens`` tokens."""
    tokens = F.array_sort(F.array_distinct(F.regexp_extract_all("ingredients", F.lit(LETTER_RUN), 0)))
    rows = current.where(F.col("ingredients").isNotNull()).select("url", tokens.alias("tokens"))
    rows = rows.where(F.size("tokens") >= min_tokens)
    # Letter runs cannot contain U+0001, so the joined string identifies the set.
    return rows.withColumn("set_id", F.sha2(F.array_join("tokens", "\u0001"), 256))


# Prime modulus of the min-hash permutations h -> (a*h + b) mod p.
_PRIME = 2147483647


def _permutations(n: int, seed: int = 20240101):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(1, _PRIME), rnd.randrange(0, _PRIME)) for _ in range(n)]
    return np.array([a for a, _ in pairs], dtype=np.int64), np.array([b for _, b in pairs], dtype=np.int64)


def _signature_udf(n: int):
    a, b = _permutations(n)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        def one(h):
            h = np.asarray(h, dtype=np.int64)
            return ((a[:, None] * h[None, :] + b[:, None]) % _PRIME).min(axis=1)

        return hashes.map(one)

    return signature


def _signed(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """The sets with a number, a sketch and one bucket for every band.

    Each token is hashed once on the JVM; the ``bands * rows`` min-hash
    functions are random linear permutations of that hash modulo a prime,
    evaluated for a whole set at once with numpy in Arrow batches.  A band's
    bucket is the hash of its place and its ``rows`` min-hashes.  The sketch
    has bit ``hash % 64`` set for every token.
    """
    ship_package()
    base = F.transform("tokens", lambda t: F.pmod(F.xxhash64(t), F.lit(_PRIME)))
    signature = _signature_udf(bands * rows)(base)
    sketch = F.expr("aggregate(tokens, 0L, (bits, t) -> bits | shiftleft(1L, CAST(pmod(xxhash64(t), 64L) AS INT)))")
    buckets = F.array(*[F.xxhash64(F.lit(i), F.slice("sig", i * rows + 1, rows)) for i in range(bands)])
    return (
        sets.withColumn("number", F.monotonically_increasing_id())
        .withColumn("sig", signature)
        .select("number", "set_id", "tokens", F.size("tokens").alias("size"), sketch.alias("sketch"), buckets.alias("buckets"))
    )


def _candidates(signed: DataFrame, threshold: float) -> DataFrame:
    """(a, b) numbers of sets that share a bucket and may reach the threshold.

    Short lists of common words share many buckets, so their pairs grow much
    faster than the recipes.  Nearly all are told apart by their sketches
    inside the join and never leave it: every bit in which two sketches differ
    is a token that only one set has, and at a Jaccard index J such tokens are
    (1 - J) / (1 + J) of both sizes together.
    """
    banded = signed.select("number", "size", "sketch", F.explode("buckets").alias("bucket"))
    left, right = banded.alias("l"), banded.alias("r")
    differing = F.bit_count(F.col("l.sketch").bitwiseXOR(F.col("r.sketch")))
    allowed = (F.col("l.size") + F.col("r.size")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-6)
    near = (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.number") < F.col("r.number")) & (differing <= allowed)
    return left.join(right, near).select(F.col("l.number").alias("a"), F.col("r.number").alias("b")).distinct()


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def banding(threshold: float) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with a chance of 99.6%.

    More rows make a band more selective; their number falls with the
    threshold so that one band matches with a chance of at least 16%.
    """
    rows = min(8, max(1, int(log(0.16) / log(min(threshold, 0.99)))))
    return ceil(log(0.004) / log(1 - min(threshold, 0.99) ** rows)), rows


def near_duplicate_recipes(
    current: DataFrame, threshold: float = 0.8, bands: int | None = None, rows: int | None = None
) -> DataFrame:
    """Pairs (url_a < url_b) whose ingredient token sets have Jaccard >= threshold.

    Bands and rows follow from the threshold unless both are given.
    """
    if bands is None or rows is None:
        bands, rows = banding(threshold)
    # The (url, set) table feeds the hashing and both url expansions; write
    # it once so the current state is not recomputed for each use.
    members = materialize(token_sets(current), "token-sets")
    sets = members.select("set_id", "tokens").dropDuplicates(["set_id"])
    signed = materialize(_signed(sets, bands, rows), "minhash-sets")
    set_a = signed.select(F.col("number").alias("a"), F.col("set_id").alias("id_a"), F.col("tokens").alias("ta"))
    set_b = signed.select(F.col("number").alias("b"), F.col("set_id").alias("id_b"), F.col("tokens").alias("tb"))
    scored = (
        _candidates(signed, float(threshold))
        .join(set_a, "a")
        .join(set_b, "b")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), jaccard(F.col("ta"), F.col("tb")).alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(float(threshold)))
    )
    urls_a = members.select(F.col("set_id").alias("a"), F.col("url").alias("u"))
    urls_b = members.select(F.col("set_id").alias("b"), F.col("url").alias("w"))
    across = scored.join(urls_a, "a").join(urls_b, "b").select(
        F.least("u", "w").alias("url_a"), F.greatest("u", "w").alias("url_a2"), "jaccard"
    )
    across = across.select("url_a", F.col("url_a2").alias("url_b"), "jaccard").where(
        F.col("url_a") < F.col("url_b")
    )
    same_a = members.select("set_id", F.col("url").alias("url_a"))
    same_b = members.select("set_id", F.col("url").alias("url_b"))
    within = (
        same_a.join(same_b, "set_id")
        .where(F.col("url_a") < F.col("url_b"))
        .select("url_a", "url_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)
