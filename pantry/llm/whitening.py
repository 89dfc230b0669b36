"""Whitened embeddings: their leading principal components, each with variance one.

All statistics cover every usable vector.  Each task adds up its own share, and
Spark sums these shares, so what reaches the driver is the size of the
covariance matrix and depends on the vectors' length only.  Vectors are centred
before they are multiplied, since a large common offset would otherwise cost
the covariance its precision.

The components are eigenvectors of the covariance matrix, taken from contour
integrals (see ``spectrum``).  Those without variance can't be whitened and are
left out, so there may be fewer than asked for.

Vectors that are NULL or hold NULL or non-finite entries take no part and are
dropped from the result.  Shorter vectors are filled up.  Repeated rows count,
and are returned, each.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import extended, map_batches
from pantry.llm.spectrum import leading_eigenvectors
from pantry.sources.tables import read_table

COMPONENTS = 8
# Values per row of the table in which the tasks' shares are summed.
PART = 64
BATCH_ROWS = 4096
USABLE = "forall({0}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


class Whitening(NamedTuple):
    """``(vector - sums / n) @ axes`` is whitened; ``explained`` are the components' shares of all variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    fill: float


def usable(rows: DataFrame, column: str) -> DataFrame:
    return rows.where(USABLE.format(f"`{column}`"))


def as_matrix(column: pa.Array, width: int, fill: float) -> Iterator[np.ndarray]:
    """The vectors as rows of one length, a few thousand at a time."""
    for start in range(0, len(column), BATCH_ROWS):
        part = column.slice(start, BATCH_ROWS)
        lengths = np.diff(part.offsets.to_numpy())
        values = part.flatten().to_numpy(zero_copy_only=False)
        out = np.full((len(part), width), fill, values.dtype)
        out[np.arange(width) < lengths[:, None]] = values
        yield out


def summed(rows: DataFrame, column: str, width: int, fill: float, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``of`` makes of a matrix of them: an array of values of the Spark type ``kind``."""

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(m) for batch in batches for m in as_matrix(batch.column(0), width, fill))
        if not isinstance(total, int):
            parts = np.pad(total, (0, -len(total) % PART)).reshape(-1, PART)
            columns = [pa.array(np.arange(len(parts))), *(pa.array(c) for c in parts.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", *(f"v{k}" for k in range(PART))])

    shares = rows.select(F.col(f"`{column}`").alias("vector")).mapInArrow(
        share, ", ".join(["part long", *(f"v{k} {kind}" for k in range(PART))])
    )
    totals = shares.groupBy("part").agg(*(F.sum(f"v{k}") for k in range(PART))).collect()
    return np.array([value for row in sorted(totals) for value in row[1:]])


def covariance(rows: DataFrame, column: str, width: int, n: int, centre: np.ndarray, fill: float) -> np.ndarray:
    """Covariance with divisor ``n``; ``centre`` is the mean up to rounding, which is made good."""

    def moments(vectors: np.ndarray) -> np.ndarray:
        centred = vectors - centre
        return np.append(centred.T @ centred, centred.sum(0))

    found = summed(rows, column, width, fill, moments, "double")[: width * (width + 1)] / n
    rest = found[width * width :]
    return found[: width * width].reshape(width, width) - np.outer(rest, rest)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS, fill: float = 0) -> Whitening:
    """Fit on every usable vector; ``fill`` stands for the missing entries of shorter ones.

    Vectors of whole numbers (array<long>) have exact ``sums``.
    """
    rows = usable(vectors, column)
    whole = vectors.schema[column].dataType.elementType.typeName() == "long"
    width = rows.agg(F.max(F.size(f"`{column}`"))).first()[0] or 0
    totals = summed(rows, column, width, fill, lambda m: np.append(m.sum(0), len(m)), "long" if whole else "double")
    if not width or not len(totals):
        return Whitening(0, np.zeros(width), np.zeros((width, 0)), np.zeros(0), fill)
    n, sums = int(totals[width]), totals[:width]
    matrix = covariance(rows, column, width, n, sums / n, fill)
    values, axes = leading_eigenvectors((matrix + matrix.T) / 2, components)
    return Whitening(n, sums, axes / np.sqrt(values), values / matrix.trace(), fill)


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """The usable rows of ``vectors`` with a column ``whitened`` (array<double>), which replaces one of that name."""
    position = [name for name in vectors.columns if name != "whitened"].index(column)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = as_matrix(batch.column(position), len(fitted.sums), fitted.fill)
            found = [((m - fitted.sums / fitted.n) @ fitted.axes).ravel() for m in parts]
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * fitted.axes.shape[1]
            yield extended(batch, whitened=pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.zeros(0)])))

    rows = usable(vectors.drop("whitened"), column)
    return map_batches(rows.withColumn("whitened", F.lit(None).cast("array<double>")), project)


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of ``whitened`` is from the identity, in its worst entry; 0 without components."""
    width = fitted.axes.shape[1]
    found = covariance(whitened, "whitened", width, fitted.n, np.zeros(width), 0) if width else np.zeros((0, 0))
    return float(np.abs(found - np.eye(width)).max(initial=0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component, over entries in steps of 1/1024.

    ``deviation`` is the vector's squared distance from the mean times n squared,
    exactly; it is NULL where that exceeds a 64-bit number.
    """
    offset = 100_000
    rows = usable(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = rows.select("vec_id", F.expr(f"transform(embedding, c -> floor(1024 * double(c)) + {offset})").alias("x"))
    fitted = fit_whitening(vectors, "x", fill=offset)
    whitened = whiten(vectors, "x", fitted)
    apart = F.zip_with("x", F.lit([int(s) for s in fitted.sums]), lambda x, s: fitted.n * F.coalesce(x, F.lit(offset)) - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit([float(e) for e in fitted.explained]).cast("array<double>")
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(whitened, fitted)).alias("identity_error"),
    )
