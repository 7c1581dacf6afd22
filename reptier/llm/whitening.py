"""Whitening of embeddings: uncorrelated components of variance 1, the strongest first.

Vectors are put on a whole-number grid, so sums over any number of them are exact and do not depend
on the order in which tasks finish. The scatter of the centred vectors is factored by Cholesky with
pivoting, and one-sided Jacobi rotations make the columns of the triangular factor orthogonal: their
squared norms are the eigenvalues of the covariance, their directions the components. Only sums with
one entry per pair of dimensions reach the driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier.llm.common import read_documents

#: Components that are returned at most.
COMPONENTS = 32
#: An entry c becomes floor(SCALE * c); adding a constant to all of them would change no result.
SCALE = 64
#: Pivots below this part of the first one are rounding errors: the vectors span no further dimension.
RANK_TOLERANCE = 1e-13


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is there and has only finite entries, as doubles."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return embeddings.where(vector.isNotNull() & finite).select("vec_id", vector.alias("vector"))


def grid(batch: pa.RecordBatch, size: int | None = None) -> np.ndarray:
    """The vectors of a batch on the whole-number grid, one in a row of ``size`` entries (default: as
    many as the longest has); shorter ones end in zeros."""
    vectors = batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    size = int(lengths.max(initial=0)) if size is None else size
    entries = np.zeros((len(lengths), size))
    entries[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.floor(SCALE * entries).astype(np.int64)


def summed(vectors: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``sums`` gives for each batch, added up where the batches are. The arrays may
    differ in length; only their total, as long as the longest of them, reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            new = sums(batch)
            new, total = (new, total) if len(new) >= len(total) else (total, new)
            new[:len(total)] += total
            total = new
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor F with F F' = ``scatter``: triangular up to the order of its rows, with one column for
    each dimension that the vectors span, from the largest remaining pivot to the smallest."""
    rest, columns = scatter.copy(), []
    first = max(rest.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(rest)):
        at = int(rest.diagonal().argmax())
        if rest[at, at] <= first * RANK_TOLERANCE:
            break
        columns.append(rest[:, at] / np.sqrt(rest[at, at]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[at, :] = rest[:, at] = 0.0
    return np.array(columns).reshape(len(columns), len(rest)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of F F' from the largest to the smallest, and their unit vectors as columns.

    Columns are rotated in pairs until all are orthogonal. The pairs of one turn of a round robin
    share no column, so they are rotated together.
    """
    f = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats, worst = np.arange(f.shape[1]), 1.0
    while worst > 1e-15 * max(len(f), 1) and len(seats) > 1:
        worst = 0.0
        for _ in range(len(seats) - 1):
            left, right = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            a, b = f[:, left], f[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-16 * size
            worst = max(worst, (np.abs(ab[turn]) / size[turn]).max(initial=0.0))
            slope = (bb - aa) / (2 * np.where(turn, ab, 1.0))
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0.0)
            cosine = 1 / np.hypot(1, tangent)
            f[:, left], f[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
    norms = np.sqrt((f * f).sum(0))
    order = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    return norms[order] ** 2, f[:, order] / norms[order]


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), one row for each usable
    vector and component.

    ``n`` vectors are usable: those without null, NaN or infinite entries. ``deviation`` is the exact
    squared distance between n times the vector on the grid and the sum of all, null where a long
    cannot hold it. ``whitened`` is the value of the component, ``explained`` its part of the variance,
    and ``identity_error`` the largest difference between the measured covariance of the whitened values
    and the identity. Components that the vectors do not span are left out, so equal vectors, a single
    one or an empty table give no rows. Vectors shorter than the longest count as ending in zeros;
    repeated rows count each time.
    """
    vectors = usable_vectors(embeddings, column)
    counted = summed(vectors, lambda b: np.concatenate([[b.num_rows], grid(b).sum(0)]), "long")
    n = int(counted[0]) if len(counted) else 0
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double" \
        .format(embeddings.schema["vec_id"].dataType.simpleString())
    if not n:
        return embeddings.sparkSession.createDataFrame([], schema)
    total, size = counted[1:], len(counted) - 1
    middle = total // n
    off = (total - n * middle) / n  # what the mean lies above ``middle``, below 1

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = (grid(batch, size) - middle).astype(np.float64)
        return (centred.T @ centred).ravel()

    covariance = summed(vectors, scatter, "double").reshape(size, size) / n - np.outer(off, off)
    values, directions = jacobi(pivoted_cholesky(covariance))
    values, directions = values[:components], directions[:, :components]
    explained = values / np.trace(covariance)
    to_white = directions / np.sqrt(values)

    def white(batch: pa.RecordBatch) -> np.ndarray:
        return (grid(batch, size) - middle - off) @ to_white

    kept = len(values)
    measured = summed(vectors, lambda b: np.concatenate([white(b).sum(0), (white(b).T @ white(b)).ravel()]), "double") / n
    means, products = measured[:kept], measured[kept:].reshape(kept, kept)
    error = float(np.abs(products - np.outer(means, means) - np.eye(kept)).max(initial=0.0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * grid(batch, size) - total
            too_large = (apart.astype(np.float64) ** 2).sum(1) >= 2.0 ** 63
            deviations = pa.array((apart * apart).sum(1), mask=too_large)
            at = np.repeat(np.arange(batch.num_rows), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(at)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(at), n)), deviations.take(pa.array(at)), pa.array(white(batch).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(at), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of all embeddings of a corpus folder."""
    return whiten(read_documents(spark, root, "embeddings"))
