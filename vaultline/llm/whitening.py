"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X that never leaves the workers.  Each step makes
one pass over it: every block of rows forms its part of u = Xv and at once its share of X'u, and only
the sums, one number a dimension, come back.  Left vectors are as long as the table is, so they are
kept as the small weights that make them out of X.  Both sides are fully orthogonalised against all
vectors before.  What remains is a bidiagonal matrix of the size of one embedding, whose singular
values and vectors give the deviations and the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored

# Entries become whole numbers, so that sums over any number of rows are exact.
STEPS, SHIFT = 64, 1_000_000
BLOCK_ROWS = 8192
LARGEST_LONG = float(2**63 - 1024)


@dataclass
class Whitening:
    """What whitening needs to know: row count, sums per dimension, components (columns), their variances and all variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean; the difference is taken in whole numbers before it is divided."""
        return (self.rows * x - self.sums) / self.rows

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def pack_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors as blocks of whole numbers, stored: ids, size (dimensions) and x.

    Leaves out vectors that are null or empty or hold a null or non-finite entry.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                x = np.floor(STEPS * rows.column(1).flatten().to_numpy()).astype(np.int64).reshape(-1, size) + SHIFT
                ids = rows.column(0).to_numpy(zero_copy_only=False)
                for start in range(0, len(x), BLOCK_ROWS):
                    part = slice(start, start + BLOCK_ROWS)
                    yield pa.RecordBatch.from_arrays([pa.array([ids[part].tobytes()]), pa.array([int(size)], pa.int32()), pa.array([x[part].tobytes()])], ["ids", "size", "x"])

    v = F.col(vector_column).cast("array<double>")
    usable = (F.size(v) > 0) & ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & F.coalesce(usable, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), v.alias("v"), F.size(v).alias("size"))
    return stored(rows.mapInArrow(pack, "ids binary, size int, x binary"), "vectors")


def _sum_over(blocks: DataFrame, size: int, share) -> np.ndarray | None:
    """Add up the arrays that ``share`` makes of each block of rows; None without blocks.

    Every task sends back one small array, in the order of the tasks, so that repeated runs agree.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                part = share(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["total", "kind"])

    parts = blocks.select("x").mapInArrow(work, "total binary, kind string").collect()
    return sum(np.frombuffer(r["total"], r["kind"]) for r in parts) if parts else None


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # twice is enough for full precision
        for b in basis:
            vector = vector - b * (b @ vector)
    return vector


def bidiagonalise(product, size: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (columns) and the bidiagonal matrix B with XV = UB, U's columns orthonormal.

    ``product(z)`` returns |Xz|^2 and X'Xz, one pass over the rows.  Where a direction is used up,
    as with equal singular values, the next one starts anew, so that none is missed.
    """
    rng = np.random.default_rng(seed)
    right: list[np.ndarray] = []
    weights, images = np.zeros((size, 0)), np.zeros((size, 0))  # U = X weights, images = X'U
    b = np.zeros((size, size))
    scale = 0.0
    v, beta = rng.standard_normal(size), 0.0
    v /= np.linalg.norm(v)
    for k in range(size):
        right.append(v)
        z = v - beta * weights[:, -1] if k and beta else v
        squares, image = product(z)
        common = weights.T @ image
        alpha = np.sqrt(max(0.0, squares - common @ common))
        scale = max(scale, alpha, beta)
        live = alpha > 1e-10 * scale
        if k and beta:
            b[k - 1, k] = beta
        if live:
            b[k, k] = alpha
            image, weight = (image - images @ common) / alpha, (z - weights @ common) / alpha
        else:
            image, weight = np.zeros(size), np.zeros(size)
        weights, images = np.column_stack([weights, weight]), np.column_stack([images, image])
        if k + 1 < size:
            rest = _orthogonal(image - alpha * v if live else image, right)
            beta = float(np.linalg.norm(rest))
            if beta <= 1e-10 * scale:
                rest, beta = _orthogonal(rng.standard_normal(size), right), 0.0
            v = _orthogonal(rest / np.linalg.norm(rest), right)
            v /= np.linalg.norm(v)
    return np.column_stack(right), b


def learn_whitening(blocks: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit on all rows of the blocks; None without rows.  Directions without variance are left out."""
    counted = _sum_over(blocks, size, lambda x: np.append(x.sum(0), len(x)))
    if counted is None:
        return None
    fit = Whitening(int(counted[-1]), counted[:-1], np.zeros((size, 0)), np.zeros(0), 0.0)

    def product(z: np.ndarray) -> tuple[float, np.ndarray]:
        def share(x: np.ndarray) -> np.ndarray:
            rows = fit.centred(x)
            u = rows @ z
            return np.append(u @ rows, u @ u)

        out = _sum_over(blocks, size, share)
        return out[-1], out[:-1]

    right, b = bidiagonalise(product, size)
    _, deviations, turned = np.linalg.svd(b)
    variances = deviations ** 2 / fit.rows
    kept = [i for i in range(min(components, size)) if variances[i] > 1e-12 * max(variances[0], 1e-300)]
    return Whitening(fit.rows, fit.sums, right @ turned.T[:, kept], variances[kept], float(variances.sum()))


def whiten_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32) -> DataFrame:
    """Project all vectors on their main components, each scaled to a variance of one.

    An entry c counts as floor(64 c) + 1000000.  Returns a row per vector and component: the id,
    component (from 1, by falling variance), n (vectors used), deviation (sum over dimensions of
    (n x - S)^2 with S the sums over all vectors; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of the whitened
    values is from the identity, at most).

    Rows with a null id and vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are vectors of another length than the most common one (of equally common ones, the longest).
    Repeated rows count as often as they occur.  Fewer components come back when the vectors vary in
    fewer directions; none when all are equal.
    """
    spark = vectors.sparkSession
    packed = pack_vectors(vectors, id_column, vector_column)
    sizes = packed.groupBy("size").agg(F.sum(F.length("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    size = sizes[0]["size"] if sizes else 0
    # Few tasks with many blocks each: what they send back grows with the cluster and not with the table.
    blocks = packed.filter(F.col("size") == size).coalesce(4 * spark.sparkContext.defaultParallelism).persist()
    try:
        fit = learn_whitening(blocks, size, components) if size else None
        width = len(fit.variances) if fit else 0
        error = None
        if width:
            def spread(x: np.ndarray) -> np.ndarray:
                white = fit.whiten(x)
                return np.append((white.T @ white).reshape(-1), white.sum(0))

            sums = _sum_over(blocks, size, spread) / fit.rows
            means = sums[width * width:]
            error = float(np.abs(sums[:width * width].reshape(width, width) - np.outer(means, means) - np.eye(width)).max())
    finally:
        blocks.unpersist()
    schema = f"`{id_column}` long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column(0), batch.column(1)):
                ids, x = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size)
                away = fit.rows * x - fit.sums
                fits = (away.astype(float) ** 2).sum(1) < LARGEST_LONG
                deviation = pa.array(np.repeat((away * away).sum(1), width), mask=np.repeat(~fits, width))
                n = len(x) * width
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, width)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))), pa.array(np.full(n, fit.rows)), deviation,
                     pa.array(fit.whiten(x).reshape(-1)), pa.array(np.tile(fit.variances / fit.total, len(x))), pa.array(np.full(n, error))],
                    [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.filter(F.col("size") == size).select("ids", "x").mapInArrow(project, schema)
