"""Whitening embeddings: rotated to their principal components and scaled to unit variance.

Spark counts and sums the vectors, takes their covariance around the mean, and projects every
vector.  Only the covariance, whose size is that of the dimension squared, is taken apart on one
machine: single-precision eigenvectors are cheap, and a few matrix multiplications in extended
precision then correct all of them at once (Ogita and Aishima).  That step divides by the gaps
between eigenvalues, so eigenvalues too close to each other are first told apart by a small
problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import store

COMPONENTS = 16
# A component with less than this part of the largest variance has none that could be scaled to one.
_NO_VARIANCE = 1e-12


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    a = np.asarray(matrix, np.longdouble) / scale
    identity = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        r, s = identity - x.T @ x, x.T @ a @ x
        # Small gaps would blow up what rounding makes of the two halves, so both become the same.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        spread = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float)))
        order = np.argsort(-values)
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= spread
        change = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gaps))
        x = x + x @ change
        groups = np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > spread) + 1)
        for group in groups:
            if len(group) > 1:
                # With their common part taken off, the small differences have all digits of a double.
                own = x[:, group]
                rest = own.T @ (a - values[group].mean() * identity) @ own
                size = np.abs(rest).max() or 1.0
                x[:, group] = own @ np.linalg.eigh((rest / size).astype(float))[1][:, ::-1]
        if len(groups) == len(a) and spread < 1e-16 * len(a):
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column without nulls as one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Moments:
    """Number, sums and covariance (divided by the number) of some vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less their mean.  A whole number near it goes first, so no digits are lost."""
        near = self.sums // self.n
        return (vectors - near).astype(float) - (self.sums - near * self.n).astype(float) / self.n


def moments(vectors: DataFrame) -> Moments | None:
    """The moments of the column ``vector``, in two passes; none for an empty table.

    Sums of whole numbers are exact.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString()

    def totals(rows: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(rows, start=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    def summed(of_batch, kind: str) -> np.ndarray:
        cells = vectors.select("vector").mapInArrow(
            lambda batches: totals((of_batch(_matrix(b.column("vector"))) for b in batches if b.num_rows)),
            f"cell int, value {kind}")
        found = sorted(cells.groupBy("cell").agg(F.sum("value")).collect())  # as many rows as the matrix has cells
        return np.array([value for _, value in found])

    n = vectors.count()
    if n == 0:
        return None
    result = Moments(n, summed(lambda m: m.sum(axis=0), kind), np.empty(0))

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = result.centred(matrix)
        return centred.T @ centred

    size = len(result.sums)
    result.covariance = summed(products, "double").reshape(size, size) / n
    return result


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, dict[str, object]]:
    """``(vec_id, deviation, whitened)`` for every vector, and facts about the fit.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole or real numbers; other columns are
    ignored.  Rows whose vector is null, empty or holds a null are left out, and so are those of
    another length than most.  Equal vectors count once in the fit, and get equal results.

    ``whitened`` has one value for each of the first ``components`` principal components, fewer if there
    are not so many with variance.  ``deviation`` is the sum over dimensions of ``(n * x - sum) ** 2``, null
    where that exceeds a 64-bit integer.  The facts are ``n`` (different vectors), ``explained`` (each component's
    share of the variance) and ``identity_error`` (largest difference between the covariance of the whitened
    vectors and the identity matrix).  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = vectors.schema["vector"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    usable = vectors.select("vec_id", F.col("vector").cast("array<bigint>" if whole else "array<double>").alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", lambda v: v.isNull()))
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    usable = usable.where(F.size("vector") == (lengths.size if lengths else 0))
    different = store(usable.select("vector").distinct(), "vectors")
    schema = "vec_id long, deviation long, whitened array<double>"
    found = moments(different)
    if found is None:
        return spark.createDataFrame([], schema), {"n": 0, "explained": [], "identity_error": None}
    values, axes = eigenvectors(found.covariance)
    kept = min(components, int((values > _NO_VARIANCE * max(values[0], 0)).sum()))
    projection = axes[:, :kept] / np.sqrt(values[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column("vector"))
                rough = ((found.centred(matrix) * found.n) ** 2).sum(axis=1)
                exact = ((matrix * found.n - found.sums) ** 2).sum(axis=1)
                rows = (found.centred(matrix) @ projection).ravel()
                ends = pa.array(np.arange(batch.num_rows + 1) * kept, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(exact.astype(np.int64), mask=rough > 9.2e18),
                     pa.ListArray.from_arrays(ends, rows)], ["vec_id", "deviation", "whitened"])

    error = None
    if kept:
        of_fit = different.select(F.lit(0).cast("long").alias("vec_id"), "vector").mapInArrow(project, schema)
        error = float(np.abs(moments(of_fit.select(F.col("whitened").alias("vector"))).covariance - np.eye(kept)).max())
    facts = {"n": found.n, "explained": [float(v) for v in values[:kept] / np.trace(found.covariance)], "identity_error": error}
    return usable.mapInArrow(project, schema), facts


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``whiten`` with a row for each vector and component, numbered from 1, and the facts beside it."""
    rows, facts = whiten(vectors, components)
    explained = F.array(*[F.lit(v) for v in facts["explained"]]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(facts["n"]).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(facts["identity_error"]).cast("double").alias("identity_error"))
