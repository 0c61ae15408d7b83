"""Whiten embeddings: uncorrelated components of unit variance.

Executors sum the vectors and the products of their centred entries, so that only
matrices of the vectors' width reach the driver. The eigenvectors of the covariance
are found in float32 and then refined by matrix products in extended precision (Ogita
and Aishima's iteration), which about doubles the number of right digits each time. Where
eigenvalues are too close to tell their vectors apart, the small problem inside
their common subspace is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries are counted in steps of 1 / STEPS from -OFFSET / STEPS on.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
#: Eigenvalues closer than so many times the error of the vectors are solved together.
CLOSE = 100
_MAX_REFINEMENTS = 12


def _refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """One refinement of approximate eigenvectors x of a symmetric matrix, and how far off they were."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ (a @ x)
    r, s = (r + r.T) / 2, (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    error = np.linalg.norm(off) + np.linalg.norm(a) * np.linalg.norm(r)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > CLOSE * error
    x = x + x @ np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > CLOSE * error) + 1):
        if len(cluster) > 1:  # taken from their mean, the eigenvalues of a cluster differ enough
            part = x[:, cluster]
            inner = part.T @ (a @ part - values[cluster].mean() * part)
            x[:, cluster] = part @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1][:, ::-1]
    return x, error


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, highest first, and its unit eigenvectors as columns, in double precision."""
    scale = np.abs(a).max(initial=0) or 1.0
    a = (a / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(_MAX_REFINEMENTS):
        x, error = _refined(a, x)
        if error < len(a) * np.finfo(float).eps:  # the last step left nothing but rounding
            break
    x /= np.linalg.norm(x, axis=0)
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64) * scale, x[:, order].astype(np.float64)


def _usable(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole (of the width, with finite entries only), and their entries as counted steps."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    whole = (sizes == width) & (sizes > 0)
    at = np.flatnonzero(whole)
    matrix = entries[np.repeat(whole, sizes)].reshape(len(at), width)
    finite = np.isfinite(matrix).all(axis=1)
    return at[finite], np.floor(STEPS * matrix[finite]).astype(np.int64) + OFFSET


def _total(vectors: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a matrix computed from each batch of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + compute(_usable(batch.column(0), width)[1])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["i", "row"])

    parts = vectors.mapInArrow(run, f"i int, row array<{kind}>").select("i", F.posexplode("row").alias("j", "value"))
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (sums.column(c).to_numpy() for c in ("i", "j", "value"))
    total = np.zeros((i.max(initial=-1) + 1, j.max(initial=-1) + 1), value.dtype)
    total[i, j] = value
    return total


@dataclass
class Whitening:
    """A fitted whitening: a vector's entries less ``sums / n``, times ``matrix``."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray  # one column for each component
    explained: list[float]  # each component's share of the variance
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        near = self.sums // self.n
        return (x - near) - (self.sums - self.n * near) / self.n


def fit(vectors: DataFrame, column: str = "embedding", *, components: int = COMPONENTS) -> Whitening:
    """Fit a whitening to all whole vectors of a column."""
    vectors = vectors.select(column)
    widths = vectors.groupBy(F.size(column).alias("width")).count().where("width > 0")
    widest = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = widest.width if widest else 0
    sums = _total(vectors, width, lambda x: np.append(len(x), x.sum(axis=0))[None], "long") if width else np.zeros((1, 1), np.int64)
    model = Whitening(int(sums[0, 0]) if sums.size else 0, sums[0, 1:] if sums.size else np.zeros(0, np.int64), np.zeros((width, 0)), [], 0.0)
    if not model.n:
        return model

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _total(vectors, width, products, "double") / model.n
    values, x = eigenvectors((covariance + covariance.T) / 2)
    real = int((values > width * np.finfo(float).eps * values[0]).sum()) if values[0] > 0 else 0
    count = min(components, real)
    if count:
        model.matrix = x[:, :count] / np.sqrt(values[:count])
        model.explained = (values[:count] / np.trace(covariance)).tolist()

        def whitened_products(x: np.ndarray) -> np.ndarray:
            whitened = model.centred(x) @ model.matrix
            return whitened.T @ whitened

        model.identity_error = float(np.abs(_total(vectors, width, whitened_products, "double") / model.n - np.eye(count)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", *, keep: list[str]) -> DataFrame:
    """The columns to keep of every whole vector, with ``whitened`` (one double for each
    component) and ``deviation``: the squared distance of n times the vector's steps from their sums.

    Vectors are left out if they are null, hold null or non-finite entries, or have
    another length than most. Repeated rows each count. Components without variance are
    not returned, so equal vectors, or a single one, have none. A deviation beyond a long is null.
    """
    added = T.StructType.fromDDL("deviation long, whitened array<double>")
    source = vectors.select(*[vectors[c] for c in keep], vectors[column].alias("__vector"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = _usable(batch.column(len(keep)), len(model.sums))
            if not len(at):
                continue
            centred = model.centred(x)
            exact = ((model.n * x - model.sums) ** 2).sum(axis=1)  # right modulo 2 ** 64
            beyond = model.n**2 * (centred**2).sum(axis=1) > 2.0**63 * (1 - 1e-9)
            whitened = centred @ model.matrix
            ends = np.arange(len(at) + 1, dtype=np.int32) * whitened.shape[1]
            columns = [c.take(pa.array(at)) for c in batch.columns[:-1]]
            columns += [pa.array(exact, mask=beyond), pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
