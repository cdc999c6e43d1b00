"""Whiten embeddings along their leading principal components.

The covariance is never formed.  A block of candidate directions is multiplied
by it in passes over the centred vectors.  A Chebyshev polynomial of these
products damps all directions outside the block, QR makes the rest orthogonal
again, and a Rayleigh-Ritz step turns them into components.  This repeats until
the residuals of the wanted components certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.tables import saved

GUARD = 12  # directions carried along beside the wanted ones
DEGREE = 10
GAIN = 1e7  # most that one filter may raise the first component over the damped ones
EXACT = 1e-13  # residual, as a share of the first variance, that rounding leaves
CYCLES = 500
BLOCK = 8192


def _grid(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _packed(size: int):
    """Vectors as blocks of the narrowest integers that hold them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                x = _grid(batch.slice(k, BLOCK), size)
                kind = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= x.min() and x.max() <= np.iinfo(t).max)
                yield pa.RecordBatch.from_pydict({"kind": [kind], "data": [x.astype(kind).tobytes()]})
    return pack


def _blocks(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for kind, data in zip(batch["kind"].to_pylist(), batch["data"]):
        yield np.frombuffer(data.as_buffer(), dtype=kind).reshape(-1, size)


def _totals(blocks: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _blocks(batch, size):
                x = x.astype(np.int64)  # halves are summed apart, so no sum leaves 64 bits
                yield pa.RecordBatch.from_pydict({
                    "place": np.arange(size + 1), "high": np.append((x >> 32).sum(axis=0), 0),
                    "low": np.append((x & 0xFFFFFFFF).sum(axis=0), len(x))})

    sums = blocks.mapInArrow(add, "place bigint, high bigint, low bigint").groupBy("place").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    found = {r["place"]: (int(r["high"]) << 32) + int(r["low"]) for r in sums.collect()}
    return found.get(size, 0), [found.get(k, 0) for k in range(size)]


def _covariance_times(blocks: DataFrame, n: int, mean: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The product of the covariance with a few columns, summed over all centred vectors."""
    size = len(mean)

    def product(columns: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(columns.shape)
            for batch in batches:
                for x in _blocks(batch, size):
                    x = x - mean
                    total += x.T @ (x @ columns)
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel() / n})

        sums = blocks.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
        out = np.zeros(columns.size)
        for row in sums.collect():
            out[row["place"]] = row["value"]
        return out.reshape(columns.shape)

    return product


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator without negative ones, and their vectors as columns.

    ``product`` applies the operator to columns of length ``size``.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, count + GUARD))))[0]
    last = np.inf
    for _ in range(CYCLES):
        image = product(basis)
        within = basis.T @ image
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = max(values[0], 0.0)
        off = np.linalg.norm(image - basis * values, axis=0)[:count].max()
        # Rounding may leave a little more than EXACT; then the residual no longer falls.
        if off <= EXACT * top or (off <= 1e3 * EXACT * top and off > last / 2):
            return values[:count], basis[:, :count]
        last = off
        half = values[-1] / 2
        if half <= EXACT * top:
            filtered = image  # nothing is left outside the block
        else:
            reach = top / half - 1
            degree = int(np.clip(np.log(2 * GAIN) / np.arccosh(max(reach, 1 + 1e-9)), 1, DEGREE))
            first = step = 1 / reach
            before, filtered = basis, (image - half * basis) * (step / half)
            for _ in range(degree - 1):
                after = 1 / (2 / first - step)
                before, filtered = filtered, (2 * after / half) * (product(filtered) - half * filtered) - step * after * before
                step = after
        basis = np.linalg.qr(filtered / np.maximum(np.linalg.norm(filtered, axis=0), 1e-300))[0]
    raise RuntimeError("the components did not converge")


def whiten(vectors: DataFrame, count: int = 4, key: str = "vec_id", column: str = "embedding", scale: int = 256) -> DataFrame:
    """Coordinates of every vector on the leading components, scaled to unit variance.

    Entries are first rounded down to whole multiples of 1 / ``scale``.  Mean
    and components come from the distinct rounded vectors, so copies don't
    pull on them.  Returns one row per vector and component: ``key``,
    ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times ``n`` squared), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened distinct vectors is from the identity).

    - Vectors that are null, shorter than the longest, or hold null or
      non-finite entries are left out.
    - Repeated rows and rows without ``key`` are vectors like any other.
    - Directions without variance are no components: fewer rows come back, and
      none for an empty table or one whose vectors are all equal.
    - ``deviation`` is null where it exceeds a 64-bit integer.
    """
    schema = f"{key} bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    entry = F.col(f"`{column}`")
    size = vectors.agg(F.max(F.size(entry))).first()[0] or 0
    if size <= 0:
        return spark.createDataFrame([], schema)

    def sound(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    rows = vectors.where((F.size(entry) == size) & F.forall(entry, sound)).select(
        F.col(f"`{key}`").cast("bigint").alias(key), F.transform(entry, lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    # Equal vectors are combined in each task before the shuffle.
    blocks = saved(rows.select("x").distinct().mapInArrow(_packed(size), "kind string, data binary"), "vectors")
    n, sums = _totals(blocks, size)
    if not n:
        return spark.createDataFrame([], schema)
    mean = np.array([s / n for s in sums])
    product = _covariance_times(blocks, n, mean)
    variance = _variance(blocks, n, mean)
    values, directions = leading_components(product, size, min(count, size))
    real = values > 1e-12 * variance
    if not real.any():
        return spark.createDataFrame([], schema)
    weights = directions[:, real] / np.sqrt(values[real])
    error = float(np.abs(weights.T @ product(weights) - np.eye(weights.shape[1])).max())
    explained = values[real] / variance
    whole = np.array([s & 0xFFFFFFFFFFFFFFFF for s in sums], dtype=np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = weights.shape[1]
        for batch in batches:
            x = _grid(batch, size)
            # Whole numbers wrap at 64 bits, so a sum that fits is exact; the float tells which do.
            exact = ((x * n - whole) ** 2).sum(axis=1)
            about = ((x - mean) ** 2).sum(axis=1) * float(n) ** 2
            fits = np.abs(about - exact) < 2.0 ** 60
            yield pa.RecordBatch.from_arrays([
                batch[key].take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(k * len(x), n)), pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)),
                pa.array(((x - mean) @ weights).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(k * len(x), error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def _variance(blocks: DataFrame, n: int, mean: np.ndarray) -> float:
    """Variance over all dimensions together."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"value": [sum(float(((x - mean) ** 2).sum()) for x in _blocks(batch, len(mean))) / n]})

    return blocks.mapInArrow(add, "value double").agg(F.sum("value")).first()[0]
