"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import sliced, stored

EPS = np.finfo(float).eps
# Entries beyond this size are taken for damage, as infinite ones are.
LARGEST = 2.0 ** 15


def polar_factor(a: np.ndarray, low: float) -> np.ndarray:
    """The orthogonal polar factor of a matrix of norm one at most whose
    singular values are ``low`` or more.

    Each dynamically weighted Halley step maps the singular values towards
    one, with weights that fit the interval they still lie in; by working with
    orthogonal matrices alone, no step inverts anything.
    """
    x, eye = a, np.eye(len(a))
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        step = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        moved = np.linalg.norm(step - x)
        low, x = min(1.0, low * (p + q * square) / (1 + r * square)), step
        if 1 - low < 10 * EPS and moved < np.cbrt(EPS):
            return x


def strongest_components(a: np.ndarray, most: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``most`` largest eigenvalues of a
    symmetric matrix, largest first.

    The polar factor of the matrix less its mean eigenvalue tells larger
    eigenvalues from smaller ones and gives the projector onto the space of
    the larger.  Both spaces are split again until each holds one component,
    or only equal ones.
    """
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size))
    if size == 1 or spread <= EPS * size * np.linalg.norm(a):
        return np.eye(size)[:, :most]
    shift, low = mean, 0.0
    while low < EPS:  # move off an eigenvalue that the shift happens to hit
        centred = (a - shift * np.eye(size)) / spread / 2
        low = np.linalg.svd(centred, compute_uv=False)[-1]
        shift += spread * 1e-9
    projector = (polar_factor(centred, low) + np.eye(size)) / 2
    rank = round(np.trace(projector))
    start = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((size, rank)))[0]
    basis = np.linalg.qr(projector @ start, mode="complete")[0]
    found = []
    for part in (basis[:, :rank], basis[:, rank:]):
        if most > 0:
            inner = part.T @ a @ part
            found.append(part @ strongest_components((inner + inner.T) / 2, most))
            most -= found[-1].shape[1]
    return np.hstack(found)


def on_grid(vector: Column, grid: int) -> Column:
    """Whole numbers ``floor(grid * entry)``; null where the vector is null or
    has a null, non-finite or too large entry."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * grid)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def mean_and_covariance(vectors: DataFrame) -> tuple[int, list, np.ndarray]:
    """Number, sums and covariance of the vectors ``v``, all of one length.

    Entries are centred before they are multiplied.  Each task adds up its own
    products; the driver gets one number per pair of dimensions.
    """
    totals = sorted(vectors.select(F.posexplode("v").alias("i", "x")).groupBy("i")
                    .agg(F.count("*").alias("n"), F.sum("x").alias("s")).collect())
    n, sums = totals[0]["n"], [t["s"] for t in totals]
    size, mean = len(sums), np.array(sums, float) / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in sliced(batches):
            centred = _matrix(batch) - mean
            total += centred.T @ centred
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "x"])

    covariance = np.zeros((size, size))
    for i, j, x in vectors.select("v").mapInArrow(products, "i long, j long, x double").groupBy("i", "j").sum("x").collect():
        covariance[i, j] = x / n
    return n, sums, (covariance + covariance.T) / 2


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           grid: int = 256) -> DataFrame:
    """Project vectors onto their strongest components, scaled to variance 1.

    Entries count as whole numbers ``floor(grid * entry)``.  Mean and
    covariance are those of the different vectors, so copies weigh nothing.
    Returns one row per vector and component: ``id_col``; ``component``, from
    1 by falling variance; ``n``, the number of different vectors;
    ``deviation``, the vector's squared distance from the mean times ``n``
    squared, exact; ``whitened``, its place on the component; ``explained``,
    the component's share of all variance; and ``identity_error``, the largest
    absolute entry of the covariance of all whitened values less the identity.

    Vectors that are null or have a null, non-finite or very large entry
    (beyond ``LARGEST``) are left out, as are those of another length than
    most: they can't be placed.  Components without variance are left out too,
    so an empty table and one of equal vectors give an empty result.  Repeated
    rows and rows without an id come out as they came in; further columns are
    ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col), grid).alias("v")).where(F.size("v") > 0)
    different = stored(rows.select("v").distinct(), "different_vectors")
    schema = "id long, deviation decimal(38,0), whitened array<double>"
    lengths = different.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    n, strong, explained, identity_error = 0, np.empty((0, 0)), [], 0.0
    if lengths:
        alike = F.size("v") == lengths["size"]
        rows, different = rows.where(alike), different.where(alike)
        n, sums, covariance = mean_and_covariance(different)
        strong = strongest_components(covariance, components)
        variances = np.einsum("ic,ij,jc->c", strong, covariance, strong)
        strong = strong[:, variances > EPS * len(sums) * np.trace(covariance)]
        variances = variances[:strong.shape[1]]
        explained = (variances / np.trace(covariance)).tolist() if len(variances) else []
    if not strong.size:
        return (rows.limit(0).select(F.col("id").alias(id_col), F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
                                     F.lit(0).cast("decimal(38,0)").alias("deviation"), F.lit(0.0).alias("whitened"),
                                     F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error")))
    scaled, mean, exact_sums = strong / np.sqrt(variances), np.array(sums, float) / n, np.array(sums, object)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            v = _matrix(batch)
            away = ((v.astype(object) * n - exact_sums) ** 2).sum(1) if len(v) else []
            yield pa.record_batch([batch["id"], pa.array([Decimal(int(d)) for d in away], pa.decimal128(38, 0)),
                                   pa.array(list((v - mean) @ scaled), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield pa.record_batch([pa.array(list((_matrix(batch) - mean) @ scaled), pa.list_(pa.float64()))], names=["v"])

    checked = mean_and_covariance(different.mapInArrow(project, "v array<double>"))[2]
    identity_error = float(np.abs(checked - np.eye(len(checked))).max())
    return (rows.withColumn("id", F.col("id").cast("long")).mapInArrow(place, schema)
            .select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.array(*map(F.lit, explained))[F.col("k")].alias("explained"),
                    F.lit(identity_error).alias("identity_error")))
