"""Whitening embeddings: uncorrelated components of equal variance.

Vectors are first brought to whole numbers, so that equal ones can be grouped
exactly. Each distinct vector then takes part once, weighted by how often it
occurs: in the sums, in the covariance (a matrix product over centred vectors,
one partial matrix per task), and when it is whitened. The rows get their
result back by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.operators.lineage import materialize

STEPS = 64  # whole-number steps per unit of an embedding entry
OFFSET = 1_000_000
COMPONENTS = 32
# A vector held by more than one in this many rows is frequent; there are fewer such vectors than this.
FREQUENT = 1000

SCHEMA = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, ``x``) of the usable rows, with x = floor(64 * entry) + 1,000,000 in each dimension.

    Null and empty vectors, and those with null or non-finite entries, are left out.
    """
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.filter((F.size(vector_col) > 0) & finite)
    return usable.select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET).alias("x"),
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(parts: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``partial`` (a matrix of fixed shape) over all record batches: per task first, then per matrix row."""

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                total = partial(b) if total is None else total + partial(b)
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["i", "line"])

    def across_tasks(lines: pa.Table) -> pa.Table:
        line = _matrix(lines.column("line").combine_chunks()).sum(axis=0)
        return pa.table({"i": lines.column("i").slice(0, 1), "line": [line.tolist()]})

    schema = f"i int, line array<{kind}>"
    lines = parts.mapInArrow(within_task, schema).groupBy("i").applyInArrow(across_tasks, schema)
    return np.array([r["line"] for r in sorted(lines.collect(), key=lambda r: r["i"])])


def principal_axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and their unit eigenvectors as columns; directions without variance are left out."""
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    rank = int((values > values[0] * len(values) * np.finfo(float).eps).sum())
    return values[: min(rank, most)], axes[:, : min(rank, most)]


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    weigh_copies: bool = True,
) -> DataFrame:
    """Each usable vector along the ``components`` strongest axes of all vectors, scaled to variance one.

    One row per vector and ``component`` (1 is the strongest): ``n`` (vectors that
    the axes were fitted to), ``deviation`` (squared distance of n * x from the sum
    of all x; null beyond the range of a long), ``whitened``, ``explained`` (the
    component's share of the whole variance) and ``identity_error`` (how far the
    covariance of the result is from the identity). See :func:`whole_vectors` for
    the rows left out. Components without variance are left out, so equal vectors,
    or a single one, give no rows; nor does an empty table. Vectors of different
    lengths are an error. Rows with the same or a null id each keep their own result.

    With ``weigh_copies`` a vector counts as often as it occurs when the axes are
    fitted, otherwise once. The driver holds one matrix of dimensions x dimensions.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector_col)
    distinct, _ = materialize(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("bigint")
    weighted = distinct.select("x", "copies", weight.alias("weight"))
    n, total, shortest, longest = weighted.agg(F.sum("weight"), F.sum("copies"), F.min(F.size("x")), F.max(F.size("x"))).first()
    nothing = spark.createDataFrame([], SCHEMA).select(F.lit(None).cast(vectors.schema[id_col].dataType).alias(id_col), "*")
    if not n:
        return nothing
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} dimensions")

    def weights(b: pa.RecordBatch) -> np.ndarray:
        return b.column("weight").to_numpy()

    sums = _total(weighted, lambda b: (weights(b) @ _matrix(b.column("x")))[None, :], "bigint")[0]
    whole_mean, rest = sums // n, sums % n

    def from_mean(b: pa.RecordBatch) -> np.ndarray:
        """n * x - sums, in whole numbers."""
        return n * (_matrix(b.column("x")) - whole_mean) - rest

    def products(b: pa.RecordBatch) -> np.ndarray:
        centred = from_mean(b) / n
        return (centred * weights(b)[:, None]).T @ centred

    covariance = _total(weighted, products, "double") / n
    if not covariance.any():
        return nothing
    values, axes = principal_axes(covariance, components)
    scaled = axes / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                d = from_mean(b)
                # Whole numbers wrap around beyond 2**63, which the approximate sum shows.
                fits = (d.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((d * d).sum(axis=1), mask=~fits)
                whitened = pa.array((d / n @ scaled).tolist(), pa.list_(pa.float64()))
                columns = [b.column("x"), b.column("copies"), b.column("weight"), deviation, whitened]
                yield pa.record_batch(columns, ["x", "copies", "weight", "deviation", "whitened"])

    schema = "x array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>"
    result, _ = materialize(weighted.mapInArrow(project, schema), "whitened-vectors")

    def white_products(b: pa.RecordBatch) -> np.ndarray:
        w = _matrix(b.column("whitened"))
        ones = np.hstack([w, np.ones((len(w), 1))])  # the last line sums the components
        return (ones * weights(b)[:, None]).T @ ones

    moments = _total(result.select("whitened", "weight"), white_products, "double") / n
    mean = moments[-1, :-1]
    error = np.abs(moments[:-1, :-1] - np.outer(mean, mean) - np.eye(len(values))).max()

    # Frequent vectors are fewer than FREQUENT, so they can be broadcast; the others make no hot join key.
    frequent = F.col("copies") * FREQUENT > total
    result = result.drop("weight")
    hot = F.broadcast(result.filter(frequent))
    joined = rows.join(hot, "x").unionByName(
        rows.join(hot.select("x"), "x", "left_anti").join(result.filter(~frequent), "x")
    )
    explained = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance)))
    return joined.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
