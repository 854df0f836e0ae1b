"""Whiten vectors: project them on the principal components of their
covariance and scale each component to variance 1, on distributed block
matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import stored
from topiclens.operators.ordinals import assign_ordinals

# Entries of one block: 512 KB of doubles.
BLOCK_ENTRIES = 1 << 16
# Components whose variance is a smaller share of the largest than this are
# rounding errors of vectors that do not span all dimensions.
NO_VARIANCE = 1e-12

SCHEMA = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def gram(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix and the matrix itself, which has a
    row and a column for each of its columns.

    The result is one block, so the rows are split over as many tasks as a
    shuffle has; without that one task would multiply all of them."""
    splits = min(matrix.numRowBlocks, 4 * matrix.blocks.context.defaultParallelism)
    flat = matrix.transpose()
    product = flat._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, flat.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def row_matrix(rows: DataFrame, count: int, size: int) -> BlockMatrix:
    """Blocks of ``rows(row, vector array<double>)``, ``count`` rows numbered
    from 0 with ``size`` entries each."""
    indexed = rows.select(F.col("row").alias("index"), array_to_vector("vector").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), count, size)
    return matrix.toBlockMatrix(max(1, BLOCK_ENTRIES // size), size)


def squared_deviation(vec: Column, sums: list[int], n: int) -> Column:
    """Exact sum of (n * x - S)^2 over the entries x of an integer vector and
    the sums S."""
    shift = [s // n for s in sums]  # small numbers: n * (x - c) - (S - n * c) is the same
    rest = F.array(*[F.lit(s - n * c).cast("decimal(20,0)") for s, c in zip(sums, shift)])
    near = F.zip_with(vec, F.array(*[F.lit(c).cast("bigint") for c in shift]), lambda x, c: x - c)
    parts = F.zip_with(near, rest, lambda x, r: (F.lit(n).cast("decimal(12,0)") * x - r).cast("decimal(19,0)"))
    return F.aggregate(parts, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of ``vectors(id bigint, vec array<bigint>)``, one row
    for each vector and component, components numbered from 1 by falling
    variance: ``id``, ``component``, ``n`` (number of vectors), ``deviation`` (of
    the vector from the mean: the exact sum of (n * x - S)^2), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity at most).

    Vectors hold no nulls. Those whose length is not the most common one
    (the longer of two) cannot be compared and are left out, as are null ones.
    Repeated rows and ids count as often as they occur. Fewer components come
    back where the vectors do not vary in more directions; equal vectors and
    empty tables give no rows.

    Only the covariance, with a row and a column for each dimension, reaches
    the driver. Rows are centred before they are multiplied.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("id", "vec").where("vec is not null")
    lengths = vectors.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None or not lengths["size"]:
        return spark.createDataFrame([], SCHEMA)
    size, n = lengths["size"], lengths["count"]
    rows = stored(assign_ordinals(vectors.where(F.size("vec") == size), [F.col("id"), F.xxhash64("vec")], "row"), "whiten-rows")
    totals = rows.select(F.posexplode("vec").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("sum"))
    sums = [r["sum"] for r in totals.orderBy("place").collect()]

    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select("row", F.zip_with("vec", mean, lambda x, m: x.cast("double") - m).alias("vector"))
    matrix = row_matrix(centred, n, size)
    variances, directions = np.linalg.eigh(gram(matrix) / n)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * abs(variances).max()]
    if not order:
        return spark.createDataFrame([], SCHEMA)
    whitening = directions[:, order] / np.sqrt(variances[order])
    block = ((0, 0), Matrices.dense(size, len(order), whitening.ravel("F")))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([block], 1), size, len(order)))
    # The written table ends the matrices' lineage; both results below read it.
    result = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    result = stored(result.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "whitened-rows")
    covariance = gram(row_matrix(result.withColumnRenamed("whitened", "vector"), n, len(order))) / n
    error = float(np.abs(covariance - np.eye(len(order))).max())

    explained = F.array(*[F.lit(float(v)) for v in variances[order] / variances.sum()])
    deviation = squared_deviation(F.col("vec"), sums, n).alias("deviation")
    return (
        rows.select("id", "row", deviation)
        .join(result, "row")
        .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
