"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.components import label_nodes
from topiclens.llm.tables import stored

# Leading principal dimensions that order and separate the vectors.
AXES = 8
# Vectors that the principal dimensions are fitted on, at most.
SAMPLE = 20_000
# Vectors of one block of the sequence, and blocks or intervals joined to one interval.
BLOCK = 4096
FAN = 16


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors, width: int) -> np.ndarray:
    """Rows of length 1 in double precision, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Directions of largest variance in a bounded sample, by a hash of the
    vector. They decide which blocks can be skipped, never what links."""
    sample = vectors.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    unit = _unit(sample, width)
    _, axes = np.linalg.eigh(np.cov(unit.T, bias=True).reshape(width, width))
    return axes[:, ::-1][:, :AXES]


def _sequence(vectors: DataFrame, axes: np.ndarray, width: int, epsilon: float) -> DataFrame:
    """Number the vectors in epsilon grid order: by their grid cells on the
    principal axes, the first axis first. Returns ``block`` for each."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = _unit(batch["embedding"], width) @ axes
            yield batch.assign(place=list(places))

    placed = vectors.mapInPandas(project, f"{vectors.select('node', 'copies', 'embedding').schema.simpleString()[7:-1]}, place array<double>")
    cells = [F.floor(F.get("place", F.lit(i)) / epsilon).alias(f"c{i}") for i in range(axes.shape[1])]
    ordered = stored(placed.repartitionByRange(*cells, "node").sortWithinPartitions(*cells, "node").withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "vector-order")
    # The row number within its partition, and the rows of the partitions before it.
    counts = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.min("row").alias("first_row"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")  # one row for each partition
    first = stored(counts.select("part", "first_row", before.alias("before")), "vector-parts")
    rank = F.col("row") - F.col("first_row") + F.col("before")
    return ordered.join(first, "part").select("node", "copies", "embedding", "place", F.floor(rank / BLOCK).alias("block"))


def _close_blocks(boxes: DataFrame, axes: int, epsilon: float) -> DataFrame:
    """Pairs of blocks that may hold vectors within ``epsilon`` of each other.

    The sequence is joined with itself as one interval. A pair of intervals
    whose bounding boxes are further apart is skipped with all that it holds;
    any other is replaced by the pairs of the FAN parts of both.
    """
    levels = [boxes]
    while (levels[-1].agg(F.max("block")).first()[0] or 0) > 0:
        bounds = [f(f"{side}{i}").alias(f"{side}{i}") for i in range(axes) for side, f in (("low", F.min), ("high", F.max))]
        levels.append(stored(levels[-1].groupBy(F.floor(F.col("block") / FAN).alias("block")).agg(*bounds), "vector-boxes"))
    pairs = boxes.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    parts = lambda c: F.explode(F.sequence(F.col(c) * FAN, F.col(c) * FAN + FAN - 1)).alias(c)
    for level in reversed(levels[:-1] or levels):
        if len(levels) > 1:
            pairs = pairs.select(parts("a"), "b").select("a", parts("b")).where("a <= b")
        left = level.select(*[F.col(c).alias(f"a_{c}") for c in level.columns])
        right = level.select(*[F.col(c).alias(f"b_{c}") for c in level.columns])
        gap = lambda i: F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"))
        near = sum((gap(i) * gap(i) for i in range(axes)), F.lit(0.0)) <= epsilon**2 + 1e-9
        joined = pairs.join(left, F.col("a") == F.col("a_block")).join(right, F.col("b") == F.col("b_block"))
        pairs = stored(joined.where(near).select("a", "b"), "vector-pairs")
    return pairs


def _pack(width: int, axes: int):
    """Task function: the vectors of a block as one row, with its bounding box."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        places = np.stack(block["place"])
        box = {f"{side}{i}": [bound[i]] for side, bound in (("low", places.min(axis=0)), ("high", places.max(axis=0))) for i in range(axes)}
        vectors = _unit(block["embedding"], width).tobytes()
        return pd.DataFrame({"block": [block["block"].iloc[0]], "nodes": [block["node"].tolist()], "copies": [block["copies"].tolist()], "vectors": [vectors]} | box)

    return run


def _compare(width: int, cosine: float):
    """Task function: links between the vectors of two blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                left = np.frombuffer(pair.a_vectors).reshape(-1, width)
                right = np.frombuffer(pair.b_vectors).reshape(-1, width)
                linked = np.empty((len(left), len(right)), bool)
                for start in range(0, len(left), 512):
                    linked[start : start + 512] = left[start : start + 512] @ right.T >= cosine
                if pair.a == pair.b:
                    np.fill_diagonal(linked, False)
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(rows):
                    continue
                linked = linked[np.ix_(rows, columns)]
                node = np.array([*pair.a_nodes, *pair.b_nodes], object)
                row_at, column_at = rows, columns + (0 if pair.a == pair.b else len(left))
                root = np.arange(len(node))
                while True:  # the smallest number reaches everything linked with it
                    before = root.copy()
                    for start in range(0, len(rows), 512):
                        part, at = linked[start : start + 512], row_at[start : start + 512]
                        root[at] = np.minimum(root[at], np.where(part, root[column_at], len(root)).min(axis=1))
                        root[column_at] = np.minimum(root[column_at], np.where(part, root[at][:, None], len(root)).min(axis=0))
                    root = root[root]
                    if (root == before).all():
                        break
                yield pd.DataFrame({"node": node[row_at], "links": linked @ np.asarray(pair.b_copies)[columns], "root": node[root[row_at]]})
                if pair.a != pair.b:
                    yield pd.DataFrame({"node": node[column_at], "links": np.asarray(pair.a_copies)[rows] @ linked, "root": node[root[column_at]]})

    return run


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link ``vectors(vec_id, embedding)`` whose cosine is ``cosine`` or more.

    Returns a row per vector: ``vec_id``; ``n_links``, the other vectors linked
    with it; ``component_id``, the smallest vec_id that links lead to, its own
    included; ``kept``, true where the two ids are equal.

    All vectors are compared, in double precision. Null and zero vectors and
    those with null or non-finite components link with nothing. A shorter
    vector counts as filled up with zeros. Equal vectors are compared once, as
    one, and repeated rows count as vectors of their own.
    """
    node = F.concat(F.hex(F.xxhash64("embedding")), F.hex(F.hash("embedding")))
    rows = stored(vectors.select("vec_id", "embedding", F.when(_usable(F.col("embedding")), node).alias("node")), "vector-rows")
    usable = rows.where("node is not null")
    nodes = stored(usable.groupBy("node").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vector-nodes")
    width = nodes.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        labelled = nodes.select("node", F.col("id").alias("class_id"), F.lit(0).alias("n_links"))
    else:
        epsilon = math.sqrt(2 - 2 * cosine)
        axes = principal_axes(nodes, width)
        ordered = _sequence(nodes.select("node", "copies", "embedding"), axes, width, epsilon)
        count = axes.shape[1]
        box = ", ".join(f"low{i} double, high{i} double" for i in range(count))
        blocks = stored(ordered.groupBy("block").applyInPandas(_pack(width, count), f"block bigint, nodes array<string>, copies array<bigint>, vectors binary, {box}"), "vector-blocks")
        boxes = blocks.select("block", *[f"{side}{i}" for i in range(count) for side in ("low", "high")])
        pairs = _close_blocks(boxes, count, epsilon)
        side = lambda s: blocks.select(*[F.col(c).alias(f"{s}_{c}") for c in ("block", "nodes", "copies", "vectors")])
        both = pairs.join(side("a"), F.col("a") == F.col("a_block")).join(side("b"), F.col("b") == F.col("b_block"))
        found = stored(both.mapInPandas(_compare(width, cosine), "node string, links bigint, root string"), "vector-links")
        labelled = label_nodes(nodes.select("node", "id", "copies"), found)
    own = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("class_id"))
    return rows.select("vec_id", "node").join(labelled, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), own.alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"),
    )
