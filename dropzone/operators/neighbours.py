"""Nearest neighbours of many points in few dimensions, without comparing all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turned copies of the space; more find more of the true neighbours.
TURNS = 6
#: Points that are compared with each other along a curve.
BLOCK = 1024
#: Places along the curves that one task compares; each gives about twenty candidates to keep in memory.
TASK_PLACES = 1 << 15


def curve_places(points: np.ndarray, turns: int = TURNS) -> np.ndarray:
    """Places of points along Z-order curves through turned copies of the space, one column per turn.

    Coordinates should have a standard deviation of about one; each is cut into as
    many steps as 63 bits allow.
    """
    dimensions = points.shape[1]
    bits = min(16, 63 // dimensions)
    rng = np.random.default_rng(1)
    places = []
    for _ in range(turns):
        turn, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        # Far points share the outer steps; most lie within a few deviations.
        steps = (np.tanh((points @ turn) / 3 + rng.normal(size=dimensions) / 10) + 1) * (1 << bits - 1)
        steps = np.minimum(steps.astype(np.int64), (1 << bits) - 1)
        place = np.zeros(len(points), np.int64)
        for bit in range(bits - 1, -1, -1):
            for column in range(dimensions):
                place = place << 1 | steps[:, column] >> bit & 1
        places.append(place)
    return np.stack(places, axis=1)


def nearest_in_blocks(keys: np.ndarray, points: np.ndarray, number: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Close pairs (rows, neighbours, distances) within half-overlapping blocks of points in curve order."""
    for start in range(0, max(1, len(points) - BLOCK // 2), BLOCK // 2):
        block, names = points[start:start + BLOCK], keys[start:start + BLOCK]
        square = (block**2).sum(axis=1)
        apart = square[:, None] + square - 2 * block @ block.T
        apart[names[:, None] == names] = np.inf  # a point can occur in a block twice, from two turns
        kept = min(number + 3, len(block))
        near = np.argpartition(apart, kept - 1, axis=1)[:, :kept]
        row = np.repeat(np.arange(len(block)), kept)
        other = near.ravel()
        real = np.isfinite(apart[row, other])
        row, other = row[real], other[real]
        yield start + row, start + other, np.sqrt(((block[row] - block[other]) ** 2).sum(axis=1))


def nearest_neighbours(points: DataFrame, id_col: str, vector_col: str, number: int) -> DataFrame:
    """The ``number`` nearest other points of every point: id, ``rank`` from 1, ``neighbour`` and ``distance``.

    Ids are strings, each once; vectors are arrays of equal length.  Points are sorted
    along several curves that keep near points together, and compared within blocks of
    ``BLOCK`` points on each.  Distances are exact; a few neighbours can be missed.  A
    crowd of equal points spreads over many blocks, so no task meets it whole.  ``points``
    is read twice: to count it, so that tasks stay small however many points there are.
    """
    tasks = max(1, math.ceil(points.count() * TURNS / TASK_PLACES))

    def place(vectors: pa.Array) -> pa.Array:
        rows = np.array(vectors.to_pylist(), float)
        return pa.array(curve_places(rows).tolist() if len(rows) else [], pa.list_(pa.int64()))

    place.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    ways = F.posexplode(F.arrow_udf(place, "array<bigint>")("point")).alias("turn", "place")
    named = points.select(F.col(id_col).alias("id"), F.col(vector_col).alias("point"))
    placed = named.select("id", "point", ways).repartitionByRange(tasks, "turn", "place", "id").sortWithinPartitions("turn", "place", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, keys = batch.column(0), batch.column(2).to_numpy()
            rows = np.array(batch.column(1).to_pylist(), float)
            for row, other, distance in nearest_in_blocks(keys, rows, number):
                yield pa.record_batch([ids.take(pa.array(row)), ids.take(pa.array(other)), pa.array(distance)], ["id", "neighbour", "distance"])

    pairs = placed.select("id", "point", F.xxhash64("id")).mapInArrow(compare, "id string, neighbour string, distance double")
    # Every turn and block adds a few candidates, so a point's set stays small.
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))), 1, number)
    found = pairs.groupBy("id", "neighbour").agg(F.min("distance").alias("distance")).groupBy("id").agg(best.alias("best"))
    return found.select("id", F.posexplode("best").alias("rank", "best")).select(
        F.col("id").alias(id_col), (F.col("rank") + 1).alias("rank"), "best.neighbour", "best.distance")
