"""Which rows are at least as near and at least as large as each row: how many, and the latest before it.

Comparing all pairs would grow with the square of the table.  Instead rows are
put in order twice, and each order is cut into strips of like row counts.  Rows
that share a strip with a row are compared inside one task; all others lie in
whole cells of the grid of strips, of which a sum or maximum is enough.  Ties are
broken so that whatever matches a row comes before it in both orders, so a
value that very many rows share can be cut anywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIP_ROWS = 200_000
# The grid has at most the square of this many cells, of 8 bytes each; beyond that, strips grow instead.
MOST_STRIPS = 1000
NEVER = np.iinfo(np.int64).min


def weight_before(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, the weight of all rows before it that have a smaller value."""
    count = len(values)
    width = 1 << max(count - 1, 0).bit_length()
    rank, weight, total = np.arange(width), np.zeros(width, np.int64), np.zeros(width, np.int64)
    rank[np.lexsort((-np.arange(count), values))] = np.arange(count)
    weight[:count] = weights
    half = 1
    while half < width:
        order = np.argsort(rank.reshape(-1, 2 * half), axis=1)
        left = order < half
        seen = np.cumsum(np.take_along_axis(weight.reshape(-1, 2 * half), order, 1) * left, axis=1)
        added = np.zeros_like(seen)
        np.put_along_axis(added, order, seen * ~left, 1)
        total += added.ravel()
        half *= 2
    return total[:count]


class Latest:
    """Finds the last of a sequence of rows, up to a limit, that is near and large enough.

    Every block of 1, 2, 4, ... rows keeps the largest size within each
    distance, so one look-up tells whether a block holds such a row.
    """

    def __init__(self, distance: np.ndarray, size: np.ndarray):
        count = len(distance)
        self.depth = max(count - 1, 0).bit_length()
        self.width = 1 << self.depth
        self.distances = np.sort(distance)
        rank, sizes = np.arange(self.width), np.full(self.width, -np.inf)
        rank[np.argsort(distance, kind="stable")] = np.arange(count)
        sizes[:count] = size
        self.levels = []
        for level in range(self.depth + 1):
            ranks = rank.reshape(-1, 1 << level)
            order = np.argsort(ranks, axis=1)
            keys = np.take_along_axis(ranks, order, 1) + np.arange(len(ranks))[:, None] * self.width
            largest = np.maximum.accumulate(np.take_along_axis(sizes.reshape(-1, 1 << level), order, 1), axis=1)
            self.levels.append((keys.ravel(), largest.ravel()))

    def before(self, limit: np.ndarray, distance: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Place of the last row before ``limit`` with no larger distance and no smaller size, or -1."""
        near = np.searchsorted(self.distances, distance, "right")

        def holds(level: int, block: np.ndarray) -> np.ndarray:
            keys, largest = self.levels[level]
            at = np.searchsorted(keys, block * self.width + near) - 1
            return (at >= block << level) & (largest[at] >= size)

        found, block = np.full(len(near), -1), np.zeros(len(near), np.int64)
        for level in range(self.depth + 1):
            last = (limit >> level) - 1
            hit = (found < 0) & ((limit >> level) % 2 == 1) & holds(level, np.maximum(last, 0))
            found[hit], block[hit] = level, last[hit]
        for level in reversed(range(self.depth)):
            later = 2 * block + 1
            block = np.where(found > level, np.where(holds(level, later), later, 2 * block), block)
        return np.where(found >= 0, block, -1)


def _in_strips(rows: DataFrame, strips: int, path: str, **orders: list[Column]) -> DataFrame:
    """Number the strips of every order; stored, because the cuts come from samples and must not change."""
    for name, order in orders.items():
        rows = rows.repartitionByRange(strips, *order).withColumn(name, F.spark_partition_id())
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _grid(cells: DataFrame, shape: tuple[int, int], empty: float, kind: type) -> np.ndarray:
    """A table of (row, column, value) with at most MOST_STRIPS**2 rows as an array."""
    found = cells.toPandas().to_numpy()
    grid = np.full(shape, empty, kind)
    grid[found[:, 0].astype(int), found[:, 1].astype(int)] = found[:, 2]
    return grid


def count_matches(points: DataFrame, strips: int, path: str) -> DataFrame:
    """``distance``, ``size`` and ``matches``: how many points are at least as near and as large, equal ones included."""
    pairs = points.groupBy("distance", "size").agg(F.count(F.lit(1)).alias("times"))
    distance, larger = F.col("distance"), F.col("size").desc()
    pairs = _in_strips(pairs, strips, path, near=[distance, larger], large=[larger, distance])
    cells = pairs.groupBy(F.col("near") + 1, F.col("large") + 1).agg(F.sum("times"))
    grid = _grid(cells, (strips + 1, strips + 1), 0, np.int64).cumsum(0).cumsum(1)
    shared = points.sparkSession.sparkContext.broadcast(grid)

    def from_largest(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[np.lexsort((rows["distance"], -rows["size"]))]

    def within_near(rows: pd.DataFrame) -> pd.DataFrame:
        rows = from_largest(rows)
        place = np.empty(len(rows), np.int64)
        place[np.lexsort((-rows["size"], rows["distance"]))] = np.arange(len(rows))
        others = shared.value[rows["near"], rows["large"]]
        return rows.assign(matches=rows["times"] + weight_before(place, rows["times"].to_numpy()) + others)

    def within_large(rows: pd.DataFrame) -> pd.DataFrame:
        rows = from_largest(rows)
        rows["matches"] += weight_before(rows["near"].to_numpy(), rows["times"].to_numpy())
        return rows[["distance", "size", "matches"]]

    columns = "distance double, size double, times long, near int, large int, matches long"
    counted = pairs.groupBy("near").applyInPandas(within_near, columns)
    return counted.groupBy("large").applyInPandas(within_large, "distance double, size double, matches long")


def latest_matches(points: DataFrame, strips: int, path: str, strip_rows: int = STRIP_ROWS) -> DataFrame:
    """``time``, ``distance``, ``size`` and ``last``: the latest earlier time of a point as near and as large, or null.

    A match lies in the same strip by distance, in the same strip by time, or in
    whole cells before both.  For those the grid tells the latest strip by time
    that has one, and the row is looked up there.
    """
    time, distance, size = (F.col(c) for c in ("time", "distance", "size"))
    rows = points.select("time", "distance", "size").distinct()
    rows = _in_strips(
        rows, strips, f"{path}/strips", near=[distance, size.desc(), time], era=[time, distance.desc(), size]
    )
    cells = rows.groupBy("era", F.col("near") + 1).agg(F.max("size"))
    grid = np.maximum.accumulate(_grid(cells, (strips, strips + 1), -np.inf, np.float64), axis=1)
    shared = points.sparkSession.sparkContext.broadcast(grid)

    def by_time(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
        rows = rows.iloc[np.lexsort((rows["size"], -rows["distance"], rows["time"]))]
        return rows, *(rows[c].to_numpy() for c in ("time", "distance", "size"))

    def times_at(times: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, times[places], NEVER)

    def within_near(rows: pd.DataFrame) -> pd.DataFrame:
        rows, times, distances, sizes = by_time(rows)
        last = times_at(times, Latest(distances, sizes).before(np.arange(len(rows)), distances, sizes))
        largest = shared.value[:, rows["near"].iloc[0]]
        level = np.zeros(len(rows))
        asked = Latest(np.zeros(strips), largest).before(rows["era"].to_numpy().astype(np.int64), level, sizes)
        # A cell without rows has no size, not even an infinitely small one.
        return rows.assign(last=last, asked=np.where(largest[asked] == -np.inf, -1, asked)).drop(columns="near")

    def within_era(rows: pd.DataFrame) -> pd.DataFrame:
        own, times, distances, sizes = by_time(rows[rows["own"]])
        tree = Latest(distances, sizes)
        guests = rows[~rows["own"]]
        there = tree.before(np.full(len(guests), len(own)), guests["distance"].to_numpy(), guests["size"].to_numpy())
        done = [guests.assign(last=np.maximum(guests["last"], times_at(times, there)))]
        if rows["part"].iloc[0] == 0:
            here = tree.before(np.arange(len(own)), distances, sizes)
            done.append(own.assign(last=np.maximum(own["last"], times_at(times, here))))
        return pd.concat(done)[["time", "distance", "size", "last"]]

    columns = "time long, distance double, size double, era int, last long, asked int"
    searched = rows.groupBy("near").applyInPandas(within_near, columns)
    searched.write.mode("overwrite").parquet(f"{path}/searched")
    searched = points.sparkSession.read.schema(searched.schema).parquet(f"{path}/searched")
    # Very many rows may ask the same strip, so they are dealt over parts that each get a copy of it.
    parts = searched.filter("asked >= 0").groupBy(F.col("asked").alias("strip")).agg(
        F.ceil(F.count(F.lit(1)) / strip_rows).cast("int").alias("parts")
    )
    columns = ["strip", "part", "own", "time", "distance", "size", "last"]
    own = searched.withColumn("strip", F.col("era")).join(F.broadcast(parts), "strip", "left").withColumns(
        {"own": F.lit(True), "part": F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))}
    )
    guests = searched.withColumn("strip", F.col("asked")).join(F.broadcast(parts), "strip").withColumns(
        {"own": F.lit(False), "part": F.pmod(F.hash("time", "distance", "size"), "parts")}
    )
    found = own.select(columns).unionByName(guests.select(columns)).groupBy("strip", "part")
    found = found.applyInPandas(within_era, "time long, distance double, size double, last long")
    last = F.max(F.when(F.col("last") != int(NEVER), F.col("last"))).alias("last")
    return found.groupBy("time", "distance", "size").agg(last)


def strips_for(rows: int, strip_rows: int = STRIP_ROWS) -> int:
    return min(MOST_STRIPS, rows // strip_rows + 1)
