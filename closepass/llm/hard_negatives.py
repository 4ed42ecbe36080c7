"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor looks for rows above a threshold.  Workers hold their rows by
blocks of dimensions, in each block those first whose remaining dimensions are
longest.  So a search reads only the head of each list: what it leaves out is too
short to reach the threshold by itself.  Partial scores that the left-out parts
can't lift to the threshold are dropped, the others are completed.  The
threshold starts high and is lowered until an anchor's windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score, in hundredths of the positive's.
LEAST_SHARE, MOST_SHARE = 50, 95
DIMENSION_BLOCK = 8
# Rows that are searched at a time, and anchors sent to the workers at a time.
ROW_BLOCK, ANCHOR_BLOCK = 8192, 16384
# The first threshold, as a share of the highest score that is possible.
START = 0.5
LOWEST = -np.iinfo(np.int64).max


def dense(lists: pa.ListArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix of at least ``width`` columns, filled up with zeros."""
    ends = lists.offsets.to_numpy()
    values, size = lists.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]], np.diff(ends)
    width = max(width, int(size.max(initial=0)))
    if (size == width).all():
        return values.reshape(len(size), width)
    out = np.zeros((len(size), width), values.dtype)
    out[np.arange(width) < size[:, None]] = values
    return out


class RowIndex:
    """Rows by blocks of dimensions, for searches by inner product at any threshold."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.edges = [*range(0, vectors.shape[1], DIMENSION_BLOCK), vectors.shape[1]]
        self.rest = self.lengths(vectors)
        self.order = [np.argsort(-r, kind="stable") for r in self.rest[:-1]]
        self.falling = [-r[o] for r, o in zip(self.rest, self.order)]
        self.lists = [np.ascontiguousarray(vectors[o, a:b].T) for o, a, b in zip(self.order, self.edges, self.edges[1:])]

    def lengths(self, vectors: np.ndarray) -> np.ndarray:
        """Length of every vector from each block on, rounded up."""
        squares = np.cumsum(vectors[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
        rest = [np.sqrt(squares[:, e]) * (1 + 1e-9) for e in self.edges[:-1]]
        return np.array([*rest, np.zeros(len(vectors))])

    def above(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows with a score of at least ``threshold``, and their scores."""
        count = len(self.vectors)
        if threshold <= 0:  # nothing can be left out
            score = self.vectors @ query
            rows = np.flatnonzero(score >= threshold)
            return rows, score[rows]
        ahead = self.lengths(query[None])[:, 0]
        score, left_out = np.zeros(count), np.full(count, len(self.order))
        for b in range(len(self.order) - 1, -1, -1):
            # Rows whose dimensions from here on can't reach the threshold end here.
            reach = np.searchsorted(self.falling[b], -threshold / ahead[b], "right") if ahead[b] else 0
            left_out[self.order[b][reach:]] = b
        for b, (first, last) in enumerate(zip(self.edges, self.edges[1:])):
            reach = np.searchsorted(self.falling[b], -threshold / ahead[b], "right") if ahead[b] else 0
            score[self.order[b][:reach]] += query[first:last] @ self.lists[b][:, :reach]
        able = np.flatnonzero(score + self.rest[left_out, np.arange(count)] * ahead[left_out] >= threshold)
        score = self.vectors[able] @ query
        good = score >= threshold
        return able[good], score[good]


@dataclass
class Anchors:
    """A block of anchors with windows to fill: the ``size`` best rows with a score from ``low`` to ``high``."""

    key: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # a row for each anchor, a column for each of its windows
    high: np.ndarray
    size: int
    same_label: bool


class Filled:
    """The rows found for every window so far."""

    def __init__(self, anchors: Anchors):
        self.anchors = anchors
        shape = (*anchors.low.shape, anchors.size)
        self.score, self.row = np.full(shape, LOWEST), np.full(shape, np.iinfo(np.int64).max)

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        asked = self.anchors
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked.vectors).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64  # float sums of integers are exact up to there
        index, queries = RowIndex(vectors.astype(kind)), asked.vectors.astype(kind)
        longest = index.rest[0].max(initial=0)
        for i, query in enumerate(queries):
            threshold = START * longest * float(np.sqrt((query.astype(np.float64) ** 2).sum()))
            while True:
                # What another row needs to get into one of the windows.
                need = np.maximum(self.score[i, :, -1], asked.low[i]).min()
                threshold = max(threshold, float(need)) if need > LOWEST else threshold
                rows, score = index.above(query, threshold)
                fits = (labels[rows] == asked.label[i]) == asked.same_label
                fits &= ids[rows] != asked.key[i]
                self._fill(i, ids[rows[fits]], score[fits].astype(np.int64))
                need = np.maximum(self.score[i, :, -1], asked.low[i]).min()
                if need >= threshold or threshold == -np.inf:
                    break
                threshold = threshold / 2 if threshold > longest else -np.inf

    def _fill(self, i: int, ids: np.ndarray, score: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.anchors.low[i], self.anchors.high[i])):
            inside = (score >= max(low, self.score[i, w, -1])) & (score <= high)
            if inside.any():
                every = np.append(self.score[i, w], score[inside]), np.append(self.row[i, w], ids[inside])
                # A row that a lower threshold finds again counts once.
                row, first = np.unique(every[1], return_index=True)
                best = np.lexsort((row, -every[0][first]))[: self.anchors.size]
                self.score[i, w, : len(best)], self.row[i, w, : len(best)] = every[0][first][best], row[best]

    def found(self) -> pa.RecordBatch:
        i, w, k = np.nonzero(self.score > LOWEST)
        columns = [self.anchors.key[i], w, self.row[i, w, k], self.score[i, w, k]]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["anchor_id", "window", "row_id", "score"])


def fill_windows(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """``anchor_id``, ``window``, ``rank`` from 1, ``row_id`` and ``score`` of what fills the windows best.

    Rows stay where they are; each task returns its best few, which are then
    ranked against each other.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)  # ANCHOR_BLOCK vectors at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, width = Filled(shared.value), shared.value.vectors.shape[1]
        for batch in batches:
            for a in range(0, len(batch), ROW_BLOCK):
                ids, vectors, labels = batch.slice(a, ROW_BLOCK).columns
                filled.see(ids.to_numpy(), labels.to_numpy(), dense(vectors, width)[:, :width])
        yield filled.found()

    found = rows.select("vec_id", "embedding", "label").mapInArrow(run, "anchor_id long, window long, row_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= anchors.size)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` in whole steps of 1 / SCALE, and ``label`` of the rows that take part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long")).alias("embedding"),
        F.col("label").cast("long"),
    )


def mine(vectors: DataFrame, anchor_step: int = 50) -> DataFrame:
    """Hard negatives for every row whose ``vec_id`` is divisible by ``anchor_step``.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole number ``label``; each
    component x counts as floor(SCALE * x), and of two lengths the shorter vector
    is filled up with zeros.  A row without an id, label or vector, or with a
    component that is null or not finite, takes no part.  An anchor's positives
    are the POSITIVES other rows of its label with the highest inner products.
    For each of them come the best NEGATIVES rows of other labels that score
    between LEAST_SHARE and MOST_SHARE hundredths of it.  Ties go to the smaller
    id, and where there are fewer rows, all are taken.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    rows = stored(usable_rows(vectors), "rows")
    chosen = F.col("vec_id") % anchor_step == 0
    totals = rows.agg(F.count_if(chosen).alias("anchors"), F.max(F.size("embedding")).alias("width")).first()
    result = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    blocks = -(-totals.anchors // ANCHOR_BLOCK)
    for i in range(blocks):
        # A little over ANCHOR_BLOCK anchors at most, and POSITIVES rows for each, come to the driver.
        held = rows.filter(chosen & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)).toArrow().combine_chunks()
        key, label = held.column("vec_id").to_numpy(), held.column("label").to_numpy()
        asked = dense(held.column("embedding").combine_chunks(), totals.width)
        any_score = np.full((len(key), 1), LOWEST), np.full((len(key), 1), np.iinfo(np.int64).max)
        near = fill_windows(rows, Anchors(key, label, asked, *any_score, POSITIVES, True))
        near = stored(near.select("anchor_id", F.col("rank").alias("place"), "row_id", "score"), "positives")
        found = near.toArrow()
        order = np.argsort(key)
        at = order[np.searchsorted(key[order], found.column("anchor_id").to_numpy())], found.column("place").to_numpy() - 1
        score = found.column("score").to_numpy()
        low, high = np.ones((len(key), POSITIVES), np.int64), np.zeros((len(key), POSITIVES), np.int64)
        low[at], high[at] = -(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100
        low[low > high] = np.iinfo(np.int64).max  # no score is between
        hard = fill_windows(rows, Anchors(key, label, asked, low, high, NEGATIVES, False))
        positives = near.select(
            "anchor_id", (F.col("place") - 1).alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        negatives = hard.select("anchor_id", "window", "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
        result = result.unionByName(positives.join(negatives, ["anchor_id", "window"]).drop("window"))
    return result
