"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions.

Candidates are kept column by column.  Scores grow one block of dimensions at a
time; what the remaining dimensions can still add is bounded by the lengths of
the remaining parts (Cauchy-Schwarz), and candidates that can no longer reach
the best k are dropped before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass import runtime
from closepass.llm.hard_negatives import dense
from closepass.llm.tables import checkpointed, shuffle_partitions
from closepass.runtime import read_table

NEIGHBOURS = 10
SCALE = 1024
QUERY_STEP = 100
DIMENSION_BLOCK = 16
# Candidates searched at a time, candidates of a task, and queries sent to the tasks at a time.
CANDIDATE_BLOCK, TASK_CANDIDATES, QUERY_BLOCK = 8192, 1 << 17, 16384
LOWEST = -np.iinfo(np.int64).max

# The result of nearest_vectors, for an engine that can compare every pair.
NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS e
  FROM embeddings
  WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.e, c.e), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER w AS INTEGER) AS rank, vec_id, score
FROM scored
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER w <= 10
"""


def _rest_lengths(columns: np.ndarray, edges: list[int]) -> list[np.ndarray]:
    """For each block edge, the length of every vector from there on, rounded up."""
    squares = np.cumsum((columns[::-1].astype(np.float64)) ** 2, axis=0)[::-1]
    return [np.sqrt(squares[e]) * (1 + 1e-9) if e < len(columns) else np.zeros(columns.shape[1]) for e in edges]


class Nearest:
    """The ``k`` best rows seen so far for each of some queries; all vectors hold integers, a row per vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.score, self.row = np.full((len(ids), k), LOWEST), np.full((len(ids), k), np.iinfo(np.int64).max)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search more candidates; what a query has found already is the bound that they must reach."""
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64  # float sums of integers are exact up to there
        spread = np.argsort(-np.abs(vectors.astype(np.float64)).sum(0), kind="stable")  # telling dimensions first
        columns = np.ascontiguousarray(vectors.T[spread]).astype(kind)
        asked = self.vectors[:, spread].astype(kind)
        edges = [*range(0, len(columns), DIMENSION_BLOCK), len(columns)]
        rest, asked_rest = _rest_lengths(columns, edges), _rest_lengths(asked.T, edges)
        for q, own in enumerate(self.ids.tolist()):
            alive, held, lengths = np.arange(len(ids)), columns, rest
            score = np.zeros(len(alive), kind)
            for b, (first, last) in enumerate(zip(edges, edges[1:])):
                score = score + asked[q, first:last] @ held[first:last]
                if last == len(columns):
                    break
                open_mass = lengths[b + 1] * asked_rest[b + 1][q]
                least = self.score[q, -1]
                if len(score) > self.k:  # one more than k, as the query itself may be among them
                    least = max(least, np.partition(score - open_mass, -self.k - 1)[-self.k - 1])
                able = np.flatnonzero(score + open_mass >= least)
                if len(able) < 0.7 * len(score):
                    score, alive, held = score[able], alive[able], held[:, able]
                    lengths = [r[able] for r in lengths]
            able = (score >= self.score[q, -1]) & (ids[alive] != own)
            self._keep(q, ids[alive[able]], score[able].astype(np.int64))

    def _keep(self, q: int, ids: np.ndarray, score: np.ndarray) -> None:
        if len(score) > self.k:
            able = score >= np.partition(score, -self.k)[-self.k]
            ids, score = ids[able], score[able]
        if len(score):
            score, ids = np.append(self.score[q], score), np.append(self.row[q], ids)
            best = np.lexsort((ids, -score))[: self.k]
            self.score[q], self.row[q] = score[best], ids[best]

    def found(self) -> pa.RecordBatch:
        q, k = np.nonzero(self.score > LOWEST)
        return pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (self.ids[q], self.row[q, k], self.score[q, k])], ["query_id", "vec_id", "score"]
        )


def top_vectors(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both have ``vec_id`` and ``embedding``; each component x counts as
    floor(1024 * x).  Rows with a null id, a null vector or a component that is
    null or not finite take no part, and of two lengths the shorter vector is filled
    up with zeros.  Ties go to the smaller id, a query is not its own neighbour, and a query with fewer
    candidates gets all of them.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.

    Candidates stay where they are, and blocks of queries are sent to them in
    turns.  Each task returns the best it has for every query of the block.
    """
    spark = candidates.sparkSession
    parts = max(shuffle_partitions(spark), candidates.count() // TASK_CANDIDATES)
    queries, candidates = checkpointed(_whole_numbers(queries)), checkpointed(_whole_numbers(candidates).repartition(parts))
    width = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0 for rows in (queries, candidates))
    path = runtime.new_run_dir(spark, "nearest")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    for i in range(blocks):
        # A little over QUERY_BLOCK vectors at most come to the driver.
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        vectors = dense(block.column("embedding").combine_chunks(), width)
        _best_of_all(candidates, block.column("vec_id").to_numpy(), vectors, k).write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def _best_of_all(candidates: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast((ids, vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(*shared.value, k)
        for batch in batches:
            for a in range(0, len(batch), CANDIDATE_BLOCK):
                held = batch.slice(a, CANDIDATE_BLOCK)
                nearest.see(held.column(0).to_numpy(), dense(held.column(1), shared.value[1].shape[1]))
        yield nearest.found()

    near = candidates.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _whole_numbers(rows: DataFrame) -> DataFrame:
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long")).alias("embedding"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_vectors(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
