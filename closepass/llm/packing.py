"""Packing documents into training sequences with a grouping genetic algorithm.

Documents become token pieces no longer than a sequence.  The pieces are dealt
at random into blocks of a few thousand, and several islands work on each
block apart: a crossover injects whole well-filled sequences of one parent into
the other, drops the sequences that now hold a document twice, and puts the
displaced documents where they fit best.  Between epochs the best solution of
each island migrates to the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.bpe import load, vocabulary_path
from closepass.llm.tables import checkpointed, shuffle_partitions, stored
from closepass.llm.texts import blocks, flat_texts, spread
from closepass.runtime import read_table

SEQUENCE_TOKENS = 2048
# Ends every document.
END_ID = 0
BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Encode documents and cut those longer than a sequence.

    A document is its token ids and an end id, so an empty or null text has one
    token.  Of a longer document the first piece may be shorter, the others
    fill a sequence.  Returns a row per piece: ``doc_id``, ``piece`` and
    ``start`` (both from 0), ``length``, and ``ids`` as little-endian unsigned
    32-bit integers.
    """
    path = vocabulary_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for a, b in blocks(offsets):
                ids, counts = bpe.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
                length = counts + 1
                pieces = -(-length // capacity)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = spread(np.zeros(b - a, np.int64), pieces)
                first = (length - (pieces - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                size = np.where(piece == 0, first, capacity)
                edges = (np.concatenate([[0], np.cumsum(size)]) * 4).astype(np.int64)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + a)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), packed.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class _Room:
    """Sequences by free space; finds the fullest one with room for a piece."""

    def __init__(self, free: np.ndarray, capacity: int):
        self.capacity, self.by_free, self.open = capacity, [[] for _ in range(capacity + 1)], 0
        for i, f in enumerate(free.tolist()):
            self._add(i, f)
        self.count = len(free)

    def _add(self, i: int, free: int) -> None:
        self.by_free[free].append(i)
        self.open |= 1 << free

    def place(self, size: int) -> int:
        fits = self.open >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            i = self.by_free[free].pop()
            if not self.by_free[free]:
                self.open &= ~(1 << free)
        else:
            i, free = self.count, self.capacity
            self.count += 1
        self._add(i, free - size)
        return i


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int, free: np.ndarray | None = None) -> np.ndarray:
    """The sequence of each piece in ``order``, begun with sequences that have ``free`` room."""
    room = _Room(np.zeros(0, np.int64) if free is None else free, capacity)
    return np.array([room.place(n) for n in lengths[order].tolist()], np.int64)


def _fill(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.bincount(bins, lengths, int(bins.max()) + 1).astype(np.int64)


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; of as many, those that leave room in few of them."""
    fill = _fill(lengths, bins)
    return -len(fill), float(np.mean((fill / capacity) ** 2))


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled sequences of ``giver`` into ``taker`` and mend what that breaks."""
    fill = _fill(lengths, giver)
    share = rng.uniform(0.05, 0.4)
    chosen = (fill >= np.quantile(fill, rng.uniform(0.2, 0.8))) & (rng.random(len(fill)) < share)
    injected = chosen[giver]
    broken = np.zeros(int(taker.max()) + 1, bool)
    broken[taker[injected]] = True
    # The least filled sequences are dissolved too, so that their documents find better places.
    own = _fill(lengths, taker)
    broken |= own <= np.quantile(own, 0.03)
    displaced = np.flatnonzero(~injected & broken[taker])
    child = np.where(injected, giver, taker + len(fill))
    stay = np.ones(len(child), bool)
    stay[displaced] = False
    _, child[stay] = np.unique(child[stay], return_inverse=True)
    free = capacity - _fill(lengths[stay], child[stay]) if stay.any() else None
    order = displaced[np.argsort(-lengths[displaced] * rng.uniform(0.97, 1.03, len(displaced)))]
    child[order] = best_fit(lengths, order, capacity, free)
    return child


def evolve(lengths: np.ndarray, immigrants: list[np.ndarray], capacity: int, generations: int, seed: int) -> np.ndarray:
    """The best packing that one island finds; never worse than best-fit decreasing or an immigrant."""
    rng = np.random.default_rng(seed)
    people = [np.asarray(x, np.int64) for x in immigrants]
    while len(people) < POPULATION:
        jitter = rng.uniform(1 - 0.1 * min(len(people), 1), 1, len(lengths))
        order = np.argsort(-lengths * jitter, kind="stable")
        bins = np.empty(len(lengths), np.int64)
        bins[order] = best_fit(lengths, order, capacity)
        people.append(bins)
    scored = sorted(((fitness(lengths, x, capacity), i, x) for i, x in enumerate(people)), key=lambda s: s[:2], reverse=True)
    least = -(-int(lengths.sum()) // capacity)
    born = len(scored)
    for _ in range(generations):
        if -scored[0][0][0] <= least:
            break
        for _ in range(POPULATION // 2):
            a, b = rng.choice(min(len(scored), POPULATION), 2, replace=False)
            child = crossover(lengths, scored[a][2], scored[b][2], capacity, rng)
            scored.append((fitness(lengths, child, capacity), born, child))
            born += 1
        scored = sorted(scored, key=lambda s: s[:2], reverse=True)[:POPULATION]
    return scored[0][2]


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Let every island of every block evolve; a row is an island."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = [
                evolve(np.asarray(r.lengths, np.int64), list(r.elites), capacity, GENERATIONS, hash((r.block, r.island, epoch)) & 0xFFFFFFFF)
                for r in frame.itertuples()
            ]
            yield pd.DataFrame(
                {"block": frame.block, "island": frame.island, "bins": best, "used": [int(b.max()) + 1 for b in best]}
            )

    dealt = islands.repartition(shuffle_partitions(islands.sparkSession), "block", "island")
    return dealt.mapInPandas(run, "block long, island int, bins array<int>, used int")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces into as few sequences of at most ``capacity`` tokens as the search finds.

    ``pieces`` has a ``length`` from 1 to ``capacity``; all its columns are
    returned, with ``sequence_id`` and ``offset``, the gapless place of the
    piece in its sequence from 0; columns of these names are replaced.  Rows that repeat are packed like any other;
    no rows give no rows.
    """
    keyed = stored(pieces.drop("sequence_id", "offset").withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    open_pieces = keyed.filter(F.col("length") < capacity)
    count = max(1, round(open_pieces.count() / BLOCK_PIECES))
    dealt = checkpointed(
        open_pieces.groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(count)).alias("block"))
        .agg(F.collect_list(F.struct("piece_key", "length")).alias("items"))  # BLOCK_PIECES on average
    )
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    lengths = F.col("items.length").alias("lengths")
    result = None
    for epoch in range(EPOCHS):
        if result is None:
            begun = dealt.select("block", islands, lengths, F.array().cast("array<array<int>>").alias("elites"))
        else:
            elites = result.groupBy("block").agg(F.collect_list("bins").alias("elites"))  # one for each island
            begun = dealt.join(elites, "block").select("block", islands, lengths, "elites")
        result = checkpointed(_epoch(begun, capacity, epoch))
    best = result.groupBy("block").agg(F.min_by("bins", F.struct("used", "island")).alias("bins"))
    spot = F.explode(F.arrays_zip(F.col("items.piece_key").alias("piece_key"), F.col("items.length").alias("size"), "bins"))
    place = dealt.join(best, "block").select("block", spot.alias("at")).select("block", "at.*")
    # Both halves of a sequence's number fit: a block holds far fewer than 2**20 pieces.
    sequence = F.shiftleft("block", 20) + F.col("bins")
    placed = place.select("piece_key", "size", sequence.alias("sequence_id"))
    return _with_offsets(keyed, placed, capacity)


def _with_offsets(keyed: DataFrame, placed: DataFrame, capacity: int) -> DataFrame:
    in_sequence = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("piece_key", "size"))).alias("held"))
    running = F.transform(
        "held",
        lambda x, i: F.struct(
            x.piece_key.alias("piece_key"),
            F.aggregate(F.slice("held", 1, i), F.lit(0).cast("long"), lambda total, y: total + y.size).alias("offset"),
        ),
    )
    spots = in_sequence.select("sequence_id", F.explode(running).alias("at")).select("sequence_id", "at.*")
    whole = keyed.filter(F.col("length") >= capacity)
    return (
        keyed.filter(F.col("length") < capacity)
        .join(spots, "piece_key")
        .unionByName(whole.withColumns({"sequence_id": -1 - F.col("piece_key"), "offset": F.lit(0).cast("long")}))
        .drop("piece_key")
    )


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    return pack(cut_documents(docs, capacity, tokenizer), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"), tokenizer=tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
