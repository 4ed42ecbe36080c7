"""Near-duplicate documents with DartMinHash signatures and banded joins.

A document is a weighted set of word shingles.  Darts are thrown at the plane
of weight and rank of every shingle; the hash of the shingle decides where they
land, so documents that share a shingle share its darts.  For each coordinate
of the signature the dart of lowest rank that hits the document's own weights
stays, and two documents agree there as often as they are similar.

Documents that agree on a whole band of coordinates are compared with the
leader of their bucket, on all their shingles.  Those that still belong to
other groups than that leader may be similar to its other followers.  Such a
pair must differ from the leader in the same shingles, so only followers that
share one of a few telling differences are compared: no similar pair is missed
and yet a large group of copies is never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.tables import checkpointed, document_key, stored
from closepass.llm.texts import BASE, blocks, flat_texts, mix, spread
from closepass.llm.words import read_words
from closepass.runtime import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
# Darts per coordinate beyond ln(coordinates): few sets then need a second throw for empty coordinates.
SPARE_DARTS = 2.0
# Short texts take as many darts as long ones, so a block holds no more than these.
BLOCK_TEXTS = 256

_UNIT = 2.0**-53


def _uniform(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(11)).astype(np.float64) * _UNIT


def _poisson_table(mean: float) -> np.ndarray:
    steps = np.arange(1, 24)
    return np.exp(-mean) * np.cumsum(np.concatenate([[1.0], np.cumprod(mean / steps)]))


def dart_signatures(item: np.ndarray, weight: np.ndarray, owner: np.ndarray, count: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for ``count`` weighted sets; 0 marks sets without items.

    ``item`` (64-bit hashes), ``weight`` and ``owner`` describe the members of
    all sets.
    """
    out = np.zeros((count, size), np.uint64)
    total = np.bincount(owner, weight, count)
    limit = np.where(total > 0, size * (np.log(size) + SPARE_DARTS) / np.maximum(total, 1e-300), 0)
    open_sets = total > 0
    while open_sets.any():
        mine = open_sets[owner]
        out[open_sets] = _throw(item[mine], weight[mine], owner[mine], limit, count, size)[open_sets]
        open_sets &= (out == 0).any(1)
        limit = limit * 2
    return out


def _throw(item: np.ndarray, weight: np.ndarray, owner: np.ndarray, limit: np.ndarray, count: int, size: int) -> np.ndarray:
    """Throw all darts of rank up to each set's ``limit`` and keep the lowest of each coordinate."""
    places, ranks, darts = [], [], []
    low = 0  # weights are met in slices (low, low + 1]
    while len(tall := np.flatnonzero(weight > low)):
        reach = limit[owner[tall]]
        partly = (weight[tall] < low + 1).any()
        for begin, width in ((0.0, 0.25), (0.25, 0.25), (0.5, 0.5), (1.0, 1.0)):
            near = tall[reach > begin]
            begins = np.full(len(near), begin)
            if begin == 1.0:  # as many cells of width 1 as the limit asks for
                number = np.ceil(limit[owner[near]] - 1).astype(np.int64)
                begins, near = spread(np.ones(len(near), np.int64), number).astype(np.float64), np.repeat(near, number)
            cell = (begins * 4).astype(np.uint64) << np.uint64(32) | np.uint64(low)
            seed = mix(item[near] + cell * np.uint64(BASE))
            number = np.searchsorted(_poisson_table(width), _uniform(seed), "right")
            thrown = np.repeat(near, number)
            nth = spread(np.ones(len(near), np.int64), number).astype(np.uint64)
            dart = mix(np.repeat(seed, number) + nth * np.uint64(BASE))
            # The upper half of the hash gives the rank, the lower half the coordinate.
            rank = np.repeat(begins, number) + width * ((dart >> np.uint64(32)) * 2.0**-32)
            hit = rank <= limit[owner[thrown]]
            if partly:
                hit &= low + _uniform(mix(dart)) <= weight[thrown]
            thrown, dart, rank = thrown[hit], dart[hit], rank[hit]
            coordinate = ((dart & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            places.append(owner[thrown] * size + coordinate)
            ranks.append(rank)
            darts.append(dart)
        low += 1
    place, rank, dart = (np.concatenate(x) for x in (places, ranks, darts))
    best = np.full(count * size, np.inf)
    np.minimum.at(best, place, rank)
    out = np.zeros(count * size, np.uint64)
    first = rank == best[place]
    out[place[first]] = dart[first] | np.uint64(1)
    return out.reshape(count, size)


def shingles(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles (as 64-bit hashes) of each text, the text they belong to, and how often they occur.

    A text of fewer words is one shingle; a text without words has none.
    """
    words, count = read_words(texts)
    if not len(words.word):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbol = mix(words.hash)[words.word]
    size = np.bincount(words.text, minlength=count)
    start = np.cumsum(size) - size
    number = np.where(size > 0, np.maximum(size - words_each + 1, 1), 0)
    begin = spread(start, number)
    owner = np.repeat(np.arange(count), number)
    end = (start + size)[owner]
    hashes = np.zeros(len(begin), np.uint64)
    for k in range(words_each):
        at = np.minimum(begin + k, len(symbol) - 1)
        hashes = hashes * np.uint64(BASE) + np.where(begin + k < end, symbol[at], np.uint64(0))
    # Bound to the text, so that equal hashes are repeats within it.
    _, first, times = np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
    order = np.argsort(first)
    return mix(hashes[first[order]]), owner[first[order]], times[order]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def sketch_documents(docs: DataFrame, weights: str = "presence") -> DataFrame:
    """Shingles and band hashes of every document.

    ``weights``: "presence" counts each different shingle once, so similarity
    is that of sets; "count" weighs it by how often it occurs.  Returns
    ``doc_id``, ``key`` (a hash of id and text), ``content`` (a hash of the whole weighted set; null without
    words), ``shingles`` (32-bit hashes) and ``bands``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            _, offsets = flat_texts(texts)
            for a, b in blocks(offsets, texts=BLOCK_TEXTS):
                item, owner, times = shingles(texts.slice(a, b - a))
                weight = times.astype(np.float64) if weights == "count" else np.ones(len(item))
                darts = dart_signatures(item, weight, owner, b - a, BANDS * BAND_ROWS).reshape(b - a, BANDS, BAND_ROWS)
                band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (b - a, 1))
                for row in range(BAND_ROWS):
                    band = mix(band + darts[:, :, row])
                content = np.zeros(b - a, np.uint64)
                np.add.at(content, owner, mix(item + weight.astype(np.uint64)))
                size = np.bincount(owner, minlength=b - a)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        batch.column(2).slice(a, b - a),
                        pa.array(content.view(np.int64), mask=size == 0),
                        _lists((item & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), size),
                        _lists(band.view(np.int64).ravel(), np.full(b - a, BANDS)),
                    ],
                    ["doc_id", "key", "content", "shingles", "bands"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", document_key()).mapInArrow(
        run, f"doc_id {id_type}, key long, content long, shingles array<int>, bands array<long>"
    )


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose shingles are at least so similar."""
    first = sets.select(F.col("content").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("content").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.distinct()
        .join(second, "b")
        .join(first, "a")
        .filter(both >= least * (F.size("a_set") + F.size("b_set") - both))
        .select("a", "b")
    )


def _pairs_of_followers(led: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different groups that follow one leader and may be similar; no similar pair is left out.

    Let X and Y be the shingles in which two followers x and y differ from
    their leader.  The two are similar only if X and Y have m shingles in
    common, m = (|X| + |Y| - c (|x| + |y|)) / 2 with c = (1 - least) / (1 + least).
    Then, in any one order, the first |X| - m + 1 of X and the first
    |Y| - m + 1 of Y have one in common.  Shingles that the leader lacks come
    first, as few followers share them.  How much of a list can matter to any
    partner follows from x not being similar to the leader itself; the join
    then holds each pair to its own m.
    """

    def rooted(rows: DataFrame, node: str, root: str) -> DataFrame:
        known = roots.select(F.col("node").alias(node), F.col("root").alias(root))
        return rows.join(known, node, "left").withColumn(root, F.coalesce(root, node))

    placed = rooted(rooted(led.toDF("leader", "content"), "content", "root"), "leader", "leader_root")
    placed = checkpointed(placed.withColumn("apart", F.col("root") != F.col("leader_root")).drop("leader_root"))
    split = placed.filter("apart").select("leader").distinct()
    own = sets.select("content", F.col("shingles").alias("own"))
    lead = sets.select(F.col("content").alias("leader"), F.col("shingles").alias("lead"))
    differing = F.concat(F.array_sort(F.array_except("own", "lead")), F.array_sort(F.array_except("lead", "own")))
    told = (
        placed.join(split, "leader", "left_semi")
        .join(own, "content")
        .join(lead, "leader")
        .select("leader", "content", "root", "apart", F.size("own").alias("n"), F.size("lead").alias("n_lead"), differing.alias("differing"))
    )
    told = stored(told, "differences")
    # A little is taken off or added where rounding could shorten a list.
    c, size = (1 - least) / (1 + least), F.size("differing")
    of_any = size - F.floor((size + c * (F.col("n_lead") - F.col("n"))) / 2 - 1e-6)
    of_apart = F.floor((1 - least) / least * F.col("n") + 1e-6) + 1

    def telling(rows: DataFrame, count: Column, side: str) -> DataFrame:
        first = F.slice("differing", 1, F.greatest(count, F.lit(0)).cast("int"))
        columns = [F.col(x).alias(f"{side}_{x}") for x in ("content", "root", "n")]
        rows = rows.select("leader", *columns, size.alias("size"), F.posexplode(first).alias("place", "shingle"))
        return rows.withColumn(f"{side}_left", F.col("size") - F.col("place")).withColumnRenamed("size", f"{side}_size").drop("place")

    # The first shingle that X and Y share has at least m - 1 others behind it in both.
    needed = (F.col("x_size") + F.col("y_size") - c * (F.col("x_n") + F.col("y_n"))) / 2
    return (
        telling(told.filter("apart"), of_apart, "x")
        .join(telling(told, of_any, "y"), ["leader", "shingle"])
        .filter((F.col("x_root") != F.col("y_root")) & (F.least("x_left", "y_left") >= needed - 1e-6))
        .select(F.least("x_content", "y_content").alias("a"), F.greatest("x_content", "y_content").alias("b"))
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to: ``node``, ``root``.

    Every round takes the smallest root among a node's neighbours, then the
    root of that root, so long chains shrink fast.
    """
    both = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        met = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        higher = roots.select(F.col("node").alias("via"), F.col("root").alias("above"))
        new = met.join(higher, met.root == higher.via).select("node", F.least("root", "above").alias("root"), "old")
        new = checkpointed(new)
        roots = new.select("node", "root")
        if new.filter("root <> old").isEmpty():
            return roots


def group_near_duplicates(docs: DataFrame, least: float = SIMILARITY, weights: str = "presence") -> DataFrame:
    """Put documents into groups that links of similarity ``least`` or more hold together.

    Similarity is the Jaccard index of the sets of five-word shingles; words
    are runs of letters and digits in lower case.  Returns a row for every
    row: ``doc_id``, ``key`` (a hash of id and text), ``group_id`` (the smallest id of the group), ``group_size``
    and ``first``, true for the document that a filter would keep.  Documents
    without words, null texts among them, are alone.  Of rows that repeat an id
    within a group one is first.  Other columns are left out.
    """
    rows = sketch_documents(docs, weights).withColumn("row", F.monotonically_increasing_id())
    sketches = stored(rows, "sketches")
    worded = sketches.filter("content IS NOT NULL")
    sets = worded.groupBy("content").agg(F.first("shingles").alias("shingles"))
    banded = worded.groupBy("content").agg(F.first("bands").alias("bands"))
    spots = banded.select("content", F.explode("bands").alias("bucket"))
    held = spots.groupBy("bucket").agg(F.count("*").alias("held")).filter("held > 1")
    met = checkpointed(spots.join(held, "bucket"))
    # Who shares buckets with the most others is closest to the middle of its group, so it leads.
    central = met.groupBy("content").agg(F.sum("held").alias("met"))
    leaders = met.join(central, "content").groupBy("bucket").agg(F.max(F.struct("met", "content")).alias("top"))
    buckets = met.join(leaders, "bucket").select("content", F.col("top.content").alias("leader"))
    led = checkpointed(buckets.filter("content <> leader").select(F.col("leader").alias("a"), F.col("content").alias("b")).distinct())
    links = checkpointed(_similar(led, sets, least))
    roots = connected(links)

    missed = _pairs_of_followers(led, roots, sets, least)
    more = checkpointed(_similar(missed, sets, least))
    if not more.isEmpty():
        roots = connected(links.unionByName(more))

    joined = sketches.select("doc_id", "key", "row", "content").join(roots, F.col("content") == F.col("node"), "left")
    grouped = checkpointed(joined.select("doc_id", "key", "row", F.coalesce("root", "content").alias("root")))
    groups = (
        grouped.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("lead"), F.count("*").alias("size"))
    )
    return grouped.join(groups, "root", "left").select(
        "doc_id",
        "key",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("root").isNull() | (F.col("row") == F.col("lead.row"))).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each group, with all its columns.

    Rows that repeat both id and text stay or go together: drop exact copies first.
    """
    gone = group_near_duplicates(docs, least).groupBy("key").agg(F.max("first").alias("stays")).filter("NOT stays")
    return docs.join(gone, document_key() == gone.key, "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents")).drop("key")
