"""Removal of long passages that occur more than once in a corpus.

Every start of a repeated passage is a suffix that shares its first ``length``
bytes with another suffix.  Such suffixes have the same anchor: the n-gram of
the passage with the smallest hash, at the same distance.  So suffixes are
grouped by anchor first, in runs of neighbouring starts, and whole runs are
compared by their prefix hashes.  Runs of one anchor that differ are divided:
first into blocks of starts, then, where blocks that share most of
their bytes still differ, into single starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.llm.tables import checkpointed, document_key, stored
from closepass.llm.texts import PrefixHash, blocks, flat_texts, mix, spread
from closepass.runtime import read_table

PASSAGE_BYTES = 400
# Places within a block of texts take so many bits beside the hash of an n-gram.
PLACE_BITS = 31
# So many of the most frequent hashes, a list small enough to broadcast at any size, are spread over so many parts in joins.
FREQUENT, SPREAD = 1000, 64
# Neighbouring starts of passages: the first, how many, the way from it to the anchor, whether they are still to be
# decided, and the hashes of what all their passages share and of all they cover.
STRETCH = "key long, begin int, starts int, lead int, wanted boolean, core long, whole long"


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from two running minima over blocks of that width."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> list[np.ndarray]:
    """Runs of neighbouring starts whose passages share an anchor.

    Returns the text of each run, its first start there, its number of starts,
    the way from the first start to the anchor, the hash of the anchor, and a
    hash of all bytes that the passages cover.
    """
    starts = spread(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(starts):
        return [np.zeros(0, np.int64)] * 6
    prefix = PrefixHash(data)
    at = np.arange(len(data) - gram + 1)
    grams = mix(prefix.of(at, at + gram))
    ranked = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at.astype(np.uint64)
    anchor = (_sliding_smallest(ranked, length - gram + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    own = anchor[starts]
    first = np.append(True, (own[1:] != own[:-1]) | (np.diff(starts) != 1))
    begin, end = starts[first], starts[np.append(first[1:], True)]
    own = own[first]
    text = np.searchsorted(offsets, begin, "right") - 1
    return [text, begin - offsets[text], end - begin + 1, own - begin, grams[own], _whole(prefix, begin, end, own, length)]


def _whole(prefix: PrefixHash, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Hash of all bytes of the passages from ``first`` to ``last``, and of their places around the anchor."""
    return mix(prefix.of(first, last + length) + mix(((anchor - first) << 32 | last - first).astype(np.uint64)))


def _table(columns: list[np.ndarray | pa.Array]) -> pa.RecordBatch:
    """Columns of STRETCH; hashes are kept as signed numbers."""
    names = [x.split()[0] for x in STRETCH.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
    signed = [x.view(np.int64) if isinstance(x, np.ndarray) and x.dtype == np.uint64 else x for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(x).cast(t) for x, t in zip(signed, kinds)], names)


def divided(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """Divide stretches of starts into blocks of ``size``, counted from their anchor.

    ``pieces`` has the columns of STRETCH but the hashes, and ``bytes``, which
    the passages of the stretch cover.  ``core`` of a block is the hash of the
    bytes that all its passages share.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("bytes").cast(pa.large_binary()))
            count, lead = (batch.column(x).to_numpy().astype(np.int64) for x in ("starts", "lead"))
            for a, b in blocks(offsets):
                prefix = PrefixHash(data[offsets[a] : offsets[b]])
                begin = offsets[a:b] - offsets[a]
                end, anchor = begin + count[a:b] - 1, begin + lead[a:b]
                nearest = (anchor - end) // size
                each = (anchor - begin) // size - nearest + 1
                row, block = np.repeat(np.arange(b - a), each), spread(nearest, each)
                high = anchor[row] - block * size
                low = high - size + 1
                first, last = np.maximum(low, begin[row]), np.minimum(high, end[row])
                core = mix(prefix.of(high, low + length) + mix(block.astype(np.uint64)))
                whole = _whole(prefix, first, last, anchor[row], length)
                key, start, wanted = (batch.column(x).take(pa.array(row + a)) for x in ("key", "begin", "wanted"))
                start = start.to_numpy() + first - begin[row]
                yield _table([key, start, last - first + 1, anchor[row] - first, wanted, core, whole])

    return pieces.select("key", "begin", "starts", "lead", "wanted", "bytes").mapInArrow(divide, STRETCH)


def _joined(stretches: DataFrame, found: DataFrame, on: list[str]) -> DataFrame:
    """Join stretches with ``found``, which has one row and a count, ``times``, for each ``on``.

    A very common passage would fill one task, so the most frequent rows of
    ``found`` are repeated in SPREAD parts and their stretches dealt over these.
    """
    frequent = found.orderBy(F.desc("times"), *on).limit(FREQUENT).select(*on, F.lit(True).alias("frequent"))
    dealt = stretches.join(F.broadcast(frequent), on, "left").withColumn(
        "part", F.expr(f"if(frequent, pmod(xxhash64(key, begin), {SPREAD}), 0L)")
    )
    parts = found.join(F.broadcast(frequent), on, "left").withColumn(
        "part", F.explode(F.expr(f"if(frequent, sequence(0L, {SPREAD - 1}L), array(0L))"))
    )
    return dealt.drop("frequent").join(parts.drop("frequent", "times"), [*on, "part"]).drop("part")


def compared(stretches: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Compare stretches of one core as wholes.

    Returns the spans of wanted stretches that occur again, and the stretches
    whose parts must be compared: one of each kind, where a core has several.
    It is ``wanted`` if nothing has been found out about it yet.
    """
    cores = stretches.groupBy("core").agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed"))
    shared = stored(_joined(stretches, checkpointed(cores.filter("times > 1")), ["core"]), "shared")
    mixed = shared.filter("mixed")
    kinds = checkpointed(
        mixed.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "begin", "starts", "lead", "wanted")).alias("one"))
    )
    again = shared.filter("not mixed").unionByName(_joined(mixed, kinds.filter("times > 1").drop("one"), ["core", "whole"]))
    spans = again.filter("wanted").select("key", "begin", (F.col("begin") + F.col("starts") - 1 + length).alias("end"))
    return spans, kinds.select("one.*", "times").withColumn("wanted", F.expr("wanted and times = 1")).drop("times")


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Where passages of ``length`` bytes occur that also start anywhere else.

    Returns ``key`` (see :func:`cut_repeats`) and ``spans``, a list of
    (begin, end) in bytes, which may overlap.
    """
    gram = max(1, length // 4)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for a, b in blocks(offsets):
                text, *places, core, whole = anchored_runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length, gram)
                yield _table([batch.column(0).take(pa.array(text + a)), *places, np.ones(len(text), bool), core, whole])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            for i, asked in enumerate(batch.column("runs")):
                run = pa.RecordBatch.from_struct_array(asked.values)
                begin = run.column("begin").to_numpy() + offsets[i]
                end = begin + run.column("starts").to_numpy() + length - 1
                covered = pa.array([data[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())
                key = pa.array(np.full(len(begin), batch.column("key")[i].as_py()))
                yield pa.RecordBatch.from_arrays([key, *run.columns, covered], ["key", *run.schema.names, "bytes"])

    keyed = docs.select(document_key(), "text")
    whole, mixed = compared(stored(keyed.mapInArrow(runs, STRETCH), "runs"), length)
    asked = mixed.groupBy("key").agg(F.collect_list(F.struct("begin", "starts", "lead", "wanted")).alias("runs"))
    found = stored(
        keyed.join(asked, "key").mapInArrow(pieces, "key long, begin int, starts int, lead int, wanted boolean, bytes binary"), "pieces"
    )
    blockwise, edges = compared(stored(divided(found, length, max(1, length // 25)), "blocks"), length)
    # The starts of a text lie in one run each, so a block belongs to the run that its anchor names.
    anchor = (F.col("begin") + F.col("lead")).alias("anchor")
    source = found.select("key", anchor, F.col("begin").alias("from"), "bytes")
    cut = F.expr(f"substring(bytes, begin - from + 1, starts + {length - 1})").alias("bytes")
    parts = edges.select("*", anchor).join(source, ["key", "anchor"]).select(*edges.columns, cut)
    single, _ = compared(stored(divided(parts, length, 1), "starts"), length)
    spans = whole.unionByName(blockwise).unionByName(single)
    return spans.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, joined into one."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > reach[:-1])
    return begin[new], reach[np.append(new[1:], True)]


def cut_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte covered by a passage of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; passages never cross texts but may repeat, and
    overlap, within one.  All copies go, the first included.  Adds ``cut`` to
    the columns of ``docs`` (a column of that name is replaced): ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.
    A null text counts as empty.  One row comes back for every row.
    """
    spans = repeated_spans(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            lists, rows = batch.column("_spans"), []
            for i in range(len(batch)):
                text = data[offsets[i] : offsets[i + 1]]
                begin, end = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if lists[i].is_valid:
                    begin, end = merged(*(x.to_numpy() for x in lists[i].values.flatten()))
                    keep = np.ones(len(text), bool)
                    keep[spread(begin, end - begin)] = False
                    text = text[keep]
                rows.append((offsets[i + 1] - offsets[i], int((end - begin).sum()), len(begin), text.tobytes()))
            names = ["n_bytes", "n_removed", "n_spans", "kept"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            done = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names) if rows else None
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.drop_columns(["_spans"]).columns, done], [*docs_names, "cut"])

    docs = docs.drop("cut")
    docs_names = docs.columns
    kept = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    spans = spans.select(F.col("key").alias("_document"), F.col("spans").alias("_spans"))
    rows = docs.withColumn("_document", document_key()).join(spans, "_document", "left").select(*docs_names, "_spans")
    return rows.mapInArrow(cut, T.StructType([*docs.schema.fields, T.StructField("cut", kept)]))


def drop_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """The same documents without their repeated passages; ``n_chars`` is counted anew.

    A character of which a part goes is lost as a whole, as U+FFFD.
    """
    changed = F.col("cut.n_removed") > 0
    text = F.when(changed, F.make_valid_utf8(F.col("cut.kept").cast("string"))).otherwise(F.col("text"))
    return cut_repeats(docs, length).withColumn("text", text).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from each document, and a digest of what remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
