"""Contiguous shards of nearly equal size, from prefix sums of document sizes.

Documents are ordered by the hash of their text, so copies are neighbours.
Each range of that order reports its total; the running totals of the ranges
give every document its place in the whole corpus, and the corpus is cut at
equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.tables import checkpointed
from closepass.runtime import read_table

SHARDS = 16
# A group of equal texts is not cut if it is no larger than this share of a shard.
WHOLE_GROUP_SHARE = 0.05


def _placed(docs: DataFrame) -> DataFrame:
    """Every document with the bytes (``start``) and rows (``rank``) before it."""
    text = F.coalesce("text", F.lit(""))
    ranges = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
        )
        .repartitionByRange("content", "doc_id")
        .withColumn("range", F.spark_partition_id())
    )
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    order = Window.partitionBy("range").orderBy("content", "doc_id", "text_crc32", "size")
    up_to = order.rowsBetween(Window.unboundedPreceding, 0)
    return checkpointed(
        ranges.join(F.broadcast(offsets), "range").select(
            "doc_id",
            "size",
            "text_crc32",
            "content",
            (F.col("bytes_before") + F.sum("size").over(up_to) - F.col("size")).alias("start"),
            (F.col("rows_before") + F.row_number().over(order) - 1).alias("rank"),
        )
    )


def _cuts(placed: DataFrame, shards: int) -> list[int]:
    """Where each shard but the first begins, moved from equal distances to the nearest end of a text or group."""
    total = placed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return []
    # Texts that lie across a target or touch one: two rows for each target at most.
    crossing = placed.filter(
        f"(start - 1) * {shards}L div {total}L != (start + size) * {shards}L div {total}L"
    ).collect()
    groups = {
        r.content: (r.start, r.start + r.size)
        for r in placed.filter(F.col("content").isin([r.content for r in crossing]))
        .groupBy("content")
        .agg(F.min("start").alias("start"), F.sum("size").alias("size"))
        .collect()
    }
    cuts = []
    for k in range(1, shards):
        row = next(r for r in crossing if r.start * shards <= total * k <= (r.start + r.size) * shards)
        first, last = groups[row.content]
        if last - first > WHOLE_GROUP_SHARE * total / shards:
            first, last = row.start, row.start + row.size
        cuts.append(first if 2 * total * k <= (first + last) * shards else last)
    return cuts


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` contiguous shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text plus 1; a null text has
    length 0.  A shard differs from the mean by no more than about one
    document, or one group of equal texts of up to 5 % of a shard: those stay
    together, larger groups are cut.  Returns a row for every row: ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, the place in the shard
    from 0.  Repeated rows and null ids are placed like others; an empty table
    gives no rows; other columns are left out.
    """
    placed = _placed(docs)
    shard = F.lit(0)
    for cut in _cuts(placed, shards):
        shard = shard + (F.col("start") >= F.lit(cut)).cast("int")
    dealt = placed.withColumn("shard", shard)
    first = dealt.groupBy("shard").agg(F.min("rank").alias("first_rank"))  # a row per shard
    return dealt.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first_rank")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
