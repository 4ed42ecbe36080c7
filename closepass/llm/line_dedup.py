"""Removal of runs of lines that were seen before.

Documents become sequences of line ids.  Suffixes of all sequences are ranked
by their first line, then by their first 2, 3, ... lines from the ranks before,
until the ranks tell the suffixes apart by as many lines as a run needs.
Suffixes of one rank form an interval whose common prefix is at least that
long.  A run counts by its lines or, if it has fewer, by its bytes.  Every
longer repeated run is made up of overlapping runs of these lengths, so ranks
by more lines would find no further line.  The earliest copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.tables import checkpointed, document_key
from closepass.runtime import read_table

RUN_LINES = 3
# Runs of fewer lines count if they have so many bytes, about as many as three usual lines.
RUN_BYTES = 200


def _ranked(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with ``rank``, the place of their values in sorted order.

    Suffixes whose values no other has leave: they begin no repeated run.
    """
    ranges = checkpointed(
        suffixes.groupBy(*by).count().filter("count > 1").select(*by).repartitionByRange(*by).withColumn("range", F.spark_partition_id())
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    before = ranges.groupBy("range").agg(F.count("*").alias("held"))
    before = before.select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*by)) + F.col("before")
    ranks = ranges.join(F.broadcast(before), "range").select(*by, place.alias("new_rank"))
    return checkpointed(suffixes.join(ranks, by).drop(*by).withColumnRenamed("new_rank", "rank"))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Lines in a later copy of a run of ``run_lines`` lines or ``run_bytes`` bytes: ``key`` and ``lines`` (from 0)."""
    ids = F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("id"), F.octet_length(line).alias("last")))
    documents = (
        docs.select(document_key(), "doc_id", ids.alias("ids")).groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("ids").alias("ids"))
    )
    lines = documents.select("key", "doc_id", F.posexplode("ids").alias("line", "own"))
    # ``size``: bytes of the lines that are ranked; ``last``: of the last one of them.
    suffixes = _ranked(lines.select("key", "doc_id", "line", "own.*", F.col("own.last").cast("long").alias("size")), ["id"])
    runs = None
    for known in range(1, run_lines + 1):
        if known > 1:
            follower = F.lead(F.struct("rank", "last", "line")).over(Window.partitionBy("key").orderBy("line"))
            pairs = suffixes.withColumn("next", follower).filter("next.line = line + 1")
            size = (F.col("size") + F.col("next.last")).alias("size")
            pairs = pairs.select("key", "doc_id", "line", "next.last", size, F.col("rank").alias("own_rank"), F.col("next.rank").alias("next_rank"))
            suffixes = _ranked(pairs, ["own_rank", "next_rank"])
        enough = suffixes if known == run_lines else suffixes.filter(F.col("size") >= run_bytes)
        enough = enough.select("key", "doc_id", "line", "rank", F.lit(known).alias("known"))
        runs = enough if runs is None else runs.unionByName(enough)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "line")
    intervals = runs.groupBy("known", "rank").agg(F.min(place).alias("earliest"))
    later = runs.join(checkpointed(intervals), ["known", "rank"]).filter(place != F.col("earliest"))
    # A copy that overlaps the earliest one loses only what reaches beyond it.
    beyond = F.when(F.col("earliest.key") == F.col("key"), F.col("earliest.line") + F.col("known")).otherwise(0)
    covered = F.explode(F.sequence(F.greatest("line", beyond), F.col("line") + F.col("known") - 1)).alias("line")
    return later.select("key", covered).groupBy("key").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Delete runs of at least ``run_lines`` lines or ``run_bytes`` bytes that an earlier place already has.

    Places are ordered by ``doc_id`` (nulls last), then by line.  The earliest
    copy of a run stays whole, also where a later one overlaps it.  Lines are
    split at newlines and equal when all their characters are.  Returns a row
    for every row: ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` without
    the deleted lines.  Null texts stay null with no lines; rows that repeat id
    and text are one document and stay alike; other columns are left out.
    """
    gone = repeated_lines(docs, run_lines, run_bytes)
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return (
        docs.select("doc_id", "text", document_key())
        .join(gone, "key", "left")
        .select(
            "doc_id",
            F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
            F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_removed"),
            F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents have."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
