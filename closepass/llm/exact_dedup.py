"""Exact de-duplication by sorting whole texts.

Texts are dealt out by range (Spark samples the splitters), each range is
sorted outside memory, so equal texts lie next to each other, and neighbours
are compared in full.  A text that holds a large share of all rows would fill
one range; such texts are counted first and their rows spread over many runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.tables import shuffle_partitions
from closepass.runtime import read_table

# Characters of a text that a splitter between two ranges holds.
SPLITTER_CHARS = 32

# The result of exact_copies, for an engine that can hold every group in memory.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _sorted_runs(docs: DataFrame, carried: Column) -> DataFrame:
    """``carried`` of every row, with the choice made for its text.

    ``keep_id``: the largest id of that text; ``copies``: its rows;
    ``first``: whether this row is the one that stays.
    """
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select(
        carried.alias("carried"),
        F.col("doc_id").alias("id"),
        F.coalesce("text", F.lit("")).alias("content"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"),
    )
    # At most 4 * parts texts can have more than this share of the rows, so the table is small enough to broadcast.
    share = docs.count() / (4 * parts)
    frequent = (
        rows.groupBy(F.col("digest").alias("frequent"))
        .agg(F.count("*").alias("all_copies"), F.max("id").alias("largest"))
        .filter(F.col("all_copies") > max(share, 1))
    )
    run = F.when(F.col("frequent").isNull(), 0).otherwise(F.pmod(F.xxhash64("id"), F.lit(parts)))
    # Splitters are sampled on the driver, so they hold the beginning of a text and its digest, not all of it.
    same = Window.partitionBy("beginning", "digest", "run", "content")
    newest = same.orderBy(F.col("id").desc_nulls_last())
    return (
        rows.join(F.broadcast(frequent), F.col("digest") == F.col("frequent"), "left")
        .withColumns({"run": run, "beginning": F.substring("content", 1, SPLITTER_CHARS)})
        .repartitionByRange("beginning", "digest", "run")
        .select(
            "carried",
            "digest",
            F.coalesce("largest", F.first("id").over(newest)).alias("keep_id"),
            F.coalesce("all_copies", F.count("*").over(same)).alias("copies"),
            ((F.row_number().over(newest) == 1) & F.col("id").eqNullSafe(F.coalesce("largest", F.first("id").over(newest)))).alias("first"),
        )
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """Say of every document which equal text stays.

    Texts are equal when their bytes are; a null text counts as empty.  Of
    equal texts the row with the largest ``doc_id`` stays; null ids come last,
    and of rows that repeat both text and id one stays.  Returns a row for
    every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Other columns are left out.
    """
    return _sorted_runs(docs, F.col("doc_id")).select(
        F.col("carried").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("first").alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`mark_copies` keeps, with all their columns."""
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return _sorted_runs(docs, row).filter("first").select("carried.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
