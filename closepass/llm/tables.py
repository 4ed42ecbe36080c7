"""Reliable intermediate tables: what later steps read again is kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps see the same rows however often they read them, and a lost
    executor costs no recomputation of what came before.
    """
    context = df.sparkSession.sparkContext
    root = runtime.work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """As :func:`checkpointed`, but as compressed Parquet, for wide rows read by column."""
    path = runtime.new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """``key``: names a document by its id and text, so documents that repeat an id stay apart."""
    return F.xxhash64("doc_id", "text").alias("key")
