"""Labelled documents for fitting classifiers, and the rows kept apart to test them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One row in four, chosen by the checksum of its id, is never learnt from.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of every labelled document that may be learnt from."""
    return (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def chosen_labels(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of about ``per_class`` usable documents of each label at most, by the hash of their id."""
    usable = usable_labels(labels, label)
    part = F.lit(0)
    for row in usable.groupBy("label").count().collect():
        part = F.when(F.col("label") == row.label, int(min(1, per_class / row["count"]) * (1 << 30))).otherwise(part)
    return usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part)


def label_share(labels: DataFrame, label: str) -> float:
    """How common label 1 is among all documents that may be learnt from."""
    each = {r.label: r["count"] for r in usable_labels(labels, label).groupBy("label").count().collect()}
    return each.get(1, 0) / max(1, sum(each.values()))
