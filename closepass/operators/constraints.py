"""Declared column rules and primary-key checks, enforced in Spark.

Parquet tables do not enforce NOT NULL, VARCHAR(n) or DECIMAL range, so the
load checks them itself before writing.  Column rules are one projection (an
array of broken rules per row); key checks are one aggregation plus a
semi-join against the stored keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions.columns import cast_decimal
from closepass.schemas import BATCH_TABLE, BATCH_TEXT_LIMITS, REQUIRED_COLUMNS, table_measures

BATCH_MEASURES = table_measures(BATCH_TABLE)


def rule_checks(
    required: tuple[str, ...] = REQUIRED_COLUMNS,
    text_limits: dict[str, int] | None = None,
    measures: dict[str, T.DecimalType] | None = None,
) -> list[tuple[str, str, Column]]:
    """``(column, rule, broken)`` for every declared rule; ``broken`` is never null.

    ``not_null``: a required column is null.  ``max_length``: text longer
    than its declared length, in characters.  ``range``: a measure that,
    rounded half-up to its declared scale, does not fit its declared
    precision; NaN never fits.  Nulls break only ``not_null``.
    """
    text_limits = BATCH_TEXT_LIMITS if text_limits is None else text_limits
    measures = BATCH_MEASURES if measures is None else measures
    checks = [(c, "not_null", F.col(c).isNull()) for c in required]
    checks += [
        (c, "max_length", F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))) for c, n in text_limits.items()
    ]
    for c, t in measures.items():
        v = F.col(c)
        bad = cast_decimal(v.cast("double"), t.precision, t.scale).isNull() & v.isNotNull()
        checks.append((c, "range", bad))
    return checks


def is_valid(**kwargs) -> Column:
    """True when a row breaks no rule: a plain boolean, so filters on it stay in generated code."""
    cond = F.lit(True)
    for _, _, broken in rule_checks(**kwargs):
        cond = cond & ~broken
    return cond


def _explode_broken(rows: DataFrame, keep: list[str], **kwargs) -> DataFrame:
    checks = rule_checks(**kwargs)
    stacked = F.array(
        *[
            F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
            for c, r, broken in checks
        ]
    )
    return rows.select(*keep, F.inline(stacked)).filter(F.col("column_name").isNotNull())


def column_violations(rows: DataFrame, **kwargs) -> DataFrame:
    """One row per (row, broken rule): ``id, column_name, rule``."""
    return _explode_broken(rows, ["id"], **kwargs)


def split_valid(rows: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, one row per broken rule with the row's values)."""
    ok = is_valid(**kwargs)
    return rows.filter(ok), _explode_broken(rows.filter(~ok), list(rows.columns), **kwargs)


def key_violations(batch: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Ids that would break the primary key: repeated in the batch or already stored.

    Ids compare as exact binary text.  The per-id count is a partial (map
    side) aggregation, so a hot id costs one row per task before the
    shuffle.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n_batch_rows"))
    repeated = counts.filter(F.col("n_batch_rows") >= 2).select(
        key, F.lit("repeated_in_batch").alias("reason"), "n_batch_rows"
    )
    # The batch's ids probe the stored ids (the batch is the build side), so
    # the stored table is scanned, not shuffled, when the batch is small.
    stored_hits = stored.select(key).join(counts.select(key), key, "left_semi")
    existing = counts.join(stored_hits, key, "left_semi").select(
        key, F.lit("exists_in_table").alias("reason"), "n_batch_rows"
    )
    return repeated.unionByName(existing)
