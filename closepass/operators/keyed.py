"""Choosing one row per key, within a batch and across loads.

One row per key is chosen with ``max`` over a struct whose leading fields
encode the preference order.  ``max`` is a declarative aggregate, so Spark
combines rows on the map side before the shuffle: a key holding a third of
the data is reduced to one row per task instead of being sorted in one
task, which a ``row_number`` window would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions.columns import cast_decimal, descending_text_key
from closepass.schemas import BATCH_TABLE


def to_table_types(rows: DataFrame, layout: T.StructType = BATCH_TABLE) -> DataFrame:
    """Cast measures to the layout's decimals (half-up) and order columns as declared."""
    cols = []
    for f in layout.fields:
        if f.name not in rows.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType) and not isinstance(
            rows.schema[f.name].dataType, T.DecimalType
        ):
            cols.append(cast_decimal(F.col(f.name).cast("double"), f.dataType.precision, f.dataType.scale).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def preference(*fields: tuple[str, str]) -> list[Column]:
    """Struct fields for ``max`` from ``(column, 'max' | 'min_nulls_last')`` pairs.

    ``max`` prefers larger values with nulls lowest.  ``min_nulls_last``
    prefers the smallest text, non-null before null.
    """
    out = []
    for i, (c, how) in enumerate(fields):
        if how == "max":
            out.append(F.col(c).alias(f"_p{i}"))
        elif how == "min_nulls_last":
            out.append(F.col(c).isNotNull().alias(f"_p{i}n"))
            out.append(descending_text_key(F.col(c)).alias(f"_p{i}"))
        else:
            raise ValueError(how)
    return out


# Which of an id's batch rows wins: latest date, farthest, fastest, then the
# smallest name with nulls last.
BATCH_ROW_PREFERENCE = (
    ("date", "max"),
    ("miss_distance_km", "max"),
    ("velocity_kps", "max"),
    ("name", "min_nulls_last"),
)


def pick_per_key(rows: DataFrame, key: str | list[str], prefer: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row per key (a column or several): the greatest by ``prefer``; remaining ties go to the greatest row."""
    keys = [key] if isinstance(key, str) else key
    payload = [c for c in rows.columns if c not in keys]
    ranked = F.struct(*preference(*prefer), F.struct(*payload).alias("_row"))
    return (
        rows.groupBy(*keys)
        .agg(F.max(ranked).alias("_best"))
        .select(*keys, *[F.col("_best._row")[c].alias(c) for c in payload])
        .select(*rows.columns)
    )


def fold_loads(rows: DataFrame, key: str, prefer: tuple[tuple[str, str], ...], load: str = "load") -> DataFrame:
    """One row per key out of the rows of several loads, each load named in the column ``load``.

    The greatest row by ``prefer`` holds; remaining ties go to the greatest in
    the other columns.  ``created_at`` has no say in this and comes from the
    key's first load.
    """
    own = [c for c in rows.columns if c not in (key, load, "created_at")]
    folds = [F.max(F.struct(*preference(*prefer), F.struct(*own).alias("_row"))).alias("_best")]
    created = []
    if "created_at" in rows.columns:
        folds.append(F.min(F.struct(load, "created_at")).alias("_first"))
        created = [F.col("_first.created_at")]
    return rows.groupBy(key).agg(*folds).select(key, *[F.col("_best._row")[c].alias(c) for c in own], *created)


# Which row of an id is kept among those of several runs: the greatest by run date,
# feed date, distance and speed, then the smallest name.
LATEST_ROW_PREFERENCE = (
    ("batch_date", "max"),
    ("date", "max"),
    ("miss_distance_km", "max"),
    ("velocity_kps", "max"),
    ("name", "min_nulls_last"),
)

