"""Typing processed batch rows that arrive as CSV text.

Every field arrives as text with empty text for a missing value.  Typing is
one projection: empty text is null, flags are exactly ``True``/``False``,
numbers are decimal text (sign and exponent allowed) and ids stay text with
their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.functions.columns import cast_double, parse_flag_text
from closepass.schemas import PROCESSED_BATCH

NUMERIC = (
    "absolute_magnitude_h",
    "estimated_diameter_km_max",
    "estimated_diameter_km_min",
    "velocity_kps",
    "miss_distance_km",
)
FLAG_COLUMNS = ("is_potentially_hazardous_asteroid", "is_sentry_object")


def empty_as_null(c: str):
    return F.when(F.col(c) != "", F.col(c))


def type_staged(rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Staged text rows to the 13 typed processed columns, no cleaning."""
    carry = carry if carry is not None else ["batch_date", "source_file", "line_no"]
    cols = []
    for f in PROCESSED_BATCH.fields:
        c = f.name
        if c in NUMERIC:
            cols.append(cast_double(empty_as_null(c)).alias(c))
        elif c in FLAG_COLUMNS:
            cols.append(parse_flag_text(F.col(c)).alias(c))
        else:
            cols.append(empty_as_null(c).alias(c))
    return rows.select(*carry, *cols)
