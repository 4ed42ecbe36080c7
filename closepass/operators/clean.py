"""Cleaning rules of the two profiles.

The weekly (batch) profile drops rows missing a key, zero-fills four
measures and treats a missing flag as true; the notebook (wide) profile
keeps every row, zero-fills seven measures, names a missing body
``Unknown`` and treats a missing flag as false.  Both are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.functions.columns import number_or_null, timestamp_literal

BATCH_ZERO_FILLED = (
    "velocity_kps",
    "miss_distance_km",
    "estimated_diameter_km_max",
    "estimated_diameter_km_min",
)
WIDE_ZERO_FILLED = (
    "absolute_magnitude_h",
    "estimated_diameter_km_max",
    "estimated_diameter_km_min",
    "velocity_kps",
    "velocity_kmh",
    "miss_distance_km",
    "miss_distance_au",
)
FLAGS = ("is_potentially_hazardous_asteroid", "is_sentry_object")


def zero_fill(c: str) -> Column:
    """Null or NaN becomes 0.0 (the input is referenced once, so it is computed once)."""
    return F.coalesce(number_or_null(c), F.lit(0.0))


def nan_to_null(c: str) -> Column:
    return number_or_null(c)


def has_key(c: str) -> Column:
    """A key is present when it is neither null nor empty text."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def drop_missing_keys(rows: DataFrame, keys: tuple[str, ...] = ("id", "neo_reference_id")) -> DataFrame:
    """Drop a row when any key is null or empty text (white space counts as present)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & has_key(k)
    return rows.filter(cond)


def fill_batch_defaults(rows: DataFrame, nan_magnitude_to_null: bool = False) -> DataFrame:
    """Weekly profile: zero-fill speed, distance and both km diameters; null flags become true."""
    cols = {c: zero_fill(c) for c in BATCH_ZERO_FILLED}
    cols.update({f: F.coalesce(F.col(f), F.lit(True)) for f in FLAGS})
    if nan_magnitude_to_null:
        cols["absolute_magnitude_h"] = nan_to_null("absolute_magnitude_h")
    return rows.withColumns(cols)


def clean_batch_rows(rows: DataFrame, nan_magnitude_to_null: bool = False) -> DataFrame:
    """The weekly run's cleaning: ``drop_missing_keys`` then ``fill_batch_defaults``."""
    return fill_batch_defaults(drop_missing_keys(rows), nan_magnitude_to_null)


def fill_wide_defaults(rows: DataFrame) -> DataFrame:
    """Notebook profile: zero-fill seven measures, ``Unknown`` body, null flags false."""
    cols = {c: zero_fill(c) for c in WIDE_ZERO_FILLED}
    cols["orbiting_body"] = F.coalesce(F.col("orbiting_body"), F.lit("Unknown"))
    cols.update({f: F.coalesce(F.col(f), F.lit(False)) for f in FLAGS})
    return rows.withColumns(cols)


def stamp_batch(rows: DataFrame, batch_date: str, load_time: dt.datetime | str) -> DataFrame:
    """One load time for the whole batch (a literal, never per row) and its run date."""
    return rows.withColumns(
        {"created_at": timestamp_literal(load_time), "batch_date": F.lit(batch_date)}
    )
