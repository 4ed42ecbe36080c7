"""Lift sizes, approaches and measures out of nested raw records.

All of these are narrow projections: no shuffle, and Catalyst prunes the
nested fields that are not used down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.functions.columns import array_element, cast_double, parse_date
from closepass.schemas import PROCESSED_COLUMNS, WIDE_COLUMNS


def diameter(unit: str, bound: str, column: str = "estimated_diameter") -> Column:
    """``estimated_diameter.<unit>.estimated_diameter_<bound>``; null when a level is null."""
    return F.col(column)[unit][f"estimated_diameter_{bound}"]


def extract_diameters(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kilometre and metre diameters as four columns (metres read, not converted)."""
    keep = keep if keep is not None else ["id", "date", "batch_date"]
    return records.select(
        *keep,
        diameter("kilometers", "min").alias("km_min"),
        diameter("kilometers", "max").alias("km_max"),
        diameter("meters", "min").alias("m_min"),
        diameter("meters", "max").alias("m_max"),
    )


def approach(i: int = 0, column: str = "close_approach_data") -> Column:
    """The approach at position ``i`` of the list, by position only."""
    return array_element(F.col(column), i)


def approach_columns(i: int = 0, column: str = "close_approach_data") -> dict[str, Column]:
    """Text fields and parsed measures of one approach.

    Approach numbers are quoted text in the feed; each is read whole with
    sign and exponent allowed, and anything malformed becomes null.
    """
    a = approach(i, column)
    return {
        "close_approach_date": a["close_approach_date"],
        "close_approach_date_full": a["close_approach_date_full"],
        "orbiting_body": a["orbiting_body"],
        "velocity_kps": cast_double(a["relative_velocity"]["kilometers_per_second"]),
        "velocity_kmh": cast_double(a["relative_velocity"]["kilometers_per_hour"]),
        "miss_distance_km": cast_double(a["miss_distance"]["kilometers"]),
        "miss_distance_au": cast_double(a["miss_distance"]["astronomical"]),
    }


def first_approach(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The first listed approach of each record (never the nearest or earliest)."""
    keep = keep if keep is not None else ["id", "date", "batch_date"]
    cols = approach_columns(0)
    order = [
        "close_approach_date",
        "close_approach_date_full",
        "orbiting_body",
        "velocity_kps",
        "velocity_kmh",
        "miss_distance_km",
        "miss_distance_au",
    ]
    return records.select(*keep, *[cols[c].alias(c) for c in order])


def processed_columns() -> dict[str, Column]:
    """Expressions for the 13 processed batch columns of a raw record."""
    a = approach_columns(0)
    return {
        "id": F.col("id"),
        "neo_reference_id": F.col("neo_reference_id"),
        "name": F.col("name"),
        "absolute_magnitude_h": F.col("absolute_magnitude_h"),
        "is_potentially_hazardous_asteroid": F.col("is_potentially_hazardous_asteroid"),
        "estimated_diameter_km_max": diameter("kilometers", "max"),
        "estimated_diameter_km_min": diameter("kilometers", "min"),
        "close_approach_date_full": a["close_approach_date_full"],
        "velocity_kps": a["velocity_kps"],
        "miss_distance_km": a["miss_distance_km"],
        "orbiting_body": a["orbiting_body"],
        "date": F.col("date"),
        "is_sentry_object": F.col("is_sentry_object"),
    }


def to_processed(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Raw records to the 13-column processed batch, one row per record, no cleaning."""
    cols = processed_columns()
    return records.select(*[cols[c].alias(c) for c in PROCESSED_COLUMNS], *(extra or []))


def to_wide(records: DataFrame, date_column: str = "date", extra: list[str] | None = None) -> DataFrame:
    """Raw records to the 16 wide columns (before defaults are filled)."""
    a = approach_columns(0)
    cols = {
        "id": F.col("id"),
        "neo_reference_id": F.col("neo_reference_id"),
        "name": F.col("name"),
        "absolute_magnitude_h": F.col("absolute_magnitude_h"),
        "is_potentially_hazardous_asteroid": F.col("is_potentially_hazardous_asteroid"),
        "estimated_diameter_km_max": diameter("kilometers", "max"),
        "estimated_diameter_km_min": diameter("kilometers", "min"),
        "observation_date": parse_date(F.col(date_column)),
        "is_sentry_object": F.col("is_sentry_object"),
        **a,
    }
    return records.select(*[cols[c].alias(c) for c in WIDE_COLUMNS], *(extra or []))


def flat_record_columns() -> list[Column]:
    """A raw record with nested groups shown flat: diameters and one list per approach field."""
    ca = F.col("close_approach_data")

    def field(*path: str) -> Column:
        def pick(x: Column) -> Column:
            for p in path:
                x = x[p]
            return x

        return F.transform(ca, pick)

    return [
        F.col("id"),
        F.col("neo_reference_id"),
        F.col("name"),
        F.col("absolute_magnitude_h"),
        F.col("is_potentially_hazardous_asteroid"),
        diameter("kilometers", "min").alias("km_min"),
        diameter("kilometers", "max").alias("km_max"),
        diameter("meters", "min").alias("m_min"),
        diameter("meters", "max").alias("m_max"),
        field("close_approach_date").alias("ca_date"),
        field("close_approach_date_full").alias("ca_date_full"),
        field("epoch_date_close_approach").alias("ca_epoch"),
        field("relative_velocity", "kilometers_per_second").alias("ca_kps"),
        field("relative_velocity", "kilometers_per_hour").alias("ca_kph"),
        field("relative_velocity", "miles_per_hour").alias("ca_mph"),
        field("miss_distance", "astronomical").alias("ca_au"),
        field("miss_distance", "lunar").alias("ca_lunar"),
        field("miss_distance", "kilometers").alias("ca_km"),
        field("miss_distance", "miles").alias("ca_miles"),
        field("orbiting_body").alias("ca_body"),
        F.col("is_sentry_object"),
        F.col("sentry_data"),
    ]


def flatten_record(records: DataFrame, extra: list[str] | None = None, lead: list[str] | None = None) -> DataFrame:
    """Show each record's nested groups flat (see ``flat_record_columns``)."""
    return records.select(*(lead or []), *flat_record_columns(), *(extra or []))
