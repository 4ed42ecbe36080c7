"""Declared schemas and table layouts.

Raw records are read with a declared nested schema rather than inferred, so
absent fields become nulls, an empty feed is an empty table, and nested
column pruning reaches the file scan.  Numbers inside approaches arrive as
quoted text in the feed, so they are declared as strings and parsed later.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()

DIAMETER_RANGE = T.StructType(
    [T.StructField("estimated_diameter_min", D), T.StructField("estimated_diameter_max", D)]
)

ESTIMATED_DIAMETER = T.StructType(
    [T.StructField("kilometers", DIAMETER_RANGE), T.StructField("meters", DIAMETER_RANGE)]
)

RELATIVE_VELOCITY = T.StructType(
    [
        T.StructField("kilometers_per_second", S),
        T.StructField("kilometers_per_hour", S),
        T.StructField("miles_per_hour", S),
    ]
)

MISS_DISTANCE = T.StructType(
    [
        T.StructField("astronomical", S),
        T.StructField("lunar", S),
        T.StructField("kilometers", S),
        T.StructField("miles", S),
    ]
)

CLOSE_APPROACH = T.StructType(
    [
        T.StructField("close_approach_date", S),
        T.StructField("close_approach_date_full", S),
        T.StructField("epoch_date_close_approach", T.LongType()),
        T.StructField("relative_velocity", RELATIVE_VELOCITY),
        T.StructField("miss_distance", MISS_DISTANCE),
        T.StructField("orbiting_body", S),
    ]
)


# One object as listed in the feed (the fields the pipeline reads).
RECORD_FIELDS = [
    T.StructField("id", S),
    T.StructField("neo_reference_id", S),
    T.StructField("name", S),
    T.StructField("absolute_magnitude_h", D),
    T.StructField("is_potentially_hazardous_asteroid", B),
    T.StructField("estimated_diameter", ESTIMATED_DIAMETER),
    T.StructField("close_approach_data", T.ArrayType(CLOSE_APPROACH)),
    T.StructField("is_sentry_object", B),
    T.StructField("sentry_data", S),
]
RECORD = T.StructType(RECORD_FIELDS)


# A landed raw record: the feed record tagged with its feed date and run date.
LANDED_RECORD = T.StructType(
    RECORD_FIELDS + [T.StructField("date", S), T.StructField("batch_date", S)]
)
LANDED_RECORD_WITH_TIME = T.StructType(
    LANDED_RECORD.fields + [T.StructField("landed_at", T.TimestampType())]
)


# A feed response: date key -> list of records.
ENVELOPE = T.StructType(
    [T.StructField("near_earth_objects", T.MapType(S, T.ArrayType(RECORD)))]
)


# The 13 processed columns of a batch, in published order.
PROCESSED_BATCH = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("neo_reference_id", S),
        T.StructField("name", S),
        T.StructField("absolute_magnitude_h", D),
        T.StructField("is_potentially_hazardous_asteroid", B),
        T.StructField("estimated_diameter_km_max", D),
        T.StructField("estimated_diameter_km_min", D),
        T.StructField("close_approach_date_full", S),
        T.StructField("velocity_kps", D),
        T.StructField("miss_distance_km", D),
        T.StructField("orbiting_body", S),
        T.StructField("date", S),
        T.StructField("is_sentry_object", B),
    ]
)
PROCESSED_COLUMNS = PROCESSED_BATCH.fieldNames()


# The 16 wide columns, in published order.
WIDE_ROWS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("neo_reference_id", S),
        T.StructField("name", S),
        T.StructField("absolute_magnitude_h", D),
        T.StructField("is_potentially_hazardous_asteroid", B),
        T.StructField("estimated_diameter_km_max", D),
        T.StructField("estimated_diameter_km_min", D),
        T.StructField("close_approach_date_full", S),
        T.StructField("close_approach_date", S),
        T.StructField("velocity_kps", D),
        T.StructField("velocity_kmh", D),
        T.StructField("miss_distance_km", D),
        T.StructField("miss_distance_au", D),
        T.StructField("orbiting_body", S),
        T.StructField("observation_date", T.DateType()),
        T.StructField("is_sentry_object", B),
    ]
)
WIDE_COLUMNS = WIDE_ROWS.fieldNames()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


# The keyed table in the weekly (batch) layout.
BATCH_TABLE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("neo_reference_id", S),
        T.StructField("name", S),
        T.StructField("absolute_magnitude_h", dec(10, 6)),
        T.StructField("is_potentially_hazardous_asteroid", B),
        T.StructField("estimated_diameter_km_max", dec(15, 6)),
        T.StructField("estimated_diameter_km_min", dec(15, 6)),
        T.StructField("close_approach_date_full", S),
        T.StructField("velocity_kps", dec(15, 6)),
        T.StructField("miss_distance_km", dec(15, 6)),
        T.StructField("orbiting_body", S),
        T.StructField("date", S),
        T.StructField("is_sentry_object", B),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("batch_date", S),
    ]
)
BATCH_TABLE_COLUMNS = BATCH_TABLE.fieldNames()


# The keyed table in the notebook (wide) layout.
WIDE_TABLE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("neo_reference_id", S),
        T.StructField("name", S),
        T.StructField("absolute_magnitude_h", dec(10, 6)),
        T.StructField("is_potentially_hazardous_asteroid", B),
        T.StructField("estimated_diameter_km_max", dec(15, 6)),
        T.StructField("estimated_diameter_km_min", dec(15, 6)),
        T.StructField("close_approach_date_full", S),
        T.StructField("close_approach_date", S),
        T.StructField("velocity_kps", dec(15, 6)),
        T.StructField("velocity_kmh", dec(15, 6)),
        T.StructField("miss_distance_km", dec(20, 6)),
        T.StructField("miss_distance_au", dec(15, 10)),
        T.StructField("orbiting_body", S),
        T.StructField("observation_date", T.DateType()),
        T.StructField("is_sentry_object", B),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
WIDE_TABLE_COLUMNS = WIDE_TABLE.fieldNames()

LAYOUTS = {"batch": BATCH_TABLE, "wide": WIDE_TABLE}


# Declared text lengths (VARCHAR(n)) of each layout.
BATCH_TEXT_LIMITS = {
    "id": 20,
    "neo_reference_id": 20,
    "name": 255,
    "close_approach_date_full": 50,
    "orbiting_body": 50,
}
WIDE_TEXT_LIMITS = dict(BATCH_TEXT_LIMITS, close_approach_date=20)


# Columns that may not be null in either layout.
REQUIRED_COLUMNS = ("id", "neo_reference_id")


# Staged CSV rows: every field as written, all text.
STAGED_TEXT = T.StructType([T.StructField(c, S) for c in PROCESSED_COLUMNS])


def table_measures(layout: T.StructType) -> dict[str, T.DecimalType]:
    """Decimal measure columns of a layout with their declared types."""
    return {f.name: f.dataType for f in layout.fields if isinstance(f.dataType, T.DecimalType)}
