"""Data-quality aggregates over the loaded table and the landed records.

Every scalar report is a single global aggregate (partial per task, one
final merge), and the full report computes all scalar checks in one pass
over the table before reshaping them into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

HAZARD = "is_potentially_hazardous_asteroid"


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def mean_of(c: str) -> Column:
    """Mean as a double: sum / count of non-null values; null on no values.

    Decimal columns are summed exactly before the division.
    """
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)))


def sum_indicator(cond: Column) -> Column:
    """SUM(CASE WHEN cond THEN 1 ELSE 0 END): null on no rows."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def total_records(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("total_records"))


def unique_objects(rows: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-null ids, exact text."""
    return rows.agg(F.count_distinct(F.col(key)).alias("unique_objects"))


def hazardous_count(rows: DataFrame) -> DataFrame:
    """Rows flagged true; 0 (not null) on no rows."""
    return rows.agg(F.count_if(F.col(HAZARD)).cast("bigint").alias("hazardous_count"))


def objects_per_date(rows: DataFrame, date_column: str = "date") -> DataFrame:
    return rows.groupBy(date_column).agg(F.count(F.lit(1)).alias("count")).orderBy(date_column)


def average_diameter(rows: DataFrame, column: str = "estimated_diameter_km_max") -> DataFrame:
    return rows.agg(mean_of(column).alias("avg_diameter"))


def speed_statistics(rows: DataFrame, column: str = "velocity_kps") -> DataFrame:
    return rows.agg(
        F.min(_double(column)).alias("min_speed"),
        F.max(_double(column)).alias("max_speed"),
        mean_of(column).alias("avg_speed"),
    )


def missing_values(rows: DataFrame) -> DataFrame:
    """Zeros mark missing speed or distance; sums over no rows are null."""
    return rows.agg(
        sum_indicator(F.col("velocity_kps") == 0).alias("missing_velocity"),
        sum_indicator(F.col("miss_distance_km") == 0).alias("missing_distance"),
    )


def null_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Null count per column in one pass; columns absent from ``rows`` are skipped."""
    present = [c for c in columns if c in rows.columns]
    wide = rows.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in present])
    return wide.unpivot([], present, "column_name", "null_count")


def summary_statistics(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min, max per measure, typed (not strings as ``describe``)."""
    aggs = []
    for c in columns:
        v = _double(c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = rows.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__count").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(stacked)


def quality_columns(date_column: str = "date") -> list[Column]:
    """The batch summary aggregates: rows, distinct dates, hazardous rows, mean size, last load."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(F.col(date_column)).alias("unique_dates"),
        sum_indicator(F.col(HAZARD)).alias("hazardous_count"),
        mean_of("estimated_diameter_km_max").alias("avg_diameter"),
        F.max("created_at").alias("last_update"),
    ]


def batch_quality(table: DataFrame, batch_date: str, date_column: str = "date") -> DataFrame:
    """Summary of one batch; the batch filter reaches the scan (and partition pruning)."""
    return table.filter(F.col("batch_date") == F.lit(batch_date)).agg(*quality_columns(date_column))


def table_quality(table: DataFrame, date_column: str = "date") -> DataFrame:
    return table.agg(*quality_columns(date_column)[:3])


def quality_report(table: DataFrame, date_column: str = "date") -> DataFrame:
    """All named checks as (check, metric, value) rows.

    Scalar checks share one aggregate; the per-date counts are a second,
    grouped aggregate unioned in.
    """
    scalars = table.agg(
        F.count(F.lit(1)).cast("double").alias("total_records"),
        F.count_distinct("id").cast("double").alias("unique_objects"),
        F.count_if(F.col(HAZARD)).cast("double").alias("hazardous_count"),
        mean_of("estimated_diameter_km_max").alias("avg_diameter"),
        F.min(_double("velocity_kps")).alias("min_speed"),
        F.max(_double("velocity_kps")).alias("max_speed"),
        mean_of("velocity_kps").alias("avg_speed"),
        sum_indicator(F.col("velocity_kps") == 0).cast("double").alias("missing_velocity"),
        sum_indicator(F.col("miss_distance_km") == 0).cast("double").alias("missing_distance"),
    )
    named = [
        ("total_records", "total_records"),
        ("unique_objects", "unique_objects"),
        ("hazardous_objects", "hazardous_count"),
        ("average_diameter", "avg_diameter"),
        ("speed_statistics", "min_speed"),
        ("speed_statistics", "max_speed"),
        ("speed_statistics", "avg_speed"),
        ("missing_values", "missing_velocity"),
        ("missing_values", "missing_distance"),
    ]
    long = scalars.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(chk).alias("check"), F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for chk, m in named
                ]
            )
        )
    )
    per_date = table.groupBy(date_column).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("objects_per_date").alias("check"),
        F.col(date_column).cast("string").alias("metric"),
        "value",
    )
    return long.unionByName(per_date)


def sum_check(rows: DataFrame, column: str, expected: int) -> DataFrame:
    """Exact integer total of a column compared with an expected value."""
    total = F.coalesce(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
    return rows.agg(total.cast("bigint").alias("total")).withColumn(
        "matches", F.col("total") == F.lit(expected).cast("bigint")
    )


def schema_report(spark, schema) -> DataFrame:
    """The columns of a schema in order, with their Spark type names, as a DataFrame."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def recent_records(table: DataFrame, k: int = 10) -> DataFrame:
    """Top-k by load time, newest first, ties by id: a bounded top-k, not a global sort."""
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").asc())
    top = table.select("id", "name", "date", "created_at", "batch_date").orderBy(
        F.col("created_at").desc(), F.col("id").asc()
    ).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "id", "name", "date", "created_at", "batch_date"
    )


def preview(rows: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    columns = columns or ["id", "name"]
    return rows.select(*columns).limit(n)
