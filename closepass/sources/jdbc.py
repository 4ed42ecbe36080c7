"""The keyed table in a relational database, read and written over JDBC.

Reads split the table into parallel range queries on a numeric or date
column (or explicit predicates), so no single task pulls the whole table.
Writes cap the number of concurrent connections with ``numPartitions`` and
send rows in batches; replacing truncates the table instead of dropping
it, so its declared column types survive.  Credentials come from the
caller's ``properties`` and are never defaulted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def column_types_ddl(layout: T.StructType, text_limits: dict[str, int]) -> str:
    """``createTableColumnTypes`` for a layout: declared decimals and text lengths.

    Nullable text without a declared length keeps the database's default
    string type.
    """
    parts = []
    for f in layout.fields:
        if isinstance(f.dataType, T.DecimalType):
            parts.append(f"{f.name} DECIMAL({f.dataType.precision},{f.dataType.scale})")
        elif isinstance(f.dataType, T.StringType) and f.name in text_limits:
            parts.append(f"{f.name} VARCHAR({text_limits[f.name]})")
    return ", ".join(parts)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a table over JDBC, split by a column's range or by explicit predicates."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 8,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_table(
    rows: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    batch_size: int = 1000,
    num_partitions: int = 8,
) -> None:
    """Append to or replace a table over JDBC in batches of ``batch_size`` rows.

    ``overwrite`` truncates the existing table (keeping its declared types)
    rather than dropping and recreating it.
    """
    if mode not in ("append", "overwrite", "errorifexists", "ignore"):
        raise ValueError(f"unknown mode {mode!r}")
    writer = (
        rows.coalesce(num_partitions)
        .write.mode(mode)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .option("numPartitions", str(num_partitions))
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
