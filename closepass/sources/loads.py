"""A keyed table kept as the loads that made it.

Every load writes its rows into a partition of its own, and readers fold the
partitions to one row per key.  So a load costs only its own rows, however
large the table is, and loads that overlap lose nothing.  A load that runs
again replaces its own partition: Spark writes the new files aside and swaps
them in when the job commits, so a failed run leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass import runtime
from closepass.operators import keyed

LOAD = "load"
# Name of the empty load that declares a new table; it sorts before every other load.
CREATED = "0"


def load_name(load_time: dt.datetime | str, batch_date: str) -> str:
    """Names that sort in the order of loading: by load time, then by run date."""
    digits = "".join(c for c in runtime.as_timestamp_literal(load_time) if c.isdigit())
    return f"{digits.ljust(20, '0')}-{batch_date}"


class LoadTable:
    """One row per key out of all loads.

    ``prefer`` says which of a key's rows holds, as in :func:`keyed.preference`;
    by default the one of the latest load.  ``created_at`` is that of the key's
    first load.  ``base`` is a Parquet table that was there before: it counts as
    the first load and is only ever read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        base: str | None = None,
        prefer: tuple[tuple[str, str], ...] = ((LOAD, "max"),),
        key: str = "id",
    ):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.base = base if base and runtime.path_exists(spark, base) else None
        self.prefer, self.key = prefer, key

    def exists(self) -> bool:
        return self.base is not None or runtime.path_exists(self.spark, self.root)

    def create_if_absent(self) -> bool:
        """Create an empty table with the declared types; an existing one is left unchanged."""
        if self.exists():
            return False
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.root}/{LOAD}={CREATED}")
        return True

    def stored_schema(self) -> T.StructType:
        """Columns of the table as it was written, which may differ from the declared ones."""
        if not self.exists():
            return self.schema
        return self.spark.read.parquet(self.base or self.root).drop(LOAD).schema

    def loads(self) -> DataFrame:
        """The rows of every load, with its name in ``load``; a key can occur once in each."""
        columns = self.schema.fieldNames()
        rows = self.spark.createDataFrame([], self.schema).withColumn(LOAD, F.lit(""))
        if runtime.path_exists(self.spark, self.root):
            kinds = T.StructType([*self.schema.fields, T.StructField(LOAD, T.StringType())])
            rows = self.spark.read.schema(kinds).parquet(self.root).select(*columns, LOAD)
        if self.base:
            before = self.spark.read.schema(self.schema).parquet(self.base).select(*columns, F.lit("").alias(LOAD))
            rows = before.unionByName(rows)
        return rows

    def read(self) -> DataFrame:
        """The table: one row per key."""
        return keyed.fold_loads(self.loads(), self.key, self.prefer, LOAD).select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, load: str | None = None) -> None:
        """Add a load with at most one row per key, or replace the one of that name.

        Without ``load`` the rows name theirs in a column ``load``, and all of
        those loads go in together.  A load without rows changes nothing.
        """
        # Several loads at once: files of a fair size for each, however much their sizes differ.
        named = rows.hint("rebalance", F.col(LOAD)) if load is None else rows.withColumn(LOAD, F.lit(load))
        (
            named.select(*self.schema.fieldNames(), LOAD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD)
            .parquet(self.root)
        )

    def write_rejects(self, rejects: DataFrame, load: str) -> str:
        """Keep the rows a load rejected, with the rule each broke, beside the table; a rerun replaces them."""
        path = f"{self.root}-rejected/{LOAD}={load}"
        rejects.write.mode("overwrite").parquet(path)
        return path
