"""Raw JSON landing, snapshots and processed CSV files.

Raw records are written as JSON Lines (splittable) and read back with the
declared nested schema; a pretty-printed JSON array is accepted on read with
``multiLine`` (such a file is one task, so it is rebalanced afterwards when
large).  Processed batches are CSV with a header.  Folder names carry the run
date, so a rerun overwrites only its own date.  Spark writes ``_SUCCESS`` last,
and readers here require it, so a batch is visible only once complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from closepass import runtime
from closepass.schemas import LANDED_RECORD, PROCESSED_BATCH

SUCCESS = "_SUCCESS"


# CSV options so text round-trips exactly: spaces are kept, quotes are
# doubled, null is an empty unquoted field and empty text a quoted empty
# field.  On read, an unquoted empty field maps to a NUL marker that Spark
# then turns into null, so empty text is not mistaken for null.
_CSV_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = dict(_CSV_COMMON, nullValue="", emptyValue='""')
CSV_READ_OPTIONS = dict(_CSV_COMMON, nullValue="\u0000", emptyValue="", multiLine="true")


# Keeps microseconds, which the default format cuts.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def batch_folder(root: str, batch_date: str) -> str:
    return f"{root.rstrip('/')}/batch_date={batch_date}"


def land_raw(records: DataFrame, root: str, batch_date: str) -> str:
    """Write one run's raw records under ``root/batch_date=B`` as JSON Lines; a rerun replaces it."""
    path = batch_folder(root, batch_date)
    records.write.mode("overwrite").option("timestampFormat", JSON_TIME).json(path)
    return path


def snapshot_raw(records: DataFrame, root: str, name: str) -> str:
    """Write a backup folder ``root/snapshot=<name>``; fails if it already exists."""
    path = f"{root.rstrip('/')}/snapshot={name}"
    records.write.mode("errorifexists").option("timestampFormat", JSON_TIME).json(path)
    return path


def require_complete(spark: SparkSession, path: str, what: str) -> None:
    if not runtime.path_exists(spark, f"{path}/{SUCCESS}"):
        raise FileNotFoundError(f"{what} is missing or incomplete: {path}")


def read_raw_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType = LANDED_RECORD,
    multi_line: bool = False,
) -> DataFrame:
    """Read raw records (JSON Lines, or a pretty-printed array with ``multi_line``)."""
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).option(
        "mode", "PERMISSIVE"
    ).json(path)


def publish_csv(rows: DataFrame, root: str, batch_date: str) -> str:
    """Publish a processed batch as CSV with a header under its own folder."""
    path = batch_folder(root, batch_date)
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_published_csv(
    spark: SparkSession, path: str, schema: T.StructType = PROCESSED_BATCH
) -> DataFrame:
    """Read a published batch with declared types; it must be complete."""
    require_complete(spark, path, "published batch")
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
