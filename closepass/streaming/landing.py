"""Streams over the files of a landing folder.

Raw feed files are picked up as they land, by name.  Processed batch files are
loaded into the keyed table and archived once the load is in.  The checkpoint
holds which files have been read, so a restart reads none twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions.columns import parse_date
from closepass.plans.catch_up import load_runs
from closepass.operators import clean, constraints
from closepass.schemas import RECORD_FIELDS, STAGED_TEXT
from closepass.sources import files, staged
from closepass.sources.loads import LoadTable
from closepass.streaming.jobs import micro_batch_name

_DAY = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
RAW_NAMES = f"neo_raw_{_DAY}.json"
PROCESSED_NAMES = f"neo_processed_{_DAY}.csv"
FILE_DAY = r"/neo_(?:raw|processed)_([0-9-]{10})\.(?:json|csv)$"
# Files count as new however long ago they were written.
ANY_AGE = "36500d"


def _landed(spark: SparkSession, folder: str, names: str, max_files: int | None):
    reader = spark.readStream.option("pathGlobFilter", names).option("maxFileAge", ANY_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _of_folder(rows: DataFrame, folder: str) -> DataFrame:
    """The rows of files directly in ``folder`` whose name holds a calendar date, with it as ``batch_date``."""
    day = F.regexp_extract("_metadata.file_path", FILE_DAY, 1)
    parent = F.element_at(F.split("_metadata.file_path", "/"), -2)
    direct = parent == folder.rstrip("/").rsplit("/", 1)[-1]
    return rows.select("*", day.alias("batch_date")).filter(direct & parse_date(day).isNotNull())


def landed_records(
    spark: SparkSession, folder: str, multi_line: bool = True, max_files: int | None = None
) -> DataFrame:
    """The raw records of every feed file that lands in ``folder``, as a stream.

    Only ``neo_raw_<run date>.json`` directly in the folder counts: temporary
    files, markers, subfolders and other names are ignored, and a path that is
    written again is not read again.  Each file is a JSON array; with
    ``multi_line`` off, JSON lines.
    """
    schema = T.StructType([*RECORD_FIELDS, T.StructField("date", T.StringType())])
    reader = _landed(spark, folder, RAW_NAMES, max_files).schema(schema).option("multiLine", multi_line)
    return _of_folder(reader.json(folder), folder)


def start_staged_load(
    spark: SparkSession,
    folder: str,
    archive: str,
    table: LoadTable,
    checkpoint: str,
    load_time: dt.datetime | None = None,
    max_files: int | None = None,
    processing_time: str | None = None,
):
    """Load processed batch files as they land in ``folder``; returns the running query.

    Every micro-batch goes into the table as the loads of its runs.  Spark moves
    its files to ``archive`` only after the micro-batch is committed, so a failed
    load leaves its files where they are and reads them again after a restart.
    Archiving follows with the next micro-batch or the next start, so some files
    of finished loads may still lie in the folder; the checkpoint skips them.
    """
    reader = _landed(spark, folder, PROCESSED_NAMES, max_files).schema(STAGED_TEXT).options(**files.CSV_READ_OPTIONS)
    reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)

    def load(batch: DataFrame, epoch_id: int) -> None:
        typed = staged.type_staged(batch, carry=["batch_date"])
        rows = clean.fill_batch_defaults(clean.drop_missing_keys(typed))
        table.write_rejects(constraints.split_valid(rows)[1], micro_batch_name(epoch_id))
        load_runs(rows, table, load_time or dt.datetime.now(dt.timezone.utc))

    writer = _of_folder(reader.csv(folder), folder).writeStream.option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.foreachBatch(load).trigger(**trigger).start()
