"""Catching up after an outage: every staged batch that is newer than the loaded table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass import runtime
from closepass.functions.columns import timestamp_literal
from closepass.operators import clean, constraints, keyed
from closepass.plans.batch import (
    _COLS,
    _REST,
    LOAD_STAGED_BATCH_SQL,
    _valid_typed_sql,
    loaded_table,
)
from closepass.sources import staged
from closepass.sources.loads import LOAD, LoadTable, load_name


def waiting_rows(staged_rows: DataFrame, table: LoadTable) -> DataFrame:
    """Staged rows of runs later than any in the table; all of them if it is empty."""
    newest = table.loads().agg(F.max("batch_date")).first()[0]
    return staged_rows if newest is None else staged_rows.filter(F.col("batch_date") > newest)


def load_runs(rows: DataFrame, table: LoadTable, load_time: dt.datetime | str) -> None:
    """Load the cleaned rows of one or more runs, each as a load of its own, in one job.

    Loads fold in the order of their run dates, so the table ends as if the
    runs had been merged one after another.
    """
    valid, _ = constraints.split_valid(rows)
    best = keyed.pick_per_key(
        keyed.to_table_types(valid).drop("created_at"), ["id", "batch_date"], keyed.BATCH_ROW_PREFERENCE
    )
    name = F.concat(F.lit(load_name(load_time, "")), "batch_date")
    table.write(best.withColumns({"created_at": timestamp_literal(load_time), LOAD: name}))


def run_counts(rows: DataFrame, table: LoadTable, load_time: dt.datetime | str) -> DataFrame:
    """Per run of ``rows``, once loaded: table rows inserted and replaced, and staged rows rejected.

    An id counts as inserted in the first load that has it and as replaced in every later one.
    """
    runs = rows.groupBy("batch_date").agg(F.count_if(~constraints.is_valid()).alias("rejected"))
    named = runs.select("batch_date", F.concat(F.lit(load_name(load_time, "")), "batch_date").alias(LOAD))
    loads = table.loads().select("id", LOAD)
    fresh = loads.join(named, LOAD)
    first = loads.join(fresh.select("id"), "id", "left_semi").groupBy("id").agg(F.min(LOAD).alias("first_load"))
    is_first = F.col(LOAD) == F.col("first_load")
    counts = fresh.join(first, "id").groupBy("batch_date").agg(
        F.count_if(is_first).alias("inserted"), F.count_if(~is_first).alias("replaced")
    )
    return runs.join(counts, "batch_date", "left").select(
        "batch_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("inserted", "replaced", "rejected")]
    )


def load_waiting(
    spark: SparkSession, staged_rows: DataFrame, table: LoadTable, load_time: dt.datetime | str, work_dir: str
) -> None:
    """Load every waiting batch of ``staged_rows`` (CSV text with ``batch_date``) into the table.

    The batches are typed and cleaned once, into staged files of this run under
    ``work_dir``, a folder for each.  All go in together; if that fails, they go
    in one by one, so the batches before the broken one are loaded and the
    error of that one is raised.  A batch's staged files are removed once it is
    in; those of a broken one stay.  Rejected rows and the counts of each run
    are kept under ``rejected`` and ``runs``.
    """
    typed = staged.type_staged(waiting_rows(staged_rows, table), carry=["batch_date"])
    cleaned = clean.fill_batch_defaults(clean.drop_missing_keys(typed))
    folder = f"{work_dir}/staged"
    cleaned.write.partitionBy("batch_date").parquet(folder)
    rows = spark.read.schema(cleaned.schema).parquet(folder)
    runs = [r.batch_date for r in rows.select("batch_date").distinct().orderBy("batch_date").collect()]  # one per week
    if not runs:
        return
    constraints.split_valid(rows)[1].write.parquet(f"{work_dir}/rejected")
    loaded = []
    try:
        load_runs(rows, table, load_time)
        loaded = runs
    except Exception:  # whatever stopped it: find the run that it comes from
        for run in runs:
            load_runs(rows.filter(F.col("batch_date") == run), table, load_time)
            loaded.append(run)
    finally:
        if loaded:
            done = rows.filter(F.col("batch_date").isin(loaded))
            run_counts(done, table, load_time).write.parquet(f"{work_dir}/runs")
        for run in loaded:
            runtime.delete_own_path(spark, f"{folder}/batch_date={run}")


def catch_up_load(
    spark: SparkSession,
    tables_dir: str,
    load_time: dt.datetime | str = runtime.DEFAULT_LOAD_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge all staged batches newer than the loaded table, in run order; returns the table afterwards.

    An id gets its row from the latest batch that has a valid one and keeps the
    ``created_at`` it had.  With nothing waiting the table stays as it is.
    """
    table = loaded_table(spark, tables_dir, f"{work_dir or runtime.new_run_dir(spark, 'catchup')}/table")
    table.create_if_absent()
    rows = runtime.read_table(spark, tables_dir, "staged_rows")
    load_waiting(spark, rows, table, load_time, runtime.new_run_dir(spark, "waiting"))
    return table.read()


_WAITING = f"""
{LOAD_STAGED_BATCH_SQL.replace(f"WHERE batch_date = '{runtime.DEFAULT_RUN_DATE}'", "WHERE batch_date > (SELECT coalesce(max(batch_date), '') FROM neo_loaded)")
    .replace("AS se", "AS se, batch_date").replace(f"'{runtime.DEFAULT_RUN_DATE}' AS batch_date", "batch_date")}
"""

# The table after catching up (DuckDB dialect).
CATCH_UP_LOAD_SQL = f"""
WITH v AS ({_valid_typed_sql(_WAITING, nan_magnitude_to_null=False)}),
b AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, date DESC, miss_distance_km DESC,
                                     velocity_kps DESC, name ASC NULLS LAST, {_REST}) AS rn FROM v) WHERE rn = 1)
SELECT s.* FROM neo_loaded s WHERE s.id NOT IN (SELECT id FROM b)
UNION ALL
SELECT {', '.join('b.' + c for c in _COLS.split(', '))},
       coalesce(s.created_at, TIMESTAMP '{runtime.as_timestamp_literal(runtime.DEFAULT_LOAD_TIME)}'), b.batch_date
FROM b LEFT JOIN neo_loaded s ON b.id = s.id
"""
