"""The weekly batch jobs against their SQL statements and the load rules."""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

from closepass import runtime
from closepass.plans import batch
from closepass.schemas import BATCH_TABLE
from closepass.sources import feed_source
from closepass.sources.loads import LoadTable
from conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_process_batch(spark, tables):
    assert_same_rows(batch.process_batch(spark, tables), batch.PROCESS_BATCH_SQL, tables)


def test_clean_all_batches(spark, tables):
    assert_same_rows(batch.clean_all_batches(spark, tables), batch.CLEAN_BATCH_ROWS_SQL, tables)


def test_weekly_load(spark, tables):
    assert_same_rows(batch.weekly_load(spark, tables), batch.WEEKLY_LOAD_SQL, tables)


def test_full_history_backfill(spark, tables):
    assert_same_rows(batch.full_history_backfill(spark, tables), batch.FULL_HISTORY_BACKFILL_SQL, tables)


def test_weekly_rerun_changes_nothing(spark, sf001):
    work = runtime.new_run_dir(spark, "rerun")
    first = rows_of(batch.weekly_load(spark, sf001, work_dir=work))
    later = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    again = rows_of(batch.weekly_load(spark, sf001, load_time=later, work_dir=work))
    assert sorted(first, key=str) == sorted(again, key=str)


def test_error_policy_leaves_table_unchanged(spark, sf001):
    work = runtime.new_run_dir(spark, "strict")
    table = batch.loaded_table(spark, sf001, f"{work}/table")
    records = batch.records_for_run(spark, sf001, runtime.DEFAULT_RUN_DATE)
    with pytest.raises(ValueError, match="primary key"):
        batch.weekly_run(spark, records, table, runtime.DEFAULT_RUN_DATE, runtime.DEFAULT_LOAD_TIME, work, "error")
    assert not runtime.path_exists(spark, table.root)


def test_load_staged_batch_fails_naming_unknown_batch(spark, sf001):
    with pytest.raises(FileNotFoundError, match="1999-01-04"):
        batch.load_staged_batch(spark, sf001, "1999-01-04")


def test_merge_by_key(spark, tables):
    assert_same_rows(batch.merge_by_key(spark, tables), batch.MERGE_BY_KEY_SQL, tables)


def test_load_staged_batch(spark, tables):
    assert_same_rows(batch.load_staged_batch(spark, tables), batch.LOAD_STAGED_BATCH_SQL, tables)


def test_append_staged_only_without_key_conflicts(spark, sf001):
    from pyspark.sql import functions as F

    work = runtime.new_run_dir(spark, "append")
    table = LoadTable(spark, f"{work}/table", BATCH_TABLE)
    table.create_if_absent()
    ready = batch.load_staged_batch(spark, sf001)
    unique = ready.dropDuplicates(["id"]).filter(F.length("id") <= 20)

    def staged_folders():
        return [n for n in runtime.list_names(spark, runtime.work_root(spark)) if n.startswith("staged-")]

    before = staged_folders()
    batch.append_staged(spark, unique, table, "first")
    assert table.read().count() == unique.count()
    assert staged_folders() == before
    with pytest.raises(ValueError, match="table unchanged"):
        batch.append_staged(spark, unique, table, "second")
    assert table.loads().count() == unique.count() and len(staged_folders()) == len(before) + 1
    with pytest.raises(ValueError, match="table unchanged"):
        batch.load_staged_batch(spark, sf001, table=table)
    assert table.loads().count() == unique.count()


class OneObjectADay:
    """Stands in for the feed service: a made-up object for each requested date."""

    def __init__(self, *_):
        pass

    def fetch(self, start, end):
        first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        days = [str(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
        found = {d: [{"id": d[5:], "neo_reference_id": d, "name": "made up", "close_approach_data": []}] for d in days}
        return 200, json.dumps({"near_earth_objects": found})


def test_fetch_and_load(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    monkeypatch.setattr(feed_source, "HttpTransport", OneObjectADay)
    table = LoadTable(spark, f"{tmp_path}/table", BATCH_TABLE)
    options = {"base_url": "made-up", "api_key": "made-up", "slice_days": "3"}
    quality = batch.fetch_and_load(spark, table, "2024-01-08", runtime.DEFAULT_LOAD_TIME, str(tmp_path), options).first()
    assert quality.total_records == quality.unique_dates == 8
    assert sorted(r.id for r in table.read().collect()) == [f"01-0{d}" for d in range(1, 9)]


def test_merge_by_key_ignore_policy(spark, tables):
    assert_same_rows(batch.merge_by_key(spark, tables, on_conflict="ignore"), batch.MERGE_BY_KEY_IGNORE_SQL, tables)


def test_merge_by_key_error_policy_leaves_table_unchanged(spark, sf001):
    work = runtime.new_run_dir(spark, "mergeerr")
    with pytest.raises(ValueError, match="primary key"):
        batch.merge_by_key(spark, sf001, on_conflict="error", work_dir=work)
    assert not runtime.path_exists(spark, f"{work}/table")
