"""Staged-text jobs against SQL; file jobs as exact round trips."""

import datetime as dt
import os

import pytest

from closepass import runtime
from closepass.plans import batch
from closepass.operators import extract
from closepass.sources import files
from conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def _flat_input(spark, tables, run_date=runtime.DEFAULT_RUN_DATE, with_time=True):
    recs = batch.records_for_run(spark, tables, run_date)
    extra = ["date", "batch_date"] + (["landed_at"] if with_time else [])
    return rows_of(extract.flatten_record(recs, extra=extra))


def test_publish_awkward_names(spark):
    # Made-up rows for the test: names with a comma, quotes, spaces, non-ASCII and empty text.
    names = ['a, "quoted" name', "  padded  ", "Šifelno ü", "", None]
    rows = [(f"{i}", f"{i}", n, 1.5, True, 0.1, 0.05, "2024-Jan-01 00:00", 1.0, 2.0, " Earth", "2024-01-01", None)
            for i, n in enumerate(names)]
    from closepass.schemas import PROCESSED_BATCH
    from closepass.sources import files

    df = spark.createDataFrame(rows, PROCESSED_BATCH)
    root = runtime.new_run_dir(spark, "awkward")
    back = files.read_published_csv(spark, files.publish_csv(df, root, "2024-01-08"))
    assert sorted(rows_of(back), key=str) == sorted(rows_of(df), key=str)
