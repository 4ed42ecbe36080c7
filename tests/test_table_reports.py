"""Reports over the loaded table agree with their SQL statements."""

import pytest

from closepass.plans import table_reports as tr
from conftest import assert_same_rows

CASES = [
    (tr.batch_quality, tr.BATCH_QUALITY_SQL),
    (tr.table_quality, tr.TABLE_QUALITY_SQL),
    (tr.batch_quality_all_runs, tr.BATCH_QUALITY_ALL_RUNS_SQL),
    (tr.total_records, tr.TOTAL_RECORDS_SQL),
    (tr.hazardous_count, tr.HAZARDOUS_COUNT_SQL),
    (tr.objects_per_date, tr.OBJECTS_PER_DATE_SQL),
    (tr.average_diameter, tr.AVERAGE_DIAMETER_SQL),
    (tr.speed_statistics, tr.SPEED_STATISTICS_SQL),
    (tr.missing_values, tr.MISSING_VALUES_SQL),
    (tr.summary_statistics, tr.SUMMARY_STATISTICS_SQL),
    (tr.quality_report, tr.QUALITY_REPORT_SQL),
    (tr.hazardous_objects, tr.HAZARDOUS_OBJECTS_SQL),
    (tr.batch_rows, tr.BATCH_ROWS_SQL),
    (tr.recent_records, tr.RECENT_RECORDS_SQL),
    (tr.monthly_approach_summary, tr.MONTHLY_APPROACH_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=job is tr.objects_per_date)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd, ordered=job is tr.objects_per_date)


def test_unknown_batch_gives_zero_counts_and_nulls(spark, sf001):
    row = tr.batch_quality(spark, sf001, "1999-01-04").collect()[0]
    assert (row.total_records, row.unique_dates) == (0, 0)
    assert row.hazardous_count is None and row.avg_diameter is None and row.last_update is None


def test_preview_rows_are_distinct_table_rows(spark, sf001):
    for n in (5, 10, 15):
        rows = tr.preview_rows(spark, sf001, n).collect()
        assert len(rows) == n and len({r.id for r in rows}) == n
