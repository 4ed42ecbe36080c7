"""Jobs over landed records agree with their SQL statements."""

import pytest

from closepass.plans import record_jobs as rj
from conftest import assert_same_rows

CASES = [
    (rj.extract_diameters, rj.EXTRACT_DIAMETERS_SQL),
    (rj.first_approach, rj.FIRST_APPROACH_SQL),
    (rj.array_element, rj.ARRAY_ELEMENT_SQL),
    (rj.case_indicator, rj.CASE_INDICATOR_SQL),
    (rj.parse_feed_date, rj.PARSE_FEED_DATE_SQL),
    (rj.null_profile, rj.NULL_PROFILE_SQL),
    (rj.rows_with_null, rj.ROWS_WITH_NULL_SQL),
    (rj.unique_objects, rj.UNIQUE_OBJECTS_SQL),
    (rj.dataset_overview, rj.DATASET_OVERVIEW_SQL),
    (rj.approaches_by_body, rj.APPROACHES_BY_BODY_SQL),
    (rj.daily_hazard_trend, rj.DAILY_HAZARD_TREND_SQL),
    (rj.object_approach_history, rj.OBJECT_APPROACH_HISTORY_SQL),
    (rj.closest_approaches, rj.CLOSEST_APPROACHES_SQL),
    (rj.late_arrivals, rj.LATE_ARRIVALS_SQL),
    (rj.reconcile_batches, rj.RECONCILE_BATCHES_SQL),
    (rj.key_violations, rj.KEY_VIOLATIONS_SQL),
    (rj.lookback_range, rj.LOOKBACK_RANGE_SQL),
    (rj.format_datetime, rj.FORMAT_DATETIME_SQL),
    (rj.pending_runs, rj.PENDING_RUNS_SQL),
    (rj.sum_check, rj.SUM_CHECK_SQL),
]
ORDERED = {rj.closest_approaches, rj.pending_runs}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd, ordered=job in ORDERED)


MORE = [
    (rj.clean_wide_rows, rj.CLEAN_WIDE_ROWS_SQL),
    (rj.cast_decimal, rj.CAST_DECIMAL_SQL),
    (rj.column_violations, rj.COLUMN_VIOLATIONS_SQL),
    (rj.changed_objects, rj.CHANGED_OBJECTS_SQL),
    (rj.frequent_objects, rj.FREQUENT_OBJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_match_sql(spark, job, sql, scale):
    import os

    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same_rows(job(spark, tables), sql, tables)
