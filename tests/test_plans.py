"""Physical-plan properties: pushed filters, no Python evaluation, map-side combine, no table shuffle."""

from closepass import runtime
from closepass.plans import batch, record_jobs, table_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_processing_is_one_narrow_stage_without_python(spark, sf001):
    plan = plan_of(batch.process_records(batch.records_for_run(spark, sf001, runtime.DEFAULT_RUN_DATE)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EqualTo(batch_date,2024-09-23)" in plan


def test_batch_quality_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(table_reports.batch_quality(spark, sf001))
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date," in plan


def test_nested_columns_are_pruned(spark, sf001):
    plan = plan_of(record_jobs.extract_diameters(spark, sf001))
    assert "close_approach_data" not in plan.split("ReadSchema:")[1]


def test_one_row_per_key_combines_before_the_shuffle(spark, sf001):
    recs = batch.records_for_run(spark, sf001, runtime.DEFAULT_RUN_DATE)
    typed, _ = batch.prepare_batch(batch.process_records(recs), runtime.DEFAULT_RUN_DATE)
    plan = plan_of(batch.best_per_id(typed))
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")  # partial sits below the exchange
