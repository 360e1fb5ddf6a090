"""Physical plan shape: filters and columns reach the scan, no Python in the row path."""

from __future__ import annotations

from conftest import folder

from roadlens.plans import feed, ingest, pairs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_are_pushed_and_columns_pruned(spark):
    plan = _plan(reports.accident_counts_by_city(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(type)" in plan or "EqualTo(source,T)" in plan
    assert "ReadSchema: struct<source:string,type:string,start_time:timestamp,end_time:timestamp,city:string>" in plan


def test_no_python_in_batch_jobs(spark):
    base = folder("sf0.001")
    for df in [
        reports.traffic_report_suite(spark, base),
        ingest.event_line_decode(spark, base),
        feed.running_delay_state_resume(spark, base),
        pairs.delay_under_weather(spark, base),
        pairs.weather_episodes(spark, base),
        feed.per_event_delay_trace_batch(spark, base),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_suite_scans_once(spark):
    spark.catalog.clearCache()
    suite = reports.traffic_report_suite(spark, folder("sf0.001"), show=False)
    plan = suite._jdf.queryExecution().executedPlan().toString()
    # All four reports come from one aggregation over one scan (reused exchange).
    assert plan.count("FileScan parquet") == 1


def test_report_and_decode_expressions_are_code_generated(spark):
    base = folder("sf0.001")
    for df in (reports.average_congestion_delay(spark, base), ingest.event_line_decode(spark, base)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        # "*(n)" marks operators compiled by whole-stage code generation.
        assert "*(" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
