"""Plan shape: filters reach the scan, columns are pruned, no Python UDFs, no big-side shuffle."""

from __future__ import annotations

import os

import pytest

from tallyline.plans import extract_jobs, message_jobs, report_jobs, snapshot_jobs, store_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The plan that ran, after adaptive execution."""
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_region_filter_and_pruning_reach_the_scan(spark, tables):
    plan = _plan(snapshot_jobs.latest_per_key(spark, tables))
    assert "PushedFilters: [Or(IsNull(city),EqualTo(city,))" in plan
    assert "place_type" not in plan and "estimated_population" not in plan


def test_latest_join_broadcasts_maxima_and_never_shuffles_lines(spark, tables):
    plan = _final_plan(snapshot_jobs.latest_per_key(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_page_cutoff_moves_no_payload_through_a_shuffle(spark, tables):
    plan = _final_plan(extract_jobs.page_cutoff(spark, tables))
    assert "BroadcastHashJoin" in plan
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "results" not in line


def test_threshold_filter_reaches_the_scan(spark, tables):
    plan = _plan(report_jobs.above_threshold(spark, tables))
    assert "GreaterThan(deaths,5000)" in plan


@pytest.mark.parametrize("job", [
    snapshot_jobs.latest_per_key, snapshot_jobs.latest_city_rows, snapshot_jobs.encode_lines,
    message_jobs.decode_json, message_jobs.rejected_records, store_jobs.upsert_merge,
    store_jobs.store_latest_per_state, report_jobs.report_lines, extract_jobs.union_extracts,
])
def test_no_python_udfs(spark, tables, job):
    plan = _plan(job(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_store_merge_shuffles_the_store_once(spark, tables):
    plan = _final_plan(store_jobs.upsert_merge(spark, tables))
    assert "FullOuter" in plan and plan.count("case_store.parquet") == 1


def test_cap_reaches_the_payload_scan(spark, tables):
    plan = _plan(extract_jobs.records_to_table(spark, tables))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "results" in line]
    assert scans and all("LessThanOrEqual(page_no,40)" in line for line in scans)


def test_crawl_outcomes_take_one_aggregate(spark, tables):
    plan = _final_plan(extract_jobs.crawl_outcomes(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1


def test_hot_key_is_collapsed_before_the_shuffle(spark, scratch):
    from pyspark.sql import functions as F

    from tallyline.operators.latest import latest_rows

    # Made-up lines where one key holds a third of all rows.
    lines = spark.range(0, 3000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("K%d", F.col("id") % 50)).alias("state"),
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 40).cast("int")).alias("date"),
    )
    path = f"{scratch}/lines"
    lines.write.parquet(path)
    result = latest_rows(spark.read.parquet(path), keys=("state",), order="date")
    plan = _final_plan(result)
    assert "partial_max" in plan and "Window" not in plan
    assert result.where("state = 'HOT'").count() == 25
