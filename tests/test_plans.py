"""Plan shape: no Python evaluation, single scans for fused reports, and results
that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import re

import pytest

from retailscope.plans import activity, campaigns, customers, marketing, reports

from .conftest import data_path, normalise, spark_rows

NO_WRITE_QUERIES = [
    reports.spend_profile_by_education, reports.channel_totals_by_status, reports.missing_income_by_status,
    reports.rfm_scores, reports.age_band_row_numbers, reports.spend_rank_in_age_band,
    reports.segment_spend_cube, reports.marital_status_frequency, marketing.top_store_buyers_by_education,
    campaigns.campaign_performance, campaigns.flag_consistency_check, activity.monthly_web_visits,
    activity.customer_activity_profile, activity.approx_top_pages, customers.customer_latest_snapshot,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", NO_WRITE_QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, query):
    plan = executed_plan(query(spark, data_path("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "query", [reports.spend_profile_by_education, reports.channel_totals_by_status,
              reports.missing_income_by_status, reports.marital_status_frequency],
    ids=lambda f: f.__name__,
)
def test_fused_reports_scan_the_extract_once(spark, query):
    df = query(spark, data_path("sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = executed_plan(activity.monthly_web_visits(spark, data_path("sf0.01")))
    assert "GreaterThanOrEqual(visited_at" in plan
    assert "ReadSchema: struct<visit_id:bigint,ID:bigint,visited_at:timestamp" in plan


@pytest.mark.parametrize(
    "query", [reports.rfm_scores, reports.age_band_row_numbers, reports.spend_rank_in_age_band,
              activity.visit_sessions, reports.top_spenders_per_education],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, query):
    root = data_path("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = normalise(spark_rows(query(spark, root)))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = normalise(spark_rows(query(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many


def test_a_report_on_two_columns_reads_only_these(spark):
    plan = executed_plan(reports.missing_income_by_status(spark, data_path("sf0.01")))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert {c.split("#")[0] for c in read.split(",")} == {
        "ID", "Marital_Status", "Income", "batch_id", "extracted_at", "source_file",
    }


def test_preview_shows_curated_rows(spark):
    root = data_path("odd")
    shown = spark_rows(reports.curated_preview(spark, root, 5))
    curated = spark_rows(customers.curated_customers(spark, root))
    assert len(shown) == min(5, len(curated))
    assert set(normalise(shown)) <= set(normalise(curated))
