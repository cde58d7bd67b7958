"""Physical-plan checks: no Python in batch reports, no Cartesian products or
nested-loop joins, and period filters reach the status-log scan."""

import pytest

from orderlens.plans import alerts, customers, funnels, inventory, orders, promotions, sales

JOBS = {
    "order_report": orders.order_report_hourly_job,
    "channel_summary": orders.channel_summary_job,
    "delivery_adherence": orders.delivery_adherence_job,
    "store_daily_scorecard": orders.store_daily_scorecard_job,
    "item_sales": sales.item_sales_hourly_job,
    "product_list_sales": sales.product_list_sales_hourly_job,
    "new_user_order_sequence": sales.new_user_order_sequence_job,
    "loyalty_tiers": customers.loyalty_tiers_job,
    "churned_customers": customers.churned_customers_job,
    "null_aware_not_in": customers.null_aware_not_in_job,
    "customer_segment_profile": customers.customer_segment_profile_job,
    "signup_funnel": funnels.signup_funnel_monthly_job,
    "wallet_statement": promotions.wallet_statement_job,
    "second_order_cashback": promotions.second_order_cashback_job,
    "bounced_items": inventory.bounce_report_daily_job,
    "new_order_alerts": alerts.new_order_alerts_job,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["order_report", "channel_summary", "item_sales", "bounced_items"])
def test_period_filter_reaches_log_scan(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    scans = [line for line in plan.splitlines() if "order_status_logs.parquet" in line]
    assert any("PushedFilters" in s and "state_changed_on" in s for s in scans), scans


def test_log_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(JOBS["channel_summary"](spark, sf001))
    scans = [line for line in plan.splitlines() if "order_status_logs.parquet" in line]
    assert scans and all("remarks" not in s and "reason" not in s for s in scans)
