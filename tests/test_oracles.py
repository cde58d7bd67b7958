"""Each report against independently written SQL run on DuckDB, at sf0.01."""

import pytest

from orderlens.plans import alerts, customers, full_report, funnels, inventory, ledgers, orders, performance, promotions, retention, sales
from tests.oracle import assert_same, run_sql

CASES = {
    "channel_summary": (orders.channel_summary_job, orders.CHANNEL_SUMMARY_SQL),
    "channel_monthly_trend": (orders.channel_monthly_trend_job, orders.CHANNEL_MONTHLY_TREND_SQL),
    "order_milestones": (orders.order_milestones_job, orders.ORDER_MILESTONES_SQL),
    "order_channel_attribution": (orders.order_channel_attribution_job, orders.ORDER_CHANNEL_ATTRIBUTION_SQL),
    "delivery_adherence": (orders.delivery_adherence_job, orders.DELIVERY_ADHERENCE_SQL),
    "first_orders": (orders.first_orders_job, orders.FIRST_ORDERS_SQL),
    "order_report_hourly": (orders.order_report_hourly_job, orders.ORDER_REPORT_HOURLY_SQL),
    "order_report_four_months": (orders.order_report_four_months_job, orders.ORDER_REPORT_FOUR_MONTHS_SQL),
    "abandoned_carts_daily": (orders.abandoned_carts_daily_job, orders.ABANDONED_CARTS_DAILY_SQL),
    "item_sales_hourly": (sales.item_sales_hourly_job, sales.ITEM_SALES_HOURLY_SQL),
    "product_list_sales_hourly": (sales.product_list_sales_hourly_job, sales.PRODUCT_LIST_SALES_HOURLY_SQL),
    "condition_sales": (sales.condition_sales_job, sales.CONDITION_SALES_SQL),
    "new_user_order_sequence": (sales.new_user_order_sequence_job, sales.NEW_USER_ORDER_SEQUENCE_SQL),
    "first_order_items": (sales.first_order_items_job, sales.FIRST_ORDER_ITEMS_SQL),
    "loyalty_tiers": (customers.loyalty_tiers_job, customers.LOYALTY_TIERS_SQL),
    "purchasers": (customers.purchasers_job, customers.PURCHASERS_SQL),
    "churned_customers": (customers.churned_customers_job, customers.CHURNED_CUSTOMERS_SQL),
    "registered_not_ordered": (customers.registered_not_ordered_job, customers.REGISTERED_NOT_ORDERED_SQL),
    "acute_chronic_master": (customers.acute_chronic_master_job, customers.ACUTE_CHRONIC_MASTER_SQL),
    "condition_popularity": (customers.condition_popularity_job, customers.CONDITION_POPULARITY_SQL),
    "customers_by_condition": (customers.customers_by_condition_job, customers.CUSTOMERS_BY_CONDITION_SQL),
    "chronic_customers": (customers.chronic_customers_job, customers.CHRONIC_CUSTOMERS_SQL),
    "user_directory": (customers.user_directory_job, customers.USER_DIRECTORY_SQL),
    "users_with_role": (customers.users_with_role_job, customers.USERS_WITH_ROLE_SQL),
    "variant_properties_wide": (customers.variant_properties_wide_job, customers.VARIANT_PROPERTIES_WIDE_SQL),
    "item_property_lookup": (customers.item_property_lookup_job, customers.ITEM_PROPERTY_LOOKUP_SQL),
    "pincode_coverage": (customers.pincode_coverage_job, customers.PINCODE_COVERAGE_SQL),
    "null_aware_not_in": (customers.null_aware_not_in_job, customers.NULL_AWARE_NOT_IN_SQL),
    "promotion_catalog": (promotions.promotion_catalog_job, promotions.PROMOTION_CATALOG_SQL),
    "coupon_usage": (promotions.coupon_usage_job, promotions.COUPON_USAGE_SQL),
    "promotion_orders": (promotions.promotion_orders_job, promotions.PROMOTION_ORDERS_SQL),
    "second_order_cashback": (promotions.second_order_cashback_job, promotions.SECOND_ORDER_CASHBACK_SQL),
    "wallet_statement": (promotions.wallet_statement_job, promotions.WALLET_STATEMENT_SQL),
    "wallet_campaign_credits": (promotions.wallet_campaign_credits_job, promotions.WALLET_CAMPAIGN_CREDITS_SQL),
    "promotion_wallets": (promotions.promotion_wallets_job, promotions.PROMOTION_WALLETS_SQL),
    "wallet_history": (promotions.wallet_history_job, promotions.WALLET_HISTORY_SQL),
    "wallet_balances": (promotions.wallet_balances_job, promotions.WALLET_BALANCES_SQL),
    "gift_wallet_debits": (promotions.gift_wallet_debits_job, promotions.GIFT_WALLET_DEBITS_SQL),
    "wallet_reconciliation": (promotions.wallet_reconciliation_job, promotions.WALLET_RECONCILIATION_SQL),
    "bounce_report_daily": (inventory.bounce_report_daily_job, inventory.BOUNCE_REPORT_DAILY_SQL),
    "recent_bounces": (inventory.recent_bounces_job, inventory.RECENT_BOUNCES_SQL),
    "variant_bounce_rate": (inventory.variant_bounce_rate_job, inventory.VARIANT_BOUNCE_RATE_SQL),
    "signup_funnel_monthly": (funnels.signup_funnel_monthly_job, funnels.SIGNUP_FUNNEL_MONTHLY_SQL),
    "open_funnel": (funnels.open_funnel_job, funnels.OPEN_FUNNEL_SQL),
    "new_order_alerts": (alerts.new_order_alerts_job, alerts.NEW_ORDER_ALERTS_SQL),
    "store_daily_scorecard": (orders.store_daily_scorecard_job, orders.STORE_DAILY_SCORECARD_SQL),
    "customer_segment_profile": (customers.customer_segment_profile_job, customers.CUSTOMER_SEGMENT_PROFILE_SQL),
    "order_report_full": (full_report.order_report_full_job, full_report.ORDER_REPORT_FULL_SQL),
    "order_report_four_months_full": (full_report.order_report_four_months_full_job, full_report.ORDER_REPORT_FOUR_MONTHS_FULL_SQL),
    "order_report_month_ends": (full_report.order_report_month_ends_job, full_report.ORDER_REPORT_MONTH_ENDS_SQL),
    "reorder_cohorts": (retention.reorder_cohorts_job, retention.REORDER_COHORTS_SQL),
    "refill_due": (retention.refill_due_job, retention.REFILL_DUE_SQL),
    "coupon_performance": (promotions.coupon_performance_job, promotions.COUPON_PERFORMANCE_SQL),
    "promotion_order_history": (promotions.promotion_order_history_job, promotions.PROMOTION_ORDER_HISTORY_SQL),
    "shipment_reconciliation": (inventory.shipment_reconciliation_job, inventory.SHIPMENT_RECONCILIATION_SQL),
    "store_replenishment": (inventory.store_replenishment_job, inventory.STORE_REPLENISHMENT_SQL),
    "pincode_store_mapping": (inventory.pincode_store_mapping_job, inventory.PINCODE_STORE_MAPPING_SQL),
    "assignment_outcome": (inventory.assignment_outcome_job, inventory.ASSIGNMENT_OUTCOME_SQL),
    "shipped_quantities": (inventory.shipped_quantities_job, inventory.SHIPPED_QUANTITIES_SQL),
    "stale_stores": (inventory.stale_stores_job, inventory.STALE_STORES_SQL),
    "cashback_reconciliation": (ledgers.cashback_reconciliation_job, ledgers.CASHBACK_RECONCILIATION_SQL),
    "wallet_points_ageing": (ledgers.wallet_points_ageing_job, ledgers.WALLET_POINTS_AGEING_SQL),
    "fulfilment_cycle_times": (performance.fulfilment_cycle_times_job, performance.FULFILMENT_CYCLE_TIMES_SQL),
    "store_backlog_daily": (performance.store_backlog_daily_job, performance.STORE_BACKLOG_DAILY_SQL),
    "sales_cube": (performance.sales_cube_job, performance.SALES_CUBE_SQL),
}

# Queries whose oracle may rightly return no rows.
MAY_BE_EMPTY = {"null_aware_not_in", "new_order_alerts"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001)
    expected = run_sql(sf001, sql)
    assert len(expected) > 0 or name in MAY_BE_EMPTY, f"{name}: oracle returned no rows"
    assert_same(got, expected, name)
