"""Order analytics on Spark.

Report operators for an online pharmacy's order data: order lifecycle and
delivery reports, item sales, channel summaries, sign-up funnels, loyalty and
churn segments, coupon and wallet statements, stock-out and sync checks, and
new-order alerts. Every operator is a lazy ``DataFrame -> DataFrame``
transformation; nothing is collected to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
