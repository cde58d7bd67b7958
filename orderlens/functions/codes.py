"""Code tables of the order system, as ordered mappings.

Label columns are built from these as ``CASE`` chains, so every label stays a
JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

# Order states: 0 cart, 1 pre-checkout, 2 checkout, 3 received (confirmed),
# 4 shipped, 5 out for delivery, 6 delivered, 7 cancelled, 14 return
# completed, 17 rescheduled. "Placed" means state above 2.
CART, PRE_CHECKOUT, CHECKOUT, CONFIRMED, SHIPPED, OUT_FOR_DELIVERY = 0, 1, 2, 3, 4, 5
DELIVERED, CANCELLED, RETURN_COMPLETED, RESCHEDULED = 6, 7, 14, 17

# Status names of the order reports for states 0, 1, 2, 6, 7 and 14; all
# other states, and a missing header, are in progress.
COARSE_STATUS = {0: "cart", 1: "pre_checkout", 2: "Checkout", 6: "Delivered", 7: "Cancelled", 14: "Return_completed"}

# Status names that also tell the in-flight states apart.
DETAILED_STATUS = {
    0: "cart",
    1: "pre_checkout",
    2: "Checkout",
    3: "order_received",
    4: "shipped",
    5: "out_for_delivery",
    6: "Delivered",
    7: "Cancelled",
    14: "Return_completed",
    17: "rescheduled",
}

# Final outcomes only.
OUTCOME_STATUS = {6: "Delivered", 7: "Cancelled", 14: "Return_completed"}
IN_PROGRESS = "In-Progress"

# Outcome classes of the channel summary.
SUMMARY_OUTCOME = {6: "delivered", 7: "cancelled", 14: "rto"}
SUMMARY_IN_PROGRESS = "in_progress"

# Sales channels and registration sources.
CALL_CENTRE, MOBILE, WEBSITE = 0, 1, 4

# Store-assignment actions.
ASSIGNMENT_ACTIONS = ("time_out", "reject", "accept")

# Item property ids.
CONDITION, ACUTE_CHRONIC, ERP_ITEM_CODE, UNITS_PER_PACK = 1351, 1352, 1184, 1190

# Integration sync status.
SYNC_STATUS = {0: "pending", 1: "success", 2: "failure"}

# Defaults of the data set: the home city, the partner-assisted marker in
# delivery remarks, the e-commerce call-centre agents and the automation account.
HOME_CITY = 13
PARTNER_MARKER = "ASSIST"
ECOMMERCE_AGENTS = (21, 22, 23, 24)
AUTOMATION_ACCOUNT = 7
