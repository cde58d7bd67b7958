"""Label columns: order status and sales-channel attribution."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions import codes


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(col: Column | str, mapping: Mapping, default=None) -> Column:
    """Map codes to labels with a ``CASE`` chain; unknown or NULL codes give ``default``."""
    c = _col(col)
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for k, v in items[1:]:
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def status_label(state: Column | str, scheme: str = "coarse") -> Column:
    """Name an order state.

    ``coarse`` names cart, pre-checkout, checkout, delivered, cancelled and
    return completed; ``detailed`` also the in-flight states; ``outcome`` only
    the final ones. Every other state, NULL included, is ``In-Progress``.
    """
    table = {"coarse": codes.COARSE_STATUS, "detailed": codes.DETAILED_STATUS, "outcome": codes.OUTCOME_STATUS}[scheme]
    return decode(state, table, codes.IN_PROGRESS)


def summary_outcome(state: Column | str) -> Column:
    """Outcome class of the channel summary: delivered, cancelled, rto or in_progress."""
    return decode(state, codes.SUMMARY_OUTCOME, codes.SUMMARY_IN_PROGRESS)


def channel_label(channel: Column | str, strict: bool = False) -> Column:
    """0 Call Center, 1 Mobile, anything else (NULL too) Website. With
    ``strict`` only 4 is Website and every other code is Others."""
    c = _col(channel)
    label = F.when(c == 0, "Call Center").when(c == 1, "Mobile")
    if strict:
        return label.when(c == 4, "Website").otherwise("Others")
    return label.otherwise("Website")


def matches(col: Column | str, patterns, how: str = "any", ignore_case: bool = False) -> Column:
    """Whether text contains any (or all) of ``patterns`` as substrings;
    NULL text never matches."""
    c = _col(col)
    if ignore_case:
        c = F.lower(c)
    conds = [c.contains(p.lower() if ignore_case else p) for p in patterns]
    out = conds[0]
    for x in conds[1:]:
        out = (out | x) if how == "any" else (out & x)
    return F.coalesce(out, F.lit(False))


def order_scheme(
    channel: Column | str,
    customer_id: Column | str,
    remarks: Column | str,
    actor: Column | str,
    marker: str = codes.PARTNER_MARKER,
    agent_ids: Iterable[int] = codes.ECOMMERCE_AGENTS,
) -> Column:
    """Channel attribution of the order report; the first matching rule wins.

    Mobile app without an assisting customer is Mobile; call centre with the
    partner marker in the remarks (case-sensitive) is Partner; call centre by
    an e-commerce agent is E-commerce CC; other call centre is Call Center;
    other app orders are Partner App; the rest Website.
    """
    c, cust, rem, act = _col(channel), _col(customer_id), _col(remarks), _col(actor)
    agents = list(agent_ids)
    agent_rule = act.isin(agents) if agents else F.lit(False)
    return (
        F.when((c == 1) & cust.isNull(), "Mobile")
        .when((c == 0) & rem.contains(marker), "Partner")
        .when((c == 0) & agent_rule, "E-commerce CC")
        .when(c == 0, "Call Center")
        .when(c == 1, "Partner App")
        .otherwise("Website")
    )


def summary_scheme(
    channel: Column | str, remarks: Column | str, is_partner: Column | str, marker: str = codes.PARTNER_MARKER
) -> Column:
    """Channel attribution of the channel summary.

    Call centre with the marker (ignoring case) is Partner CC, else Call
    Center; 4 is Website; app orders are Partner App for partner buyers and
    Mobile otherwise (a NULL flag is false); anything else is Other.
    """
    c, rem, partner = _col(channel), _col(remarks), F.coalesce(_col(is_partner), F.lit(False))
    marked = F.lower(rem).contains(marker.lower())
    return (
        F.when((c == 0) & marked, "Partner CC")
        .when(c == 0, "Call Center")
        .when(c == 4, "Website")
        .when((c == 1) & partner, "Partner App")
        .when(c == 1, "Mobile")
        .otherwise("Other")
    )


def new_user_scheme(channel: Column | str, customer_id: Column | str) -> Column:
    """Channel attribution of the new-user reports: 0 Call Center, 4 Website,
    1 Partner App with an assisting customer or Mobile without, else Others."""
    c, cust = _col(channel), _col(customer_id)
    return (
        F.when(c == 0, "Call Center")
        .when(c == 4, "Website")
        .when((c == 1) & cust.isNotNull(), "Partner App")
        .when(c == 1, "Mobile")
        .otherwise("Others")
    )
