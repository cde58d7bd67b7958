"""Delivery-slot parsing against a plain Python parser on generated text."""

import re
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.functions.timefn import slot_bounds

SIDE = re.compile(r"^([0-9]{1,2})(:([0-9]{2}))?$")


def expected(day, text):
    if day is None or text is None or "-" not in text:
        return None, None
    left, right = text.split("-", 1)
    mins = []
    for side in (left.strip(), right.strip()):
        m = SIDE.match(side)
        if not m:
            return None, None
        h, mm = int(m.group(1)), int(m.group(3) or 0)
        if h > 24 or mm > 59:
            return None, None
        mins.append(h * 60 + mm)
    base = datetime(day.year, day.month, day.day)
    return base + timedelta(minutes=mins[0]), base + timedelta(minutes=mins[1])


side = st.one_of(
    st.integers(0, 26).map(str),
    st.tuples(st.integers(0, 25), st.integers(0, 61)).map(lambda t: f"{t[0]}:{t[1]:02d}"),
    st.sampled_from(["", "TBD", "9am", "10:5", "1:000", " 7 "]),
)
# Slot texts as stores type them, including made-up malformed ones.
texts = st.one_of(
    st.none(),
    st.tuples(side, st.sampled_from(["-", " - ", "- ", "  -"]), side).map(lambda t: " " + t[0] + t[1] + t[2] + " "),
    st.sampled_from(["TBD", "", "14-", "-", "10-14-18"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.just(date(2025, 6, 2))), texts), min_size=1, max_size=60))
def test_slot_bounds_match_python(spark, rows):
    df = spark.createDataFrame(rows, "d date, s string")
    start, end = slot_bounds("d", "s")
    got = [(r.a, r.b) for r in df.select(start.alias("a"), end.alias("b")).collect()]
    assert got == [expected(d, s) for d, s in rows]
