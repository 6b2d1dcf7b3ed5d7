"""Validation against a plain rule-by-rule replay on generated requests."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candela.operators.validation import classify_bars
from candela.schemas import OUTCOME_CLEAN, OUTCOME_DROPPED, REASON_EXTREME, REASON_LOGIC, REASON_MISSING
from tests.conftest import raw_rows

AT = dt.datetime(2025, 1, 20, 10, 0)
PRICE = st.one_of(st.sampled_from([None, float("nan"), 0.0, -1.0]), st.sampled_from([5.0, 8.0, 10.0, 12.0, 20.0, 31.0]))
BAR = st.tuples(
    st.integers(1, 3),  # request
    st.one_of(st.none(), st.integers(0, 25)),  # day offset; 19+ is after the answer
    PRICE, PRICE, PRICE, PRICE,
)


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _replay(bars):
    """Outcome of each bar: the rules applied one request and one row at a time."""
    base = []
    for fid, off, o, h, lo, c in bars:
        day = None if off is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=off)
        if day is None or day > AT:
            base.append(OUTCOME_DROPPED)
        elif any(_missing(v) for v in (o, h, lo, c)):
            base.append(REASON_MISSING)
        elif min(o, h, lo, c) <= 0 or h < o or h < lo or h < c or lo > o or lo > c:
            base.append(REASON_LOGIC)
        else:
            base.append(None)
    out = []
    for i, (fid, off, o, h, lo, c) in enumerate(bars):
        if base[i] is not None:
            out.append(base[i])
            continue
        earlier = [(b[1], b[5]) for j, b in enumerate(bars) if b[0] == fid and base[j] is None and b[1] < off]
        if not earlier:
            out.append(OUTCOME_CLEAN)
            continue
        last = max(d for d, _ in earlier)
        prev = max(cl for d, cl in earlier if d == last)
        out.append(REASON_EXTREME if abs(c / prev - 1) > 0.5 else OUTCOME_CLEAN)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BAR, min_size=1, max_size=30))
def test_outcomes_match_replay(spark, bars):
    rows = [
        (fid, "4444", "TW", None if off is None else dt.date(2025, 1, 1) + dt.timedelta(days=off), o, h, lo, c, 1, AT)
        for fid, off, o, h, lo, c in bars
    ]
    df = raw_rows(spark, rows)
    got = [r.outcome for r in classify_bars(df.coalesce(1)).collect()]
    want = _replay(bars)
    assert sorted(got) == sorted(want)
    ids = raw_rows(spark, [r[:8] + (i, r[9]) for i, r in enumerate(rows)])
    by_id = {r.Volume: r.outcome for r in classify_bars(ids).collect()}
    assert [by_id[i] for i in range(len(rows))] == want
