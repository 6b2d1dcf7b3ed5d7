"""The audit payload, compared as parsed JSON with the rejected rows."""

from __future__ import annotations

import json
import math

from candela.jobs import ingest as ing
from candela.jobs import sql_ingest as sqi
from tests.compare import duckdb_result

MEMBERS = ["Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume", "Reason", "pct_change"]


def _same(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12)
    return a == b


def test_payload_members_equal_row_values(spark, sf01):
    got = ing.audit_payload(spark, sf01).collect()
    want = duckdb_result(sqi.REJECTED_BARS_SQL, sf01)
    assert len(got) == len(want)
    expected = {}
    for rec in want.to_dict("records"):
        key = (rec["fetch_id"], rec["Stock_ID"], str(rec["Date"])[:10], rec["Reason"])
        expected.setdefault(key, []).append(rec)
    for row in got:
        payload = json.loads(row.Raw_Data)
        assert set(payload) == set(MEMBERS)
        candidates = expected[(row.fetch_id, row.Stock_ID, str(row.Date), row.Reason)]
        assert any(
            all(_same(payload[m], (str(c[m])[:10] if m == "Date" else c[m])) for m in MEMBERS) for c in candidates
        )


def test_audit_keys_are_unique_and_complete(spark, sf01):
    got = ing.ingest_audit(spark, sf01)
    keys = {(str(r.Date), r.Stock_ID, r.Reason) for r in got.collect()}
    assert len(keys) == got.count()
    want = duckdb_result(sqi.AUDIT_KEYS_SQL, sf01)
    assert keys == {(str(d)[:10], s, r) for d, s, r in want.itertuples(index=False)}
