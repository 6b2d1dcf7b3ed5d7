"""Each job equals its DuckDB reference SQL on the landed test tables."""

from __future__ import annotations

import pytest
from candela.jobs import ingest as ing
from candela.jobs import sql_ingest as sqi
from tests.compare import compare, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_audit_keeps_the_latest_payload(spark, data_root, folder):
    got = ing.upsert_audit(spark, f"{data_root}/{folder}").toPandas()
    assert (got.pop("Raw_Data").str.contains('"Reason"')).all()
    assert compare(got, duckdb_result(sqi.MERGED_AUDIT_KEYS_SQL, f"{data_root}/{folder}")) is None
