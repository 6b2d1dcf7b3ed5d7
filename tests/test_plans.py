"""Physical plans: shuffles, pushed filters and no Python in the hot path."""

from __future__ import annotations

from pathlib import Path

from candela.jobs import common
from candela.operators.dated_features import feature_snapshots, trading_days
from candela.operators.features import feature_snapshot
from candela.plans.backtest import feature_signal
from candela.plans.ingest import price_table_skip_symbol
from candela.plans.restart import pending_chunks
from candela.sources import read_price_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_of_a_stored_table_has_one_shuffle(spark, sf01, scratch):
    common.prices(spark, sf01).write.parquet(f"{scratch}/prices")
    stored = read_price_table(spark, f"{scratch}/prices")
    plan = _plan(feature_snapshot(stored, common.PRED_DATE))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2024-12-01), LessThanOrEqual(Date,2025-11-30)]" in plan
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ingest_needs_no_python(spark, sf01):
    plan = _plan(common.prices(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema" in plan


def test_date_filter_moves_below_the_price_shuffle(spark, sf01):
    prices = common.prices(spark, sf01).where("Date >= DATE '2025-01-02'")
    plan = prices._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [Stock_ID") < plan.index("2025-01-02")


def test_one_stock_read_filters_the_scan(spark, sf01):
    plan = _plan(common.prices_of(spark, sf01, "2599"))
    assert "EqualTo(Stock_ID,2599)" in plan


def test_dated_snapshots_of_a_large_table_keep_their_bars_in_place(spark, sf01, scratch):
    common.prices(spark, sf01).write.parquet(f"{scratch}/prices")
    stored = read_price_table(spark, f"{scratch}/prices")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if each table were too large to broadcast unasked
    try:
        plan = _plan(feature_snapshots(stored, trading_days(stored)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(Stock_ID") == 1


def test_feature_signal_of_a_large_table_moves_no_snapshots(spark, sf01, scratch):
    common.prices(spark, sf01).write.parquet(f"{scratch}/prices")
    stored = read_price_table(spark, f"{scratch}/prices")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if each table were too large to broadcast unasked
    try:
        plan = _plan(feature_signal(feature_snapshots(stored, trading_days(stored), also=("next_close",))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning(pred_date" in plan  # the sums of each date


def _row_checkpoints(spark) -> set[Path]:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return set(Path(root).rglob("rdd-*"))


def test_rounds_of_the_conflict_rule_are_kept_as_columns(spark, sf01):
    before = _row_checkpoints(spark)
    assert not price_table_skip_symbol(spark, common.classified(spark, sf01)).isEmpty()
    assert _row_checkpoints(spark) == before


def test_pending_bars_are_validated_once(spark, sf01, scratch):
    todo, chunks = pending_chunks(spark, common.classified(spark, sf01), scratch)
    assert chunks and "Join" not in _plan(todo)
