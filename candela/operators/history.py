"""What a stored price history lacks, and the same history adjusted for dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schemas import PRICE_COLUMNS, PRICE_FIELDS


def trading_days(prices: DataFrame) -> DataFrame:
    """Every ``Date`` of the price table with its place in the calendar, its neighbours and the last day.

    One row a trading day, a few hundred a year however many stocks there are,
    so one task numbers them.
    """
    days = Window.orderBy("Date")
    return (
        prices.select("Date").distinct()
        .select(
            "Date",
            F.row_number().over(days).alias("day_no"),
            F.lag("Date").over(days).alias("day_before"),
            F.lead("Date").over(days).alias("day_after"),
        )
        .withColumns({
            "last_day": F.max("Date").over(Window.partitionBy()),
            "last_no": F.max("day_no").over(Window.partitionBy()),
        })
    )


def history_gaps(prices: DataFrame, audit: DataFrame) -> DataFrame:
    """The runs of trading days that a stock lacks after its first stored bar.

    A trading day is one on which any stock has a bar. One row a run:
    ``first_missing``, ``last_missing``, ``n_days``, ``n_rejected`` (days on which a bar came but was
    rejected) and ``is_open`` (the run lasts to the last trading day).

    Missing days are never listed one by one. Stored and rejected days of a
    stock stand in one order; each stored bar opens a stretch that lasts to the
    next one, and the calendar tells how many days lie between them.
    """
    stored = prices.select("Stock_ID", "Date", "Type")
    rejected = audit.select("Stock_ID", "Date", F.lit(None).cast("string").alias("Type"))
    by_stock = Window.partitionBy("Stock_ID")
    seen = (
        stored.unionByName(rejected)
        .groupBy("Stock_ID", "Date").agg(F.max("Type").alias("Type"))
        .join(trading_days(prices), "Date")
        .withColumn("stretch", F.count("Type").over(by_stock.orderBy("Date")))
        .where("stretch > 0")
    )
    opening = F.col("Type").isNotNull()
    stretches = seen.groupBy("Stock_ID", "stretch").agg(
        *[F.max(F.when(opening, F.col(c))).alias(c) for c in ("Type", "day_no", "day_before", "day_after", "last_day", "last_no")],
        F.count(F.when(~opening, 1)).alias("n_rejected"),
    )
    following = by_stock.orderBy("stretch")
    next_no = F.lead("day_no").over(following)
    return (
        stretches.select(
            "Stock_ID", "Type",
            F.col("day_after").alias("first_missing"),
            F.coalesce(F.lead("day_before").over(following), "last_day").alias("last_missing"),
            (F.coalesce(next_no, F.col("last_no") + 1) - F.col("day_no") - 1).cast("bigint").alias("n_days"),
            "n_rejected",
            next_no.isNull().alias("is_open"),
        )
        .where("n_days > 0")
    )


def adjust_prices(prices: DataFrame, raw: DataFrame) -> DataFrame:
    """The price table with its prices multiplied by ``factor``, so that dividends leave no step in them.

    A request returns each close beside one adjusted for the dividends known
    when it was answered. Only the change of their ratio from a stored bar to
    the stock's next one says something that holds for any request: it differs
    from 1 where a dividend was paid. Of the requests with both days the one
    answered last counts; without any the step is 1. A bar's factor is the
    product of all later steps. ``raw`` holds the landed bars of the stocks.
    """
    by_stock = Window.partitionBy("Stock_ID")
    placed = prices.withColumn("place", F.row_number().over(by_stock.orderBy("Date")))
    usable = F.col("Date") <= F.col("fetched_at")
    for price in ("Close", "Adj_Close"):
        usable = usable & (F.col(price) > 0) & ~F.isnan(price)
    ratios = (
        raw.where(usable)
        .select("fetch_id", "fetched_at", "Stock_ID", F.to_date("Date").alias("Date"),
                (F.col("Adj_Close") / F.col("Close")).alias("ratio"))
        .join(placed.select("Stock_ID", "Date", "place"), ["Stock_ID", "Date"])
    )
    # The window holds one stock of one request: at most a row for each day asked for, and its copies.
    earlier = Window.partitionBy("fetch_id", "Stock_ID").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    steps = (
        ratios.withColumn("before", F.max(F.struct("place", "ratio")).over(earlier))
        .where(F.col("before.place") == F.col("place") - 1)
        .withColumn("step", F.col("before.ratio") / F.col("ratio"))
        .groupBy("Stock_ID", "place")
        .agg(F.max_by("step", F.struct("fetched_at", "fetch_id", "step")).alias("step"))
    )
    later = by_stock.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product(F.coalesce("step", F.lit(1.0))).over(later), F.lit(1.0))
    return (
        placed.join(steps, ["Stock_ID", "place"], "left")
        .withColumn("factor", factor)
        .select(*[(F.col(c) * F.col("factor")).alias(c) if c in PRICE_FIELDS else F.col(c) for c in PRICE_COLUMNS], "factor")
    )
