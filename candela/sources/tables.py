"""Readers with declared schemas.

Every scan states its schema instead of trusting the files, so a column type
is the one the tables are documented with whatever the writer put in the file
footer. Parquet is the default format; CSV and JSON landings read the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.schemas import (
    FETCHES_SCHEMA,
    LISTINGS_SCHEMA,
    PRICE_COLUMNS,
    PRICES_SCHEMA,
    RAW_BARS_SCHEMA,
)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` in ``fmt`` with ``schema``.

    Parquet columns are read by name and then cast to the declared type, so a
    file whose footer says, for example, ``timestamp`` for a zone-less column
    still yields ``timestamp_ntz``. CSV and JSON are parsed straight into the
    schema in permissive mode.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        found = {f.name: f.dataType for f in df.schema.fields}
        tz = spark.conf.get("spark.sql.session.timeZone")
        return df.select([_conform(f, found.get(f.name), tz).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format: {fmt}")


def _conform(field: T.StructField, found: T.DataType | None, tz: str) -> F.Column:
    """The column cast to its declared type, NULL when the file lacks it.

    A zone-less timestamp read as an instant (when the session does not infer
    zone-less Parquet timestamps) keeps its wall clock: the instant is shown
    in UTC, not in the session's time zone.
    """
    if found is None:
        return F.lit(None).cast(field.dataType)
    col = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType) and isinstance(found, T.TimestampType):
        return F.convert_timezone(F.lit(tz), F.lit("UTC"), col.cast("timestamp_ntz"))
    return col.cast(field.dataType)


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The symbol registries of both markets."""
    return read_table(spark, path, LISTINGS_SCHEMA, fmt)


def read_fetches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per download request."""
    return read_table(spark, path, FETCHES_SCHEMA, fmt)


def read_raw_bars(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    as_of: dt.date | dt.datetime | None = None,
    years: int = 5,
) -> DataFrame:
    """Landed bars with the declared schema.

    With ``as_of``, only bars dated on or after ``as_of`` minus ``years``
    calendar years are kept, as a request for that much history returns. Rows
    without a date are left out then. The date test reaches the Parquet scan
    as a pushed filter. Values, NaN included, are not changed.
    """
    df = read_table(spark, path, RAW_BARS_SCHEMA, fmt)
    if as_of is None:
        return df
    start = F.add_months(F.lit(_as_date(as_of)), -12 * years).cast("timestamp_ntz")
    return df.where(F.col("Date") >= start)


def read_price_table(spark: SparkSession, location: str) -> DataFrame:
    """The stored price table at ``location``, as its eight columns."""
    df = spark.read.schema(PRICES_SCHEMA).parquet(location)
    return df.select(PRICE_COLUMNS)


def load_prices(prices: DataFrame, numeric_id: bool = False) -> DataFrame:
    """The price table, optionally with ``Stock_ID_num``.

    ``Stock_ID_num`` is the code read as a base-10 integer, so ``0050`` gives
    50; it is NULL when the code holds anything but the digits 0-9 or does not
    fit an int. ``Stock_ID`` itself stays text.
    """
    out = prices.select(PRICE_COLUMNS)
    if not numeric_id:
        return out
    code = F.col("Stock_ID")
    return out.withColumn(
        "Stock_ID_num",
        F.when(code.rlike("^[0-9]+$"), code.try_cast("int")),
    )


def _as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
