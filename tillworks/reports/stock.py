"""Current and historical stock levels, derived from the append-only stock readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillworks.functions.measures import (
    count_or_zero,
    sum_counts,
    money_sum,
    safe_divide,
)
from tillworks.functions.values import utc_date
from tillworks.operators.frames import global_aggregate, union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ordered import last_before, sum_before, with_running_aggregates
from tillworks.operators.ranges import expand_days
from tillworks.operators.ranking import get_latest_records
from tillworks.session import materialize

_READING_COLUMNS = ("product_id", "stock_level", "last_updated", "seq_no")
_RECENCY_COLUMNS = ("last_updated", "seq_no")


def get_current_stock(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each product by event time, not arrival time."""
    latest_readings = get_latest_records(
        readings.filter(col("product_id").isNotNull()),
        ["product_id"],
        by=_RECENCY_COLUMNS,
    )
    return latest_readings.select(
        "product_id", "inventory_id", "stock_level", "last_updated"
    )


def compute_stock_value(
    readings: DataFrame, products: DataFrame, product_suppliers: DataFrame
) -> DataFrame:
    """Compute current stock units and value per category and supplier.

    A product is counted in full for each of its suppliers, so the results are not additive across suppliers.
    """
    product_supplier_pairs = (
        product_suppliers.select("product_id", "supplier_id").dropna().distinct()
    )
    return (
        get_current_stock(readings)
        .join(products, "product_id", "left")
        .join(product_supplier_pairs, "product_id", "left")
        .groupBy("category", "supplier_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("stock_level") <= 0).alias("out_of_stock"),
            sum_counts("stock_level").alias("stock_units"),
            money_sum(col("stock_level") * col("price"), "decimal(28,2)").alias(
                "stock_value"
            ),
        )
    )


def find_low_stock(
    readings: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    low_below: int,
    as_of: dt.date,
    lookback_days: int = 28,
) -> DataFrame:
    """Return products with current stock below `low_below` and their days of cover at the recent sales rate."""
    recent_orders = orders.filter(
        datediff(lit(as_of), "order_date").between(0, lookback_days - 1)
    ).select("order_id")
    units_sold = (
        skew_safe_join(lines, recent_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    days_of_cover = safe_divide(
        greatest("stock_level", lit(0)).cast("bigint") * lookback_days, "sold"
    )
    return (
        get_current_stock(readings)
        .filter(col("stock_level") < low_below)
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "stock_level",
            count_or_zero("sold").alias("units_sold"),
            when(col("sold") > 0, days_of_cover).alias("days_of_cover"),
        )
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop incomplete readings and keep the one with the highest `seq_no` per product and timestamp."""
    return get_latest_records(
        readings.select(*_READING_COLUMNS).dropna(), ["product_id", "last_updated"]
    ).drop("seq_no")


def join_stock_as_of(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each order line to its product's latest reading at or before the line's arrival time.

    The as-of join unions lines and readings into one timeline per product and forward-fills the
    latest reading, which avoids joining every line to every earlier reading.
    """
    reading = struct("stock_level", col("last_updated").alias("read_at")).alias(
        "reading"
    )
    events = union_all(
        [
            lines.select(
                "product_id",
                col("arrived_at").alias("time"),
                "order_detail_id",
                "quantity",
            ),
            _deduplicate_readings(readings).select(
                "product_id", col("last_updated").alias("time"), reading
            ),
        ]
    )
    # Readings have a null order_detail_id, so they sort before lines with the same timestamp.
    forward_filled = with_running_aggregates(
        events,
        ["product_id"],
        ["time", "order_detail_id"],
        seen=last_before(col("reading")),
    )
    return forward_filled.filter(col("order_detail_id").isNotNull()).select(
        "order_detail_id",
        "product_id",
        "quantity",
        "seen.stock_level",
        "seen.read_at",
        (col("quantity") > col("seen.stock_level")).alias("oversold"),
    )


def find_stockouts(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive readings at or below zero, each ending at the next in-stock reading, if any.

    Uses gaps-and-islands grouping: a run and the reading that ends it have the same number of
    preceding in-stock readings.
    """
    is_out_of_stock = col("stock_level") <= 0
    runs = with_running_aggregates(
        _deduplicate_readings(readings),
        ["product_id"],
        ["last_updated"],
        run=sum_before((~is_out_of_stock).cast("int")),
    )
    return (
        runs.groupBy("product_id", "run")
        .agg(
            F.min("last_updated").alias("started_at"),
            F.max(when(~is_out_of_stock, col("last_updated"))).alias("ended_at"),
            count_if(is_out_of_stock).alias("reading_count"),
        )
        .filter(col("reading_count") > 0)
        .drop("run")
    )


def compute_daily_stock(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Compute end-of-day stock per category and UTC day, forward-filling each product's last known level.

    Deltas between successive reading dates are summed per category and then accumulated, which
    avoids a cross join of all products and all days. In both windows, each partition holds at most
    one row per calendar day.
    """
    dated_readings = (
        readings.select(*_READING_COLUMNS)
        .dropna()
        .withColumn("day", utc_date("last_updated"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    measures = {
        "product_count": lit(1),
        "stock_units": col("stock_level").cast("bigint"),
        "out_of_stock": (col("stock_level") <= 0).cast("int"),
    }
    deltas = materialize(
        get_latest_records(dated_readings, ["product_id", "day"], by=_RECENCY_COLUMNS)
        .withColumns(measures)
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(product_window)
                for name in measures
            }
        )
        .join(products, "product_id", "left")
        .groupBy("category", "day")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )

    category_window = Window.partitionBy("category").orderBy("day")
    stock_levels = deltas.select(
        "category",
        "day",
        date_sub(lead("day").over(category_window), 1).alias("until"),
        *[F.sum(name).over(category_window).alias(name) for name in measures],
    )
    end_date = coalesce("until", global_aggregate(deltas, F.max("day")))
    return expand_days(stock_levels, "calendar_date", col("day"), end_date).select(
        "category", "calendar_date", *measures
    )
