"""Build and extend the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    quarter,
    unix_date,
    weekofyear,
    year,
)

from tillworks.operators.frames import coalesce_for_write, union_all
from tillworks.schemas import DIM_TIME
from tillworks.sinks.base import TableStore


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build dimension rows from a `calendar_date` column. Weeks are ISO weeks; `date_id` is yyyymmdd."""
    date = col("calendar_date")
    return dates.select(
        (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).alias("date_id"),
        date,
        weekofyear(date).alias("week_no"),
        month(date).alias("month_no"),
        quarter(date).alias("quarter_no"),
        year(date).alias("year_no"),
    )


def extend_calendar(warehouse: TableStore, orders: DataFrame) -> DataFrame:
    """Append missing dates so that `dim_time` covers every `order_date` without gaps, and return the dimension."""
    table = warehouse.table(DIM_TIME)
    existing = table.read().select("calendar_date")
    all_days = union_all(
        [
            orders.select(unix_date("order_date").alias("day_no")),
            existing.select(
                unix_date("calendar_date").alias("day_no"), lit(True).alias("is_stored")
            ),
        ]
    )
    min_day, max_day, existing_count = all_days.agg(
        F.min("day_no"), F.max("day_no"), count("is_stored")
    ).first()
    if min_day is not None and existing_count <= max_day - min_day:
        epoch_days = coalesce_for_write(
            warehouse.spark.range(min_day, max_day + 1), max_day - min_day
        )
        dates = epoch_days.select(
            date_from_unix_date(col("id").cast("int")).alias("calendar_date")
        )
        table.append(
            build_calendar_rows(dates.join(existing, "calendar_date", "left_anti"))
        )
    return table.read()
