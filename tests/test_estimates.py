"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import collect_sorted_rows, run_sql
from tillworks.crosscheck import prepend_views
from tillworks.reports import queries


@pytest.fixture(params=["large_shop", "dirty_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def select(shop: str, sql: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(shop, prepend_views(sql)).to_pylist()
    ]


def assert_close(estimates: list[tuple], exact_counts: dict[object, list[int]]) -> None:
    assert Counter(key for key, *_ in estimates) == Counter(exact_counts.keys())
    for key, *approx_counts in estimates:
        for estimate, exact_count in zip(approx_counts, exact_counts[key], strict=True):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 3), key


def test_distinct_orders_and_customers(spark, shop):
    exact_rows = select(
        shop,
        """SELECT coalesce(month, 'all'), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM all_orders WHERE order_date IS NOT NULL)
        GROUP BY ROLLUP (month)""",
    )

    assert_close(
        collect_sorted_rows(queries.approx_orders_and_customers(spark, shop)),
        {key: counts for key, *counts in exact_rows},
    )


def test_active_customers(spark, shop):
    customers_by_day = defaultdict(set)
    for day, customer in select(shop, "SELECT order_date, customer_id FROM all_orders"):
        if day and customer is not None:
            customers_by_day[day].add(customer)

    def count_active(day: dt.date, window_days: int) -> int:
        return len(
            set().union(
                *[
                    customers_by_day.get(day - dt.timedelta(days=lag), ())
                    for lag in range(window_days)
                ]
            )
        )

    exact_counts = {
        day: [count_active(day, window_days) for window_days in (1, 7, 30)]
        for day in customers_by_day
    }
    assert_close(
        collect_sorted_rows(queries.approx_active_customers(spark, shop)), exact_counts
    )


def test_order_value_quantiles(spark, shop):
    amounts = dict(
        select(
            shop,
            """SELECT date_trunc('month', order_date)::DATE, list(total_amount ORDER BY total_amount)
            FROM current_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1""",
        )
    )

    monthly_rows = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, shop)
    )

    assert {month: count for month, count, *_ in monthly_rows} == {
        month: len(values) for month, values in amounts.items()
    }
    for month, count, *estimates in monthly_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts[month], estimate) + 1
            max_rank = bisect_right(amounts[month], estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("min_share", [0.001, 0.02])
def test_frequent_products(spark, shop, min_share):
    exact_counts = dict(
        select(
            shop,
            "SELECT product_id, count(*) FROM order_details WHERE product_id NOTNULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())

    estimates = collect_sorted_rows(
        queries.approx_frequent_products(spark, shop, min_share)
    )

    assert {
        product for product, count in exact_counts.items() if count >= min_share * total
    } <= {row[0] for row in estimates}
    for product, estimate, total_rows in estimates:
        assert total_rows == total
        assert (
            abs(estimate - exact_counts[product])
            <= min_share / 2 * total
            <= exact_counts[product]
        )
