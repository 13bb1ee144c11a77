"""Test that every query with reference SQL matches the DuckDB result on sample, dirty and empty tables."""

from __future__ import annotations

from itertools import product

import pytest

from tests.support import assert_tables_equal, run_ahead, run_sql
from tillworks import crosscheck
from tillworks.registry import discover_queries

QUERIES = discover_queries()
SHOPS = ("sample_shop", "dirty_shop", "empty_shop")

# Queries with a nondeterministic column: query name -> (reference statement name, column to exclude).
PARTIAL_SQL_CHECKS = {
    "publish_feeds": ("published_envelopes", "partition_key"),
    "stream_dedup_records": ("distinct_payloads", "kept_seq_no"),
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() & {*crosscheck.names(), *PARTIAL_SQL_CHECKS})
# Only the large dataset has enough rows to exercise hot-key splitting or bulk-order handling in these queries.
SIZE_DEPENDENT = (
    "allocate_discounts_to_lines",
    "stock_at_order_time",
    "stockout_periods",
    "products_bought_together",
)


@pytest.fixture(scope="module")
def result_of(request, spark):
    data_dirs = {shop: request.getfixturevalue(shop) for shop in (*SHOPS, "large_shop")}

    def run_query(name: str, shop: str):
        return QUERIES[name](spark, data_dirs[shop]).toArrow()

    with run_ahead(request, test_query_equals_its_sql, run_query) as get_result:
        yield get_result


@pytest.mark.parametrize(
    ("name", "shop"),
    [*product(QUERIES_WITH_SQL, SHOPS), *product(SIZE_DEPENDENT, ["large_shop"])],
)
def test_query_equals_its_sql(request, result_of, name, shop):
    statement_name, *excluded_cols = PARTIAL_SQL_CHECKS.get(name, [name])
    expected = run_sql(
        request.getfixturevalue(shop), crosscheck.statement(statement_name)
    )

    assert_tables_equal(
        result_of(name=name, shop=shop).drop_columns(excluded_cols), expected
    )
    assert expected.num_rows > 0 or shop == "empty_shop"
