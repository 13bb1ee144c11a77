"""Test that queries produce physical plans that scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from tillworks import schemas
from tillworks.plans.facts import read_landed_order_records, build_order_facts
from tillworks.quality import queries as checks
from tillworks.reports import queries as reports
from tillworks.sources.exports import read_export
from tillworks.sources.feeds import validate_feed_lines
from tillworks.sources.shop import Shop
from tillworks.streaming.landing import get_dead_letters

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def planner(spark):
    """Return a session with automatic broadcast joins and AQE disabled, to plan as if all tables were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture(scope="module")
def shop(planner, sample_shop) -> Shop:
    return Shop(planner, sample_shop)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_order_facts_broadcast_only_calendar_and_aggregate_before_shuffle(
    planner, shop, explain
):
    calendar_df = planner.range(9).selectExpr(
        "date_from_unix_date(int(id)) AS calendar_date", "int(id) AS date_id"
    )

    plan = explain(
        build_order_facts(read_landed_order_records(shop), calendar_df), "simple"
    )

    assert plan.count("BroadcastExchange") == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 4
    assert len(re.findall(r"partial_max\(", plan)) == 5
    assert len(re.findall(r"FileScan .*order_details", plan)) == 1
    assert "tracking_number" not in plan


def test_order_facts_use_skew_join_for_hot_order_id(spark, sample_shop):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    lines_df = session.range(100_000).selectExpr(
        "'7' AS order_id", "string(id) AS product_id"
    )
    records = {
        **read_landed_order_records(Shop(session, sample_shop)),
        schemas.ORDER_DETAILS: lines_df,
    }
    calendar_df = session.sql(
        "SELECT DATE '2025-01-01' AS calendar_date, 20250101 AS date_id"
    )

    assert "skew=true" in get_executed_plan(
        build_order_facts(records, calendar_df).agg(F.max("product_id"))
    )


def test_report_prunes_unused_columns(planner, sample_shop, explain):
    plan = explain(reports.kpi_headline(planner, sample_shop))

    assert (
        "ReadSchema: struct<seq_no:bigint,order_id:string,total_amount:double,order_status:string>"
        in plan
    )


def test_export_entity_filter_is_pushed_down(shop, explain):
    assert "EqualTo(entity,customers)" in explain(
        read_export(shop.csv_lines(), schemas.CUSTOMERS)
    )


def test_payloads_and_feed_lines_are_parsed_once_even_when_filtered(shop, explain):
    assert explain(get_dead_letters(shop.record_log())).count("from_json(") == 1
    assert (
        explain(validate_feed_lines(shop.csv_lines()).where("reason IS NULL")).count(
            "IsWhite_Space}(?:"
        )
        == 1
    )


def test_parser_codegen_stays_below_jit_limit(shop, explain):
    lines_df = shop.csv_lines()
    for df in (
        get_dead_letters(shop.record_log()),
        validate_feed_lines(lines_df),
        read_export(lines_df, schemas.PROMOTIONS),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "query",
    [
        checks.check_order_total,
        checks.check_line_subtotal,
        checks.arrival_lag_profile,
        reports.kpi_orders_over_time,
        reports.report_sales_trend,
        reports.rolling_revenue,
        reports.sales_cube,
        reports.report_customers,
        reports.report_inventory,
        reports.report_promotions,
        reports.promotion_lift,
        reports.fulfilment_funnel,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_broadcast_cartesian_join_single_partition_or_python_udf(
    planner, sample_shop, explain, query
):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas",
        explain(query(planner, sample_shop)),
    )
