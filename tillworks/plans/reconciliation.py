"""Control totals that verify no records were lost or duplicated between delivery and landing."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, substring_index, when

from tillworks.functions.measures import case_by_value, money_sum
from tillworks.functions.values import to_money
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.operators.overview import build_record_overview
from tillworks.plans.daily import Locations
from tillworks.plans.publishing import QUARANTINED_LINES
from tillworks.schemas import (
    FEED_ENTITIES,
    MONEY_TOTAL,
    STREAMED_ENTITIES,
    TableSchema,
    stored_schema,
)
from tillworks.sinks.log import RECORD_LOG_WITH_SOURCE, ParquetLog
from tillworks.sources.feeds import validate_feed_lines, record_schema
from tillworks.sources.record_log import is_entity_record, parse_log, sent_value
from tillworks.streaming.landing import DEAD_LETTERS

logger = logging.getLogger(__name__)

_OTHER_ENTITY = "other"
_STAGE_COUNT_COLUMNS = (
    "delivered_lines",
    "earlier_records",
    "quarantined_lines",
    "archived_records",
    "logged_records",
    "landed_records",
)
_BALANCED_CONDITION = """delivered_lines = quarantined_lines + archived_records
    AND logged_records = earlier_records + archived_records
    AND landed_records = logged_records
    AND sent_amount = landed_amount"""

CONTROL_TOTALS = TableSchema(
    "control_totals",
    {
        "entity": "string",
        **dict.fromkeys(_STAGE_COUNT_COLUMNS, "bigint"),
        "sent_amount": MONEY_TOTAL,
        "landed_amount": MONEY_TOTAL,
        "balanced": "boolean",
    },
)


def reconcile(
    lines: DataFrame, locations: Locations, earlier: DataFrame | None = None
) -> bool:
    """Write the control totals to the quarantine store, log any mismatches, and return whether all totals balance."""
    table = locations.quarantine.table(CONTROL_TOTALS)
    table.replace(compute_control_totals(lines, locations, earlier))
    unbalanced = table.read().filter(~col("balanced")).collect()
    for totals in unbalanced:
        logger.error("the control totals do not balance: %s", totals.asDict())
    return not unbalanced


def compute_control_totals(
    lines: DataFrame, locations: Locations, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute source and per-stage totals for each entity, grouping all remaining payloads under `other`.

    Args:
        lines: all delivered CSV lines.
        earlier: the log rows that other producers report writing. Defaults to all rows not published by a feed.
    """
    if not isinstance(locations.log, ParquetLog):
        raise ValueError("control totals need a log that is kept in a folder")
    log = locations.log.read(RECORD_LOG_WITH_SOURCE)
    if earlier is None:
        is_feed_record = substring_index("source", "/", 1).isin(
            [feed.name for feed in FEED_ENTITIES]
        )
        earlier = log.filter(~is_feed_record.eqNullSafe(True))

    archived = build_record_overview(
        {
            feed: locations.archive.of(record_schema(feed)).read()
            for feed in FEED_ENTITIES
        }
    )
    landed = build_record_overview(
        {
            entity: locations.landing.table(stored_schema(entity)).read()
            for entity in STREAMED_ENTITIES
        }
    )
    dead_letters = (
        locations.landing.table(DEAD_LETTERS)
        .read()
        .filter(~is_entity_record(STREAMED_ENTITIES))
    )
    valid_amount = when(col("reason").isNull(), col("amount")).alias("amount")
    stages = {
        "delivered_lines": validate_feed_lines(lines).select("entity", valid_amount),
        "earlier_records": _extract_log_amounts(earlier),
        "quarantined_lines": locations.quarantine.table(QUARANTINED_LINES)
        .read()
        .select("entity"),
        "archived_records": archived.select(_entity_column()),
        "logged_records": _extract_log_amounts(log),
        "landed_records": union_all(
            [
                landed.select(_entity_column(), "amount"),
                dead_letters.select(_entity_column()),
            ]
        ),
    }
    all_entities = create_literal_df(
        lines.sparkSession,
        {"entity": "string"},
        zip([*[e.name for e in STREAMED_ENTITIES], _OTHER_ENTITY]),
    )
    stage = col("stage")
    amount = to_money(col("amount"))
    return (
        union_all(
            [
                all_entities,
                *[df.withColumn("stage", lit(name)) for name, df in stages.items()],
            ]
        )
        .groupBy("entity")
        .agg(
            *[count_if(stage == name).alias(name) for name in _STAGE_COUNT_COLUMNS],
            money_sum(
                when(stage.isin("delivered_lines", "earlier_records"), amount)
            ).alias("sent_amount"),
            money_sum(when(stage == "landed_records", amount)).alias("landed_amount"),
        )
        .withColumn("balanced", expr(_BALANCED_CONDITION))
    )


def _entity_column() -> Column:
    return (
        when(is_entity_record(STREAMED_ENTITIES), col("record_type"))
        .otherwise(_OTHER_ENTITY)
        .alias("entity")
    )


def _extract_log_amounts(log: DataFrame) -> DataFrame:
    amount = case_by_value(
        "record_type",
        {
            entity.name: sent_value(entity.money)
            for entity in STREAMED_ENTITIES
            if entity.money
        },
    )
    return parse_log(log).select(_entity_column(), amount.alias("amount"))
