"""Profile incoming records for schema drift, throughput, duplicates and arrival lag."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    try_validate_utf8,
    unix_micros,
    when,
)

from tillworks.functions.csv_text import string_array_literal
from tillworks.functions.measures import (
    case_by_value,
    sum_counts,
    first_matching_label,
    safe_divide,
)
from tillworks.functions.values import time_bucket
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.ranking import get_top_n_per_group
from tillworks.schemas import STREAMED_ENTITIES, Entity
from tillworks.session import materialize
from tillworks.sources.record_log import is_entity_record, parse_log_without_schema

# Upper bounds in seconds: the warehouse's write interval, a stream's run time, the log's retention.
LAG_BUCKETS = {"within_300s": 300, "within_840s": 840, "within_24h": 24 * 3600}


def profile_field_drift(log: DataFrame) -> DataFrame:
    """Count the occurrences of every top-level payload field per entity, including undeclared fields."""
    field_stats = materialize(
        parse_log_without_schema(log)
        .filter(is_entity_record(STREAMED_ENTITIES))
        .select(
            "record_type", "arrived_at", explode("sent").alias("field_name", "value")
        )
        .groupBy("record_type", "field_name")
        .agg(
            count("*").alias("records"),
            count_if(col("value").isNull()).alias("null_records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    # Every record has a record_type field, so its count is the entity's total. Only seven rows are broadcast.
    is_record_type_field = col("field_name") == "record_type"
    totals = field_stats.filter(is_record_type_field).select(
        "record_type", col("records").alias("all_records")
    )
    declared_fields = case_by_value(
        "record_type",
        {
            entity.name: string_array_literal(entity.field_names)
            for entity in STREAMED_ENTITIES
        },
    )
    return (
        field_stats.filter(~is_record_type_field)
        .join(broadcast(totals), "record_type")
        .select(
            "record_type",
            "field_name",
            array_contains(declared_fields, col("field_name")).alias("is_declared"),
            "records",
            "null_records",
            (col("all_records") - col("records")).alias("absent_records"),
            "first_seen",
            "last_seen",
        )
    )


def profile_partition_load(log: DataFrame) -> DataFrame:
    """Return total and peak per-minute record and byte counts, and the largest payload size, per partition key."""
    payload_size = coalesce(octet_length("payload"), lit(0))
    minute_stats = log.groupBy("partition_key", time_bucket("arrived_at", 60)).agg(
        count("*").alias("records"),
        F.sum(payload_size).alias("bytes"),
        F.max(payload_size).alias("largest"),
    )
    return minute_stats.groupBy("partition_key").agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("records").alias("peak_records_per_minute"),
        F.max("bytes").alias("peak_bytes_per_minute"),
        F.max("largest").alias("largest_payload_bytes"),
    )


def get_log_tail(log: DataFrame, limit: int) -> DataFrame:
    """Return the last `limit` rows for each partition key. Payloads that are not valid UTF-8 are hex-encoded."""
    payload_text = coalesce(
        try_validate_utf8(col("payload").cast("string")), F.hex("payload")
    )
    latest_records = get_top_n_per_group(
        log, ["partition_key"], [desc("seq_no")], limit
    )
    return latest_records.select(
        "partition_key",
        "rank_no",
        "seq_no",
        "arrived_at",
        payload_text.alias("payload_text"),
    )


def count_duplicates(landed: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count replayed rows, records resent unchanged, and ids with multiple versions per table.

    Sequence numbers and contents are counted separately so the wide content columns are shuffled only once.
    """
    records = union_all(
        _to_generic_columns(df, entity) for entity, df in landed.items()
    )
    count_col = col("count")
    seq_no_counts = records.groupBy("table_name", "seq_no").count()
    seq_no_stats = seq_no_counts.groupBy("table_name").agg(
        F.sum(count_col).alias("rows"), count("*").alias("records")
    )
    version_counts = (
        records.drop("seq_no").distinct().groupBy("table_name", "id").count()
    )
    content_stats = version_counts.groupBy("table_name").agg(
        F.sum(count_col).alias("contents"),
        count("id").alias("ids"),
        count(when(count_col > 1, col("id"))).alias("changed_ids"),
    )
    all_tables = create_literal_df(
        records.sparkSession,
        {"table_name": "string"},
        [[entity.table] for entity in landed],
    )
    return (
        union_all([seq_no_stats, content_stats, all_tables])
        .groupBy("table_name")
        .agg(
            sum_counts("rows").alias("total_rows"),
            (sum_counts("rows") - sum_counts("records")).alias("replayed_rows"),
            (sum_counts("records") - sum_counts("contents")).alias("resent_records"),
            sum_counts("ids").alias("distinct_ids"),
            sum_counts("changed_ids").alias("changed_ids"),
        )
    )


def _to_generic_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Alias the content columns by type and ordinal, so that the union of all entities stays narrow."""
    type_counts, content_exprs = Counter(), []
    for field in entity.fields[1:]:
        type_counts[field.landed_type] += 1
        content_exprs.append(
            f"{field.column} AS {field.landed_type}_{type_counts[field.landed_type]}"
        )
    return df.selectExpr(
        f"'{entity.table}' AS table_name",
        "seq_no",
        f"{entity.id.column} AS id",
        *content_exprs,
    )


def profile_arrival_lag(
    orders: DataFrame, child_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Count each table's records by arrival lag bucket, measured from the first record of their order."""
    first_arrivals = orders.groupBy("order_id").agg(
        F.min("arrived_at").alias("started_at")
    )
    records = union_all(
        df.select(
            lit(entity.table).alias("table_name"), "seq_no", "order_id", "arrived_at"
        )
        for entity, df in child_tables.items()
    ).distinct()
    lag_micros = unix_micros("arrived_at") - unix_micros("started_at")
    buckets = {"no_order": lag_micros.isNull(), "before_order": lag_micros < 0}
    buckets |= {
        name: lag_micros <= seconds * 1_000_000 for name, seconds in LAG_BUCKETS.items()
    }
    counts = (
        skew_safe_join(records, first_arrivals, "order_id")
        .groupBy(
            "table_name",
            first_matching_label(buckets, otherwise="later").alias("lag_band"),
        )
        .agg(count("*").alias("records"))
    )
    return counts.withColumn(
        "share",
        safe_divide("records", F.sum("records").over(Window.partitionBy("table_name"))),
    )
