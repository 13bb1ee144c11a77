"""Detect field-level changes between consecutive versions of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tillworks.operators.ordered import last_before, with_running_aggregates
from tillworks.schemas import Entity


def find_corrections(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return the versions that differ from their predecessor, with the `changed_fields` and `previous` values.

    First versions, unchanged resends and duplicate rows are excluded.
    """
    id_column, *content_columns = entity.columns
    deduplicated = versions.filter(col(id_column).isNotNull()).distinct()
    with_previous = with_running_aggregates(
        deduplicated,
        [id_column],
        ["seq_no"],
        previous=last_before(struct(*content_columns)),
    )
    changed_fields = [
        when(~col(name).eqNullSafe(col("previous")[name]), name)
        for name in content_columns
    ]
    diffs = with_previous.filter(col("previous").isNotNull()).withColumn(
        "changed_fields", concat_ws(",", *changed_fields)
    )
    return diffs.filter(col("changed_fields") != "")
