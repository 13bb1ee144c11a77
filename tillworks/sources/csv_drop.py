"""Read a daily CSV drop as raw lines for the feed and export jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    first,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    struct,
    substring_index,
)

from tillworks.folders import HadoopPath
from tillworks.functions.csv_text import string_array_literal
from tillworks.operators.frames import create_empty_df
from tillworks.operators.joins import SizeStats, skew_safe_join
from tillworks.schemas import CSV_LINES, EXPORT_ENTITIES, FEED_ENTITIES
from tillworks.session import materialize

logger = logging.getLogger(__name__)

_ENTITY_NAMES = [entity.name for entity in (*FEED_ENTITIES, *EXPORT_ENTITIES)]
_FILES_PER_DAY = 20
_LINES_PER_FILE = 10**12
_BYTE_ORDER_MARK = "\ufeff"


def read_csv_drop(spark: SparkSession, drop_dir: str, drop_date: dt.date) -> DataFrame:
    """Return one row per data line of the `<entity>.csv` files in `drop_dir`, skipping missing files.

    `line_id` encodes the date, entity and line number. It increases over time and is deterministic
    across reads of the same drop, which lets jobs detect retries. Large files are read in parallel
    blocks, and line numbers are computed from just one summary row per block.
    """
    csv_files = HadoopPath(spark, drop_dir).find("*.csv")
    paths = []
    for name in _ENTITY_NAMES:
        if f"{name}.csv" in csv_files:
            paths.append(f"{drop_dir}/{name}.csv")
        else:
            logger.info("%s holds no %s.csv", drop_dir, name)
    if not paths:
        return create_empty_df(spark, CSV_LINES.columns)

    block_key = struct(
        substring_index("_metadata.file_name", ".", 1).alias("entity"),
        col("_metadata.file_block_start").alias("start"),
    )
    raw_lines = materialize(
        spark.read.text(paths).select(
            block_key.alias("block"),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("line_text"),
        )
    )
    block_offsets = materialize(_compute_block_offsets(raw_lines))
    numbered_df = skew_safe_join(
        raw_lines, block_offsets, "block", size=SizeStats(block_offsets)
    )
    numbered_df = numbered_df.withColumn(
        "line_no", col("counter") + col("shift")
    ).filter(col("line_no") > 0)

    epoch_day = (drop_date - dt.date(1970, 1, 1)).days
    file_id = epoch_day * _FILES_PER_DAY + array_position(
        string_array_literal(_ENTITY_NAMES), col("block.entity")
    )
    return numbered_df.select(
        (file_id * _LINES_PER_FILE + col("line_no")).alias("line_id"),
        "block.entity",
        lit(drop_date).alias("drop_date"),
        "header_text",
        "line_text",
    )


def _compute_block_offsets(raw_lines: DataFrame) -> DataFrame:
    """Return each block's file header and the offset (`shift`) that converts row counters to line numbers."""
    block_stats = raw_lines.groupBy("block").agg(
        count("*").alias("lines"),
        F.min("counter").alias("first_counter"),
        min_by("line_text", "counter").alias("first_line"),
    )
    file_window = Window.partitionBy("block.entity").orderBy("block.start")
    return block_stats.select(
        "block",
        (F.sum("lines").over(file_window) - col("lines") - col("first_counter")).alias(
            "shift"
        ),
        ltrim(first("first_line").over(file_window), lit(_BYTE_ORDER_MARK)).alias(
            "header_text"
        ),
    )
