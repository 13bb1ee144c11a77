"""Run a stream through a micro-batch handler, either until it has caught up or for a fixed duration."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)

_MIN_WAIT_SECONDS = 0.01

# Takes a micro-batch and its label. A retried batch keeps the same label.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and maximum run time for a streaming query.

    If `trigger_seconds` is None, the query processes all available data and stops. If
    `max_run_seconds` is None, there is no time limit.
    """

    trigger_seconds: float | None = 30
    max_run_seconds: float | None = 840


AVAILABLE_NOW = Pace(trigger_seconds=None, max_run_seconds=None)


@dataclass(frozen=True)
class PeriodicTask:
    """A task that runs periodically alongside a stream without blocking its micro-batches."""

    work: Callable[[], object]
    every_seconds: float


def run_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint: str,
    schedule: Pace = AVAILABLE_NOW,
    output_mode: str = "append",
    chore: PeriodicTask | None = None,
) -> None:
    """Pass each micro-batch to `batch_handler`, blocking until `schedule` ends the run. Failures propagate.

    Handlers pass the batch label to their table writes for exactly-once semantics. The label
    identifies both the checkpoint and the batch, so batch IDs from different checkpoints do not
    collide. When the time limit is reached, the in-flight batch finishes before the query stops.
    """
    spark = stream_df.sparkSession
    aqe_enabled = spark.conf.get("spark.sql.adaptive.enabled")
    batch_lock = threading.Lock()
    stop_requested = threading.Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            if stop_requested.is_set():
                raise InterruptedError(f"batch {batch_id} is left to the next run")
            # Spark disables AQE for stateful streaming; restore the setting for the handler's joins.
            batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", aqe_enabled)
            batch_handler(
                batch_df,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
            )
        logger.info("%s: batch %d is done", checkpoint, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", str(checkpoint)
    )
    if schedule.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(schedule.trigger_seconds * 1000)} milliseconds"
        )
    query = writer.foreachBatch(process_batch).start()
    try:
        _await_termination(query, schedule.max_run_seconds, chore)
    finally:
        stop_requested.set()
        with batch_lock:
            logger.info("%s: stopping", checkpoint)
        query.stop()


def _await_termination(
    query: StreamingQuery, timeout_seconds: float | None, chore: PeriodicTask | None
) -> None:
    deadline = time.monotonic() + (
        math.inf if timeout_seconds is None else timeout_seconds
    )
    while chore and time.monotonic() + chore.every_seconds < deadline:
        if query.awaitTermination(chore.every_seconds):
            return
        chore.work()
    query.awaitTermination(
        None
        if timeout_seconds is None
        else max(deadline - time.monotonic(), _MIN_WAIT_SECONDS)
    )
