"""Run job steps in isolation so that one failure neither masks nor blocks the others."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# A step returns False when it has nothing to do, which marks it as skipped.
Step = Callable[[], object]


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed step and the delay between attempts."""

    times: int = 0
    delay_seconds: float = 0.0


NO_RETRY = RetryPolicy()


@dataclass(frozen=True)
class StepResult:
    """The result of running a step."""

    step: str
    status: Literal["done", "skipped", "failed"]
    attempts: int
    seconds: float
    error: Exception | None = None


class StepsFailed(RuntimeError):
    """Raised when one or more steps fail. `outcomes` holds all results, including successful ones."""

    def __init__(self, results: list[StepResult]):
        self.outcomes = results
        super().__init__(
            "; ".join(
                f"{result.step} failed: {result.error}"
                for result in results
                if result.error
            )
        )


def run_step(name: str, step: Step, retry: RetryPolicy = NO_RETRY) -> StepResult:
    """Run a step under the retry policy, capturing any failure in the result instead of raising it."""
    start_time = time.monotonic()
    for attempt in range(1, retry.times + 2):
        if attempt > 1:
            time.sleep(retry.delay_seconds)
        try:
            status, error = "skipped" if step() is False else "done", None
            break
        except Exception as exc:
            logger.exception("%s: attempt %d failed", name, attempt)
            status, error = "failed", exc
    result = StepResult(name, status, attempt, time.monotonic() - start_time, error)
    logger.info("%s: %s after %.1f s", name, status, result.seconds)
    return result


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Step], retry: RetryPolicy = NO_RETRY
) -> list[StepResult]:
    """Submit independent steps to Spark concurrently and wait for all of them."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), name, step, retry)
            for name, step in steps.items()
        ]
        return [future.result() for future in futures]


def raise_on_failure(results: Iterable[StepResult]) -> list[StepResult]:
    """Raise `StepsFailed` if any step failed; otherwise return the results."""
    results = list(results)
    for result in results:
        if result.error:
            raise StepsFailed(results) from result.error
    return results


def run_all(
    spark: SparkSession, steps: Mapping[str, Step], retry: RetryPolicy = NO_RETRY
) -> list[StepResult]:
    """Run independent steps concurrently, raising on failure only after all have finished."""
    return raise_on_failure(run_concurrently(spark, steps, retry))
