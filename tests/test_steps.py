"""Test step retries, failure isolation and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import InjectedFailure, crash
from tillworks.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_dir,
    get_shared_dir,
)
from tillworks.steps import RetryPolicy, StepsFailed, run_all, run_step


def test_run_step_retries_until_success():
    attempts = iter([crash, crash, lambda: None])

    outcome = run_step("flaky", lambda: next(attempts)(), RetryPolicy(times=5))

    assert (outcome.status, outcome.attempts, outcome.error) == ("done", 3, None)


def test_run_all_raises_only_after_all_steps_have_run(spark):
    with pytest.raises(StepsFailed) as exc_info:
        run_all(spark, {"broken": crash, "idle": lambda: False, "busy": lambda: True})

    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "failed",
        "skipped",
        "done",
    ]
    assert isinstance(exc_info.value.__cause__, InjectedFailure)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))

    materialized_df = materialize(spark.range(3))

    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert Path(urlparse(new_scratch_dir(spark, "trial")).path).is_relative_to(
        checkpoint_dir
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
