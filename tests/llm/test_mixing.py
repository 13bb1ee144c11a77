"""Test mix targets against iterative budget redistribution, and sampling thresholds against a sort by hash."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import collect_by_doc_id, read_sample_rows, words_of
from tests.support import assert_rows_equal, get_executed_plan, create_df
from tillworks.llm import queries
from tillworks.llm.mixing import (
    assign_cyclic_weights,
    measure,
    plan_mix,
    sample_mix,
    with_copy_counts,
)

TEXTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict[str | None, int], budget: float
) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped: dict[str | None, float] = {}
    while True:
        remaining_budget, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_budget_selects_closest_hash_prefix_and_includes_smaller_budgets(spark):
    rng = random.Random(1)
    budgets = [0.2, 0.9, 1.5, 2.5]
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "￿", None], [40, 1, 3, 9, 20, 5, 9], k=2000
    )
    rows = [
        (doc_id, source, rng.randint(0, 300)) for doc_id, source in enumerate(sources)
    ]
    sizes_df = measure(
        create_df(spark, "doc_id long, source string, tokens long", rows), col("tokens")
    )
    plan = plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df, [3, 1, 2]),
        budgets,
        max_passes=2,
        seed=7,
        bucket_bits=4,
    )
    source_sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in set(sources)
    }

    actual = (
        with_copy_counts(sizes_df, plan)
        .orderBy(shiftrightunsigned(xxhash64(lit(7), "doc_id"), 1))
        .collect()
    )

    for budget in budgets:
        for source, target in compute_expected_targets(source_sizes, budget).items():
            source_rows = [
                row for row in actual if (row.source, row.budget) == (source, budget)
            ]
            prefix_sums = [0, *accumulate(row.size for row in source_rows * 2)]
            assert (source_rows[0].target, source_rows[0].source_size) == (
                pytest.approx(target),
                source_sizes[source],
            )
            abs_error = abs(sum(row.size * row.copies for row in source_rows) - target)
            assert abs_error == pytest.approx(
                min(abs(total - target) for total in prefix_sums)
            )
    copies_by_budget = [
        [row.copies for row in actual if row.budget == budget] for budget in budgets
    ]
    assert all(
        list(doc_copies) == sorted(doc_copies) and doc_copies[-1] == 2
        for doc_copies in zip(*copies_by_budget)
    )


def test_edge_case_rows_are_sampled_unchanged_without_sorting(spark):
    upsampled_rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "word " * 200_000),
        (2, "a", None),
        (3, None, " x\ty\n"),
    ]
    excluded_rows = [(4, "empty", ""), (5, "unweighted", "x"), (6, "zero", "x")]
    docs = create_df(spark, TEXTS_SCHEMA, upsampled_rows + excluded_rows).selectExpr(
        "*", "'s' AS size", "'t' AS threshold", "'r' AS row"
    )
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("a", 1.0),
            ("a", 1.0),
            (None, 1.0),
            ("empty", 5.0),
            ("zero", 0.0),
            ("b", None),
        ],
    )

    mix_df = sample_mix(docs, plan_mix(measure(docs), weights_df, [3], max_passes=2), 3)

    assert_rows_equal(mix_df, [(*row, "s", "t", "r") for row in upsampled_rows * 2])
    assert mix_df.columns == docs.columns and "Sort" not in get_executed_plan(mix_df)


def test_rows_with_same_id_are_sampled_together(spark):
    sizes_df = measure(create_df(spark, TEXTS_SCHEMA, [(1, "a", "x y")] * 4))

    plan = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), [0.3, 0.7], max_passes=1
    )

    assert_rows_equal(
        with_copy_counts(sizes_df, plan).select("budget", "copies"),
        [(0.3, 0), (0.7, 1)] * 4,
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, TEXTS_SCHEMA, [])
    sizes_df = measure(docs)

    assert (
        sample_mix(
            docs,
            plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]), [1], max_passes=1),
            1,
        ).count()
        == 0
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_shop):
    doc_rows = read_sample_rows(sample_shop, "documents")
    source_sizes = Counter()
    for row in doc_rows:
        source_sizes[row["source"]] += len(words_of(row["text"]))

    actual = collect_by_doc_id(queries.source_mix(spark, sample_shop))

    assert all(
        actual[row["doc_id"]]["size"] == len(words_of(row["text"])) for row in doc_rows
    )
    assert all(
        row["taken"] in (0, row["size"], 2 * row["size"]) for row in actual.values()
    )
    for source, target in compute_expected_targets(source_sizes, 1.5).items():
        source_rows = [row for row in actual.values() if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
