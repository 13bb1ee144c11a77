"""Test the generic operators against brute-force reference implementations on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, spark_partition_id, when

from tests.support import assert_rows_equal, get_executed_plan, create_df
from tillworks.operators import baskets, joins, ordered
from tillworks.operators.baskets import Baskets
from tillworks.operators.components import connected_components
from tillworks.operators.joins import KeySet, skew_safe_join, filter_new_rows
from tillworks.operators.ordered import (
    last_before,
    max_before,
    sum_before,
    sum_over_group,
    with_running_aggregates,
)
from tillworks.operators.ranges import expand_range
from tillworks.operators.ranking import get_latest_records, get_top_n


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "unsliced_rows", [0, ordered.UNSLICED_ROWS], ids=["sliced", "whole"]
)
def test_running_aggregates_match_brute_force(spark, monkeypatch, keys, unsliced_rows):
    monkeypatch.setattr(ordered, "UNSLICED_ROWS", unsliced_rows)
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, str(rng.randrange(90))]),
            rng.choice([None, 1, 2]),
            number,
            value,
        )
        for number in range(1500)
        for value in [rng.randrange(-9, 99) if rng.random() < 0.1 else None]
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        groups[row[0] if keys else None].append(row)
    expected = []
    for group_rows in groups.values():
        all_values = [row[3] for row in group_rows if row[3] is not None]
        preceding = []
        for row in group_rows:
            last = preceding[-1] if preceding else None
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    last,
                    sum(all_values) if all_values else None,
                )
            )
            preceding += [] if row[3] is None else [row[3]]

    value = col("value")
    aggregates = {
        "a": sum_before(value),
        "b": max_before(value),
        "c": last_before(value),
        "d": sum_over_group(value),
    }
    input_df = create_df(spark, "key string, stage int, number int, value int", rows)

    assert_rows_equal(
        with_running_aggregates(input_df, keys, ["stage", "number"], **aggregates),
        expected,
    )


def test_running_aggregates_distribute_hot_key_across_partitions(unaided):
    skewed_df = unaided.range(40_000).withColumn(
        "key", when(col("id") % 4 == 0, col("id")).otherwise(-1)
    )

    result_df = with_running_aggregates(
        skewed_df, ["key"], ["id"], earlier=sum_before(lit(1))
    )

    counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(col("earlier") >= 0).alias("rows")
    )
    assert max(partition.rows for partition in counts_df.collect()) < 40_000 / 3


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(2).sample([f"n{i}" for i in range(400)], 400)
    chain = nodes[:150]
    star = nodes[150:397]
    pair = nodes[397:399]
    isolated = nodes[399]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        pair,
        pair[::-1],
        (isolated, isolated),
        (isolated, None),
    ]

    labelled_nodes = connected_components(
        create_df(spark, "node string, neighbour string", edges)
    ).collect()

    nodes_by_component = defaultdict(list)
    for node, component in labelled_nodes:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


@pytest.fixture(scope="module")
def contents() -> dict[str, set[str]]:
    """Return items by basket ID: small baskets sharing a hot item, many larger ones, and two edge cases."""
    rng = random.Random(3)
    items = [str(i) for i in range(40)]
    small = [{"7", *rng.sample(items[:12], rng.randrange(4))} for _ in range(120)]
    large = [set(rng.sample(items, rng.randrange(6, 11))) for _ in range(70)]
    return {
        f"b{i}": basket
        for i, basket in enumerate([*small, *large, {*items, "rare"}, {"alone"}])
    }


@pytest.fixture
def filled(spark, contents, monkeypatch) -> Baskets:
    monkeypatch.setattr(baskets, "STRIPE_SIZE", 4)
    rows = [(basket, item) for basket, items in contents.items() for item in items]
    dirty_rows = [*rows[:30], (None, "7"), ("b0", None)]
    return Baskets(create_df(spark, "basket string, item string", rows + dirty_rows))


@pytest.mark.parametrize("orders", [5, 500])
def test_identical_bulk_orders_merge_into_one_weighted_basket(spark, orders):
    bulk = Baskets(
        spark.range(orders * 150).selectExpr("id DIV 150 AS basket", "id % 150 AS item")
    )

    assert_rows_equal(bulk.merged(), [(list(range(150)), orders)])
    assert_rows_equal(bulk.neighbour_counts(), [(item, 149) for item in range(150)])
    assert_rows_equal(
        bulk.frequent_sets(3, sizes=[2]),
        [(list(pair), orders) for pair in combinations(range(150), 2)],
    )


def test_frequent_itemsets_match_brute_force(filled, contents):
    counts = Counter(
        itemset
        for items in contents.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )

    expected = [
        (list(itemset), support) for itemset, support in counts.items() if support >= 3
    ]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    assert_rows_equal(filled.frequent_sets(3, sizes=[2, 3, 4]), expected)


def test_neighbour_counts_and_page_rank_match_explicit_graph(filled, contents):
    weights = defaultdict(Counter)
    for items in contents.values():
        for item, neighbour in permutations(items, 2):
            weights[item][neighbour] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        contribs = {
            item: scores[item] / edges.total() for item, edges in weights.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(contribs[neighbour] * weight for neighbour, weight in edges.items())
            for item, edges in weights.items()
        }

    assert_rows_equal(
        filled.neighbour_counts(),
        [(item, len(edges)) for item, edges in weights.items()],
    )
    assert_rows_equal(
        filled.page_rank(3, 0.85),
        [(item, edges.total(), scores[item]) for item, edges in weights.items()],
    )


def test_skew_safe_join_does_not_match_null_keys(spark):
    input_df = create_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, detail int", [("", 1), (None, 2)])

    assert_rows_equal(
        skew_safe_join(input_df, lookup_df, "key"), [("a", None), ("", 1), (None, None)]
    )
    assert_rows_equal(skew_safe_join(input_df, lookup_df, "key", "inner"), [("", 1)])
    assert_rows_equal(
        skew_safe_join(input_df, lookup_df, "key", "left_anti"), [("a",), (None,)]
    )


def test_skew_safe_join_allows_aqe_skew_split_with_aggregated_lookup(unaided):
    unaided.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    unaided.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = unaided.range(40_000).withColumn(
        "key", when(col("id") % 20 == 0, col("id")).otherwise(1)
    )
    lookup_df = (
        unaided.range(2_000).groupBy(nullif(col("id"), lit(0)).alias("key")).count()
    )

    assert "skew=true" in get_executed_plan(
        skew_safe_join(df, lookup_df, "key").agg(F.sum(col("count") + col("id")))
    )


@pytest.mark.parametrize(
    ("most_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_within_size_limit(
    unaided, monkeypatch, most_bytes, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", most_bytes)
    keys = KeySet(create_df(unaided, "key string", [("a",), ("a",), (None,), ("b",)]))

    matched_df = keys.pick_from(
        create_df(unaided, "key string", [("a",), (None,), ("c",)])
    )

    assert join in get_executed_plan(matched_df)
    assert_rows_equal(matched_df, [("a",), (None,)])


def test_filter_new_rows_excludes_existing_ids(spark):
    assert_rows_equal(
        filter_new_rows(spark.range(3, 8), spark.range(0, 20, 2), "id"),
        [(3,), (5,), (7,)],
    )


def test_get_latest_records_ranks_nulls_lowest_and_deduplicates(spark):
    rows = [("a", None, 9), ("a", 1, 2), ("a", 1, 2), ("a", 1, 1), (None, None, 3)]

    latest_df = get_latest_records(
        create_df(spark, "key string, time int, seq_no int", rows),
        ["key"],
        by=["time", "seq_no"],
    )

    assert_rows_equal(latest_df, [("a", 1, 2), (None, None, 3)])


def test_get_top_n_returns_ranked_rows(spark):
    votes_df = create_df(
        spark, "name string, votes int", [("9", 5), ("10", 5), ("z", 7), ("a", 1)]
    )

    assert_rows_equal(
        get_top_n(votes_df, [-col("votes"), "name"], 3),
        [(1, "z", 7), (2, "10", 5), (3, "9", 5)],
    )


def test_expand_range_spans_blocks_and_drops_empty_ranges(spark):
    ranges_df = create_df(
        spark, "first int, last int", [(-3, 2500), (4, 4), (5, 4), (None, 4)]
    )

    expanded_df = expand_range(ranges_df, "number", col("first"), col("last")).select(
        "number"
    )

    assert_rows_equal(expanded_df, zip([*range(-3, 2501), 4]))
