"""Tests for batch slicing, materialization, key collisions and connected components."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import create_text_df
from tests.support import assert_rows_equal, create_df
from tillworks.llm.collisions import find_key_collisions
from tillworks.llm.components import EDGES_PER_TASK, find_connected_components
from tillworks.llm.tasks import map_sorted_groups, map_slices, materialize
from tillworks.session import get_shared_dir


def test_only_single_row_slices_exceed_byte_limit(spark):
    documents_df = create_text_df(
        spark, ["x" * length for length in [*range(200), 9000]]
    )

    slices = map_slices(
        documents_df,
        lambda batch: [[batch.num_rows], [batch.nbytes]],
        "n long, bytes long",
        1000,
    ).collect()

    assert sum(row.n for row in slices) == 201
    assert all(row.bytes <= 1000 or row.n == 1 for row in slices)


def test_materialize_writes_to_shared_storage_and_preserves_config(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )

    materialized_df = materialize(spark.range(10).repartition(2))

    assert materialized_df.count() == 10
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_key_groups_are_never_split_across_batches(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id < 25000, 2000, id % 5000) AS key"
    )

    def count_by_key(batch):
        return np.unique(batch["key"].to_numpy(), return_counts=True)

    actual = map_sorted_groups(df, "key", count_by_key, "key long, size long").collect()

    assert sorted(map(tuple, actual)) == [
        (key, 7 + 25_000 * (key == 2000)) for key in range(5000)
    ]


def test_finds_all_collisions_and_spreads_hot_key_across_partitions(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN id % 15000 ELSE id END"
    )
    df = spark.range(30_000, numPartitions=4).selectExpr(
        f"xxhash64({key_expr}) AS key", "id AS doc_id"
    )
    record_dtype = np.dtype([("key", "<i8"), ("doc_id", "<i8")])

    collisions = find_key_collisions(
        df,
        lambda batch: [column.to_numpy() for column in batch.columns],
        record_dtype,
        expected=30_000,
    )

    collisions = collisions.withColumn("task", spark_partition_id()).toArrow()
    assert sorted(collisions["doc_id"].to_pylist()) == [
        doc_id for doc_id in range(30_000) if doc_id % 3 == 0 or doc_id % 100 == 1
    ]
    assert np.bincount(collisions["task"].to_numpy()).max() < 0.3 * collisions.num_rows


@pytest.mark.parametrize("links_per_task", [60, EDGES_PER_TASK])
def test_finds_connected_components_of_chains_stars_and_cliques(spark, links_per_task):
    nodes = random.Random(1).sample(range(-(2**62), 2**62, 7), 330)
    sorted_chain = range(300)
    shuffled_chain = nodes[:150]
    star = nodes[150:310]
    clique = nodes[310:]
    edges = [
        *pairwise(sorted_chain),
        *pairwise(shuffled_chain),
        *[(leaf, star[0]) for leaf in star],
        *combinations(clique, 2),
    ]

    result_df = find_connected_components(
        create_df(spark, "node long, neighbour long", [*edges, (999, 999)]),
        links_per_task,
    )

    assert_rows_equal(
        result_df,
        [
            (node, min(component))
            for component in (sorted_chain, shuffled_chain, star, clique)
            for node in component
        ],
    )
