"""Exact co-occurrence statistics for market basket analysis. All basket sizes use one code path, without truncation.

Items are encoded as integer IDs, each basket becomes a sorted array of distinct IDs, and identical baskets are
deduplicated with a weight. Frequent itemsets are mined level by level: each basket is projected onto every
frequent itemset it contains, keeping only the items that can extend that itemset, and identical suffixes are
deduplicated again. Counting runs in generated code with partial aggregation before any shuffle, but is quadratic
in array length, so long arrays are split into stripes across tasks. Neighbours are counted with 64-bit bitmap words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from tillworks.operators.frames import union_all
from tillworks.operators.joins import SizeStats, join_null_safe, skew_safe_join
from tillworks.operators.ordered import sum_before, with_running_aggregates
from tillworks.session import materialize, get_shuffle_partitions

STRIPE_SIZE = 64
_WORD_BITS = 64
_ITERATIONS_PER_CHECKPOINT = 2


class Baskets:
    """Co-occurrence statistics over distinct, non-null (`basket`, `item`) pairs."""

    def __init__(self, memberships: DataFrame):
        self.members = materialize(
            memberships.select("basket", "item").dropna().distinct()
        )

    @cached_property
    def supports(self) -> DataFrame:
        """Each `item` with its `support`, the number of baskets that contain it."""
        return self._items.drop("number")

    def frequent_sets(self, min_support: int, sizes: Sequence[int]) -> DataFrame:
        """Return itemsets (sorted `items`, `support`) of the given `sizes` (>= 2) in at least `min_support` baskets."""
        suffixes, levels = self.merged(min_support), []
        for size in range(2, max(sizes) + 1):
            *prefix_columns, last_column = item_columns = [
                f"number_{index}" for index in range(size)
            ]
            suffixes = materialize(
                suffixes.withColumn("remainder", monotonically_increasing_id())
            )
            remaining_items = F.slice("numbers", col("place") + 1, F.size("numbers"))
            candidates = (
                _explode_item_lists(suffixes, prefix_columns[-1])
                .withColumn(last_column, explode(remaining_items))
                .drop("numbers")
            )
            frequent = candidates.groupBy(*item_columns).agg(
                F.sum("weight").alias("support")
            )
            frequent = frequent.filter(col("support") >= min_support)
            if size < max(sizes):
                frequent = materialize(frequent)
                frequent_lookup = (
                    broadcast(frequent)
                    if SizeStats(frequent).is_small
                    else frequent.hint("merge")
                )
                frequent_candidates = join_null_safe(
                    candidates, frequent_lookup, item_columns, "left_semi"
                )
                suffixes = _merge_item_lists(
                    frequent_candidates, "remainder", prefix_columns, last_column
                )
            if size in sizes:
                levels.append(self._named(frequent, item_columns))
        return union_all(levels)

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct items that co-occur with each `item`, omitting items that have none."""
        counts = (
            _explode_item_lists(
                self.merged().withColumn("words", _to_bitmap(col("numbers"))), "number"
            )
            .select("number", inline("words"))
            .groupBy("number", "word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("number")
            .agg((F.sum(bit_count("bits")) - 1).alias("neighbour_count"))
        )
        return counts.join(self._items, "number").select("item", "neighbour_count")

    def merged(self, min_support: int = 1) -> DataFrame:
        """Deduplicate baskets into arrays of item IDs (`numbers`), with the basket count as `weight`.

        Items below `min_support` are dropped first, then baskets with fewer than two items left.
        """
        frequent_items = self._items.filter(col("support") >= min_support)
        encoded = skew_safe_join(
            self.members, frequent_items, "item", "inner", self._item_size
        )
        return _merge_item_lists(
            encoded.withColumn("weight", lit(1)), "basket", [], "number"
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute PageRank (`item`, `strength`, `score`) with edges weighted by the number of shared baskets.

        Scores propagate from items to baskets and back, so item-to-item edges are never built and each
        iteration is linear in the number of memberships. This also returns an item's own contribution
        to it, which is cancelled by one synthetic basket per item with a negative return weight.
        """
        unique_id = monotonically_increasing_id()
        baskets = materialize(
            _compute_basket_sizes(self.members).withColumn("via", unique_id)
        )
        memberships = skew_safe_join(self.members, baskets, "basket", "inner")
        nodes = memberships.groupBy("item").agg(
            F.sum(col("size") - 1).alias("strength"), count("*").alias("baskets")
        )
        nodes = materialize(nodes.withColumn("node", unique_id))

        out_weight = (1 / col("strength")).alias("sent")
        basket_links = skew_safe_join(memberships, nodes, "item").select(
            "node", "via", out_weight, lit(1).alias("returned")
        )
        correction_links = nodes.select(
            "node",
            (-1 - col("node")).alias("via"),
            out_weight,
            (-col("baskets")).alias("returned"),
        )
        links = materialize(basket_links.unionByName(correction_links))
        node_stats = SizeStats(nodes.select("node"))
        basket_stats = SizeStats(
            baskets.select("via").union(correction_links.select("via"))
        )

        uniform_score = 1 / max(node_stats.rows, 1)
        basket_score = F.sum(col("score") * col("sent")).alias("pooled")
        score = (
            (1 - damping) * uniform_score
            + damping * F.sum(col("pooled") * col("returned"))
        ).alias("score")
        scores = nodes.select("node", lit(uniform_score).alias("score"))
        for iteration in range(1, iterations + 1):
            basket_scores = (
                skew_safe_join(links, scores, "node", size=node_stats)
                .groupBy("via")
                .agg(basket_score)
            )
            scores = (
                skew_safe_join(links, basket_scores, "via", size=basket_stats)
                .groupBy("node")
                .agg(score)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
        return nodes.join(scores, "node").select("item", "strength", "score")

    @cached_property
    def _items(self) -> DataFrame:
        """Items with IDs assigned by ascending support, so common items extend itemsets but rarely start one."""
        supports = self.members.groupBy("item").agg(count("*").alias("support"))
        return materialize(
            with_running_aggregates(
                supports, [], ["support", "item"], number=sum_before(lit(1))
            )
        )

    @cached_property
    def _item_size(self) -> SizeStats:
        return SizeStats(self._items)

    def _named(self, itemsets: DataFrame, item_columns: Sequence[str]) -> DataFrame:
        for column in item_columns:
            item_lookup = self._items.selectExpr(
                f"number AS {column}", f"item AS item_{column}"
            )
            itemsets = skew_safe_join(
                itemsets, item_lookup, column, size=self._item_size
            )
        return itemsets.select(
            sort_array(array(*[f"item_{column}" for column in item_columns])).alias(
                "items"
            ),
            "support",
        )


def _compute_basket_sizes(memberships: DataFrame) -> DataFrame:
    """Return the `size` of each basket with at least two items."""
    return (
        memberships.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )


def _merge_item_lists(
    rows: DataFrame, group_column: str, prefix_columns: Sequence[str], number: str
) -> DataFrame:
    """Collect sorted item IDs per group and prefix, drop single-item arrays, and sum the weights of duplicates.

    Array length is bounded by the number of distinct items.
    """
    item_lists = rows.groupBy(group_column, "weight", *prefix_columns).agg(
        sort_array(collect_list(number)).alias("numbers")
    )
    return (
        item_lists.filter(F.size("numbers") > 1)
        .groupBy(*prefix_columns, "numbers")
        .agg(F.sum("weight").alias("weight"))
    )


def _explode_item_lists(item_lists: DataFrame, name: str) -> DataFrame:
    """Explode `numbers` with the 1-based position in `place`, repartitioning by stripe to spread the work."""
    stripes = item_lists.withColumn(
        "start", explode(sequence(lit(1), F.size("numbers"), lit(STRIPE_SIZE)))
    )
    repartitioned = stripes.repartition(
        get_shuffle_partitions(item_lists.sparkSession), *stripes.columns
    )
    exploded = repartitioned.select(
        "*",
        posexplode(F.slice("numbers", col("start"), STRIPE_SIZE)).alias("place", name),
    )
    return exploded.withColumn("place", col("start") + col("place"))


def _to_bitmap(numbers: Column) -> Column:
    """Encode sorted, distinct numbers as a sparse bitmap of (`word`, `bits`) structs.

    Because the input is sorted, each word only needs to scan the 64 elements starting at its first number.
    """

    def get_word_index(number: Column) -> Column:
        return floor(number / _WORD_BITS)

    def pack_word(start: Column) -> Column:
        word_index = get_word_index(get(numbers, start))
        word_numbers = F.filter(
            F.slice(numbers, start + 1, _WORD_BITS),
            lambda number: get_word_index(number) == word_index,
        )
        masks = transform(
            word_numbers,
            lambda number: call_function(
                "shiftleft", one, (number % _WORD_BITS).cast("int")
            ),
        )
        return struct(
            word_index.alias("word"),
            aggregate(masks, one - 1, lambda acc, mask: acc.bitwiseOR(mask)).alias(
                "bits"
            ),
        )

    one = lit(1).cast("long")
    indices = sequence(lit(0), F.size(numbers) - 1)
    word_starts = F.filter(
        indices,
        lambda i: ~get_word_index(get(numbers, i)).eqNullSafe(
            get_word_index(get(numbers, i - 1))
        ),
    )
    return transform(word_starts, pack_word)
