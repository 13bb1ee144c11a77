"""Mix sources to target weights using hash thresholds, without sorting any documents.

Every document gets a deterministic hash of its id. A source contributes as many full passes as fit in its
target, and fills the remainder with the documents whose hash is below a threshold. The threshold comes from
a histogram of sizes over the leading hash bits; only the bucket in which the budget runs out is refined
using the next bits. All budgets use the same hashes, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm.tasks import materialize
from tillworks.llm.words import WORD_PATTERN
from tillworks.operators.frames import global_aggregate
from tillworks.operators.joins import SizeStats, join_null_safe
from tillworks.operators.ordered import sum_before, with_running_aggregates

_HASH_BITS = 60


def measure(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` for each row, so the texts are read only once.

    The size defaults to the word count of `text`. Null and negative sizes become 0.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    return materialize(
        documents.select(
            "doc_id", "source", greatest(size, lit(0)).cast("long").alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordered by source name with nulls last."""
    sources = sizes.select("source").distinct()
    numbered = with_running_aggregates(
        sources, [], [col("source").isNull(), col("source")], place=sum_before(lit(1))
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return numbered.select(
        "source", weights[(col("place") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: float,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute `source_size`, `target`, full `passes` and the hash `threshold` for `seed`, per `source` and `budget`.

    Each budget is split across sources by weight. Targets are capped at `max_passes` times the source size, and
    the excess is redistributed to the other sources. Each source misses its target by at most half a document.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. Rows in a
    source that share an id, including null, all count toward its size and are sampled together as one document.
    Empty input gives an empty plan.

    Args:
        sizes: the result of `measure`.
        weights: rows of `source` and `weight`. Weights for duplicate sources are summed.
        budgets: sizes of the mixes, as multiples of the total corpus size.
        bucket_bits: number of hash bits resolved by each histogram.
    """
    hashed_docs = sizes.filter(col("size") > 0).select(
        "source", "size", _sampling_hash(col("doc_id"), lit(seed)).alias("draw")
    )
    target = col("target")
    source_size = col("source_size")
    passes = coalesce(floor(try_divide(target, source_size)), lit(0))
    plan = materialize(
        _targets(sizes, weights, budgets, max_passes).withColumns(
            {
                "passes": passes,
                "threshold": lit(0).cast("long"),
                "wanted": target - passes * source_size,
            }
        )
    )
    unresolved_bits = _HASH_BITS
    while (pending_stats := SizeStats(plan.filter(col("wanted") > 0))).rows:
        bucket_shift = max(unresolved_bits - bucket_bits, 0)
        plan = materialize(
            plan.filter(col("wanted") <= 0).unionByName(
                _refine_thresholds(
                    plan, pending_stats, hashed_docs, unresolved_bits, bucket_shift
                )
            )
        )
        unresolved_bits = bucket_shift
    return plan.drop("wanted").withColumn("seed", lit(seed))


def with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row once per `budget` in the plan, with `source_size`, `target` and its `copies` in that mix.

    Requires `doc_id` and `source`. Existing columns with the four new names are replaced; all others are kept.
    """
    plan_columns = ("budget", "source_size", "target")
    joined, copies = _join_plan(df.drop(*plan_columns, "copies"), plan)
    return joined.select(
        "row.*", *[f"plan.{name}" for name in plan_columns], copies.alias("copies")
    )


def sample_mix(documents: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the mix for one budget, with each row unchanged and repeated by its copy count."""
    joined, copies = _join_plan(documents, plan.filter(col("budget") == budget))
    return joined.select(inline(array_repeat(struct("row.*"), copies)))


def _sampling_hash(doc_id: Column, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, doc_id), 64 - _HASH_BITS)


def _join_plan(df: DataFrame, plan: DataFrame) -> tuple[DataFrame, Column]:
    plan = broadcast(plan) if SizeStats(plan).is_small else plan
    joined = df.alias("row").join(
        plan.alias("plan"), col("row.source").eqNullSafe(col("plan.source"))
    )
    has_extra_copy = _sampling_hash(col("row.doc_id"), col("plan.seed")) < col(
        "plan.threshold"
    )
    return joined, (col("plan.passes") + has_extra_copy.cast("int")).cast("int")


def _targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Allocate targets by water-filling: each source gets `level * weight`, capped at its capacity.

    Sources saturate in order of capacity / weight. Assuming all sources before a given one are saturated yields a
    lower bound on the level that is exact for the first unsaturated source, so the maximum is the true level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = col("weight")
    capacity = when(col("weight") > 0, col("source_size") * float(max_passes))
    sources = materialize(
        with_running_aggregates(
            join_null_safe(totals, source_weights, ["source"], "left"),
            [],
            [capacity / weight, col("source")],
            room_before=sum_before(capacity),
            weight_before=sum_before(weight),
        )
    )
    total_size = global_aggregate(sources, F.sum("source_size"))
    total_weight = global_aggregate(sources, F.sum("weight"))
    mixes = sources.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    candidate_level = try_divide(
        col("budget") * total_size - col("room_before"),
        total_weight - col("weight_before"),
    )
    levels = (
        mixes.select("budget", candidate_level.alias("level"))
        .groupBy("budget")
        .agg(F.max("level").alias("level"))
    )
    target = coalesce(least(capacity, col("level") * weight), lit(0.0))
    return mixes.join(broadcast(levels), "budget").select(
        "source", "budget", "source_size", target.alias("target")
    )


def _refine_thresholds(
    plan: DataFrame,
    pending_stats: SizeStats,
    hashed_docs: DataFrame,
    unresolved_bits: int,
    bucket_shift: int,
) -> DataFrame:
    """Advance each pending threshold past the sub-buckets that fit entirely within the remaining target.

    A boundary bucket with one distinct hash cannot be split further. It is included if that is at least
    as close to the target as excluding it.
    """
    remaining = col("wanted")
    size = col("size")
    size_before = col("before")
    boundaries = plan.filter(remaining > 0).withColumn(
        "prefix", shiftright("threshold", unresolved_bits)
    )
    boundary_docs = join_null_safe(
        hashed_docs.withColumn("prefix", shiftright("draw", unresolved_bits)),
        broadcast(boundaries) if pending_stats.is_small else boundaries,
        ["source", "prefix"],
        "inner",
    )
    histogram = boundary_docs.groupBy(
        *plan.columns, shiftright("draw", bucket_shift).alias("bucket")
    ).agg(F.sum("size").alias("size"), (F.min("draw") == F.max("draw")).alias("single"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    boundary = histogram.withColumn("before", cumulative_size - size).filter(
        (size_before < remaining) & (remaining <= size_before + size)
    )
    include_bucket = col("single") & (2 * (remaining - size_before) >= size)
    return boundary.withColumns(
        {
            "threshold": shiftleft(
                col("bucket") + include_bucket.cast("long"), bucket_shift
            ),
            "wanted": when(col("single"), 0.0).otherwise(remaining - size_before),
        }
    ).select(*plan.columns)
