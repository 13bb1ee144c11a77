"""Queries that run each operator on a full table from a data directory and summarize the result in a few columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tillworks.llm import (
    approximate_search,
    bpe,
    exact_search,
    language_id,
    mixing,
    near_dedup,
    pii,
    substring_dedup,
    token_files,
)
from tillworks.llm.chunks import read_tokenizer
from tillworks.operators.frames import ensure_parallelism
from tillworks.session import new_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product, with components quantized to steps of 1/64."""
    quantized = transform(
        "embedding", lambda value: _floor_if_finite(value.cast("double") * 64)
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    matches_df = exact_search.search_top_k_inner_product(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )
    return matches_df.withColumn("score", col("score").try_cast("long"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    documents = _read_documents(spark, data_dir)
    deduplicated_df = substring_dedup.remove_passages(
        documents, substring_dedup.find_duplicate_passages(documents)
    )
    source_doc_ids = sort_array(array_distinct("passages.source_doc_id")).alias(
        "source_doc_ids"
    )
    shares_passage = (col("removed_words") + col("times_repeated") > 0).alias(
        "shares_passage"
    )
    return deduplicated_df.select(
        "doc_id",
        shares_passage,
        "removed_words",
        "times_repeated",
        source_doc_ids,
        "passages",
        "text",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents. The rest are flagged `held_out`."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.fit_language_profiles(
        _read_documents(spark, data_dir, "lang").filter(~held_out)
    )
    predictions_df = language_id.predict_language(
        _read_documents(spark, data_dir), profiles
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return its five approximate nearest neighbours by cosine similarity, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = approximate_search.build_index(vectors)
    return approximate_search.search_top_k_cosine(
        vectors.filter(col("vec_id") % 50 == 0), index, k=5
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of the PII pattern matches per document, plus all spans including tagger predictions."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = _read_documents(spark, data_dir)
    detected_df = pii.detect_pii(
        documents, pii.train_pii_tagger(pii.generate_weak_labels(documents))
    )
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)
    return detected_df.select(
        "doc_id",
        *map(count_matches, pii.PII_TYPES),
        sha2(serialize_spans(pattern_matches), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with word-bigram Jaccard similarity of at least 0.8."""
    return near_dedup.find_near_duplicate_groups(
        _read_documents(spark, data_dir), near_dedup.SimilarityConfig(2, 0.8)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, given source weights 3, 1, 2, ..., a 150% budget and at most two passes."""
    sizes_df = mixing.measure(_read_documents(spark, data_dir, "source"))
    plan = mixing.plan_mix(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_PASSES,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(sizes_df, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tokenized documents to a new scratch directory, then read back each document's position and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return token_files.read_token_checksums(spark, output_dir)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    encoded_df = bpe.encode(
        _read_documents(spark, data_dir),
        read_tokenizer(TOKENIZER_FILE),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        ),
        "doc_id",
    )


def _floor_if_finite(value: Column) -> Column:
    """Round down, preserving NaN and infinity, which Spark's `floor` would convert to finite numbers."""
    return when(F.abs(value) < 2.0**53, floor(value)).otherwise(value)
