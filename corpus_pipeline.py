"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
return `DOCUMENT_COLUMNS`; extra columns are dropped regardless of name. Empty input produces empty
output, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillworks.llm import bpe, language_id, mixing, near_dedup, pii
from tillworks.llm.chunks import read_tokenizer
from tillworks.llm.queries import (
    MAX_PASSES,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_table,
)
from tillworks.llm.tasks import materialize
from tillworks.operators.frames import ensure_parallelism
from tillworks.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in the corpus and set `lang` to the predicted language.

    Language profiles are fitted on all rows that have a `lang`. Null texts and texts without letters are dropped.
    If no profile can be fitted, all other rows pass through unchanged. Duplicate rows get the same result.
    """
    docs = ensure_parallelism(docs.select(DOCUMENT_COLUMNS), "doc_id")
    profiles = language_id.fit_language_profiles(docs)
    if not profiles.names:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = language_id.predict_language(docs, profiles).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", col("lang_pred")).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest ID per group.

    Rows with a null ID or no words are kept. Rows that share an ID are kept or dropped together.
    """
    return near_dedup.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Keeps all rows, including null texts."""
    redacted_df = pii.redact(
        docs.select(DOCUMENT_COLUMNS),
        pii.train_pii_tagger(pii.generate_weak_labels(docs)),
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words. Copies keep their ID."""
    sizes_df = mixing.measure(docs)
    plan = mixing.plan_mix(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_PASSES,
    )
    return mixing.sample_mix(docs.select(DOCUMENT_COLUMNS), plan, MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `lang`, `source`, `n_tokens`, `ids` and the decoded text's SHA-256.

    Null or empty text produces an empty `ids` array, which decodes to an empty string.
    """
    texts_df = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode(
        texts_df, read_tokenizer(TOKENIZER_FILE), with_decoded=True
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
