"""Binary storage for tokenized corpora. Token ids are encoded by frequency rank, so most take one byte.

A corpus is a directory of little-endian files:

    ranks.bin   the token ids as uint32, in descending order of corpus frequency
    *.tokens    blocks, each containing its document ids (int64), their token counts (uint32),
                and the ranks of all their tokens, encoded with `varbyte.pack`
    index/      Parquet, one row per block: `file`, `offset`, `bytes`, `crc32`, `documents`, `tokens`,
                `first_doc_id`, and `start` (the block's global token offset)

Each task attempt writes to unique file names. Spark commits the index last, and it lists only files
from successful attempts, so readers never see partial output from a lost executor.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from tillworks.folders import HadoopPath
from tillworks.llm import varbyte
from tillworks.llm.chunks import CachingChunkEncoder, BatchedChunkEncoder
from tillworks.llm.ragged import RaggedArray
from tillworks.llm.tasks import (
    Columns,
    select_texts_with_id,
    map_partitions,
    materialize,
)
from tillworks.operators.ordered import sum_before, with_running_aggregates
from tillworks.session import get_shuffle_partitions

BLOCK_BYTES = 3 << 20

_CACHE_BYTES = 48 << 20
_BLOCK_SCHEMA = "shard int, block int, first_doc_id long, documents int, tokens long"
_BLOCK_LOCATION_SCHEMA = "file string, offset long, bytes long, crc32 long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new `folder` in `doc_id` order.

    Other columns are ignored. Null and empty texts produce only `end_id`. Rows with a null `doc_id` are dropped.
    Rows with a duplicate `doc_id` are all written, ordered by text. Frequency ties are broken by ascending token id.
    Empty input produces a corpus with no blocks. Writes roughly one file per shuffle partition.

    Args:
        folder: output directory, accessible to both Spark and pyarrow from every executor. It must not exist yet.
        tokenizer: JSON definition for the `tokenizers` library. Its truncation and padding settings are ignored.
        block_bytes: approximate size of the input text per block. Readers load a whole block into memory.
    """
    spark = documents.sparkSession
    target = HadoopPath(spark, folder)
    if target.exists():
        raise FileExistsError(target.path)
    partitioned_df = select_texts_with_id(documents).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    )
    staged_df = materialize(
        _tokenize_into_blocks(
            partitioned_df.sortWithinPartitions("doc_id", "text"),
            tokenizer,
            end_id,
            block_bytes,
        )
    )

    # Safe to collect: there is at most one row per token id in the vocabulary.
    token_counts = (
        staged_df.select(inline("counts"))
        .groupBy("id")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    rank_to_id = (
        token_counts.sort_by([("seen", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )
    (target / "ranks.bin").write_bytes(rank_to_id.tobytes())

    blocks_df = _write_blocks(staged_df.drop("counts"), target.address, rank_to_id)
    index_df = with_running_aggregates(
        blocks_df, [], ["shard", "block"], start=sum_before(col("tokens"))
    )
    index_df.drop("shard", "block").write.parquet((target / "index").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, token `ids` and global token offset `start`. Fails on a corrupt block."""
    return _read(
        spark, folder, lambda token_ids: [token_ids.to_arrow()], "ids array<int>"
    )


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but return `n_tokens` and `ids_crc32` (CRC-32 of the uint32 ids) instead of `ids`."""

    def compute_checksums(token_ids: RaggedArray) -> Columns:
        return [
            token_ids.lengths,
            [zlib.crc32(doc_tokens.astype("<u4")) for doc_tokens in token_ids],
        ]

    return _read(spark, folder, compute_checksums, "n_tokens long, ids_crc32 long")


def _read(
    spark: SparkSession,
    folder: str,
    present: Callable[[RaggedArray], Columns],
    presented: str,
) -> DataFrame:
    source = HadoopPath(spark, folder)
    address = source.address

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _open_filesystem(address)
        with fs.open_input_file(f"{path}/ranks.bin") as file:
            rank_to_id = np.frombuffer(file.read(), "<u4")
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                block = file.read_at(entry["bytes"], entry["offset"])
            if zlib.crc32(block) != entry["crc32"]:
                raise ValueError(
                    f"{entry['file']} is damaged after byte {entry['offset']}"
                )
            doc_ids, ranks = _unpack_block(block, entry["documents"])
            token_ids = RaggedArray(
                rank_to_id[ranks.values].view(np.int32), ranks.offsets
            )
            yield [
                doc_ids,
                entry["start"] + token_ids.offsets[:-1],
                *present(token_ids),
            ]

    index_df = spark.read.parquet((source / "index").path).repartition(
        get_shuffle_partitions(spark), "start"
    )
    return map_partitions(
        index_df, read_partition, f"doc_id long, start long, {presented}"
    )


def _tokenize_into_blocks(
    texts_df: DataFrame, tokenizer: str, end_id: int, block_bytes: int
) -> DataFrame:
    """Tokenize texts into blocks of token ids (not yet ranks), with per-block token frequencies in `counts`."""
    broadcast_tokenizer = texts_df.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        for block_idx, batch in enumerate(batches):
            encoded = _build_library_encoder(broadcast_tokenizer.value)(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            token_ids = RaggedArray.of_lengths(
                np.insert(encoded.values, encoded.offsets[1:], end_id),
                encoded.lengths + 1,
            )
            frequencies = np.bincount(token_ids.values)
            token_counts = list(
                zip(
                    np.flatnonzero(frequencies).tolist(),
                    frequencies[frequencies > 0].tolist(),
                )
            )
            row = (
                shard,
                block_idx,
                doc_ids[0],
                len(token_ids),
                len(token_ids.values),
                _pack_block(doc_ids, token_ids),
                token_counts,
            )
            yield [[value] for value in row]

    schema = (
        f"{_BLOCK_SCHEMA}, content binary, counts array<struct<id: int, seen: long>>"
    )
    return map_partitions(texts_df, tokenize_partition, schema, block_bytes)


def _write_blocks(
    staged_df: DataFrame, address: str, rank_to_id: np.ndarray
) -> DataFrame:
    """Convert token ids to ranks, write one file per run of consecutive blocks, and return each block's location."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _open_filesystem(address)
        blocks = enumerate(chain.from_iterable(batch.to_pylist() for batch in batches))
        for _, run in groupby(
            blocks, lambda item: (item[1]["shard"], item[1]["block"] - item[0])
        ):
            _, first = next(run)
            file_name = f"{first['shard']:06d}-{first['block']:06d}-{TaskContext.get().taskAttemptId()}.tokens"
            entries = []
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                for row in chain([first], (block for _, block in run)):
                    doc_ids, token_ids = _unpack_block(
                        row.pop("content"), row["documents"]
                    )
                    block = _pack_block(
                        doc_ids,
                        RaggedArray(id_to_rank[token_ids.values], token_ids.offsets),
                    )
                    entries.append(
                        (
                            *row.values(),
                            file_name,
                            file.tell(),
                            len(block),
                            zlib.crc32(block),
                        )
                    )
                    file.write(block)
            yield list(zip(*entries))

    return map_partitions(
        staged_df, write_partition, f"{_BLOCK_SCHEMA}, {_BLOCK_LOCATION_SCHEMA}"
    )


def _pack_block(doc_ids: np.ndarray, tokens: RaggedArray) -> bytes:
    return (
        doc_ids.astype("<i8").tobytes()
        + tokens.lengths.astype("<u4").tobytes()
        + varbyte.pack(tokens.values)
    )


def _unpack_block(block: bytes, num_docs: int) -> tuple[np.ndarray, RaggedArray]:
    doc_ids = np.frombuffer(block, "<i8", num_docs)
    lengths = np.frombuffer(block, "<u4", num_docs, 8 * num_docs)
    return doc_ids, RaggedArray.of_lengths(
        varbyte.unpack(memoryview(block)[12 * num_docs :], int(lengths.sum())), lengths
    )


def _open_filesystem(address: str) -> tuple[FileSystem, str]:
    if address.startswith("file:"):
        return LocalFileSystem(), address.removeprefix("file:")
    return FileSystem.from_uri(address)


@lru_cache(maxsize=1)
def _build_library_encoder(tokenizer: str) -> CachingChunkEncoder:
    definition = json.loads(tokenizer)
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return CachingChunkEncoder(
        definition, BatchedChunkEncoder(definition, hf_tokenizer), _CACHE_BYTES
    )
