"""Write a corpus as compressed token ids and read it back.

The output is a directory with one Parquet file per shard, so Spark's commit protocol handles executor loss on any
file system. Each row is a frame of complete documents, holding the shard number, the offset of the frame's first
token within the shard, the doc_ids and document lengths, and the token ids as checksummed `range_coder` blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tillhouse.llm.arrays import (
    byte_lengths,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from tillhouse.llm.range_coder import (
    MAX_IDS_PER_BLOCK,
    decode_block,
    encode_block,
    ids_crc32,
)
from tillhouse.llm.tables import sanitize_text
from tillhouse.llm.word_tokenizer import WordTokenizer

_FRAME_SCHEMA = "shard INT, position BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, blocks ARRAY<BINARY>"
_TEXT_BYTES_PER_BATCH = 2**18
# Frames are a few megabytes each, so the Parquet writer must check its buffer sizes after every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    shard_bytes: int = 2**28,
) -> None:
    """Tokenise `documents` (doc_id, text), append `end_id` to each, and write the token ids to a new directory.

    `tokenizer_file` is a Hugging Face tokenizers JSON file; no special tokens are added. Documents are sorted by
    ascending doc_id into shards of about `shard_bytes` of text, or smaller shards if needed to use all cores.

    Every row is written, with null text treated as empty. Null doc_ids sort first, and ties are broken by the text's
    CRC-32, then by the text itself. Other columns are ignored. Empty input produces a directory with no frames.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(text_bytes / shard_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = (
        texts.withColumn("tie", F.crc32("text"))
        .repartitionByRange(num_shards, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
    )
    frames = sorted_df.mapInArrow(
        partial(_encode_frames, Path(tokenizer_file).read_text("utf-8"), end_id),
        _FRAME_SCHEMA,
    )
    frames.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode and verify the output of `write_token_files`. A corrupt block fails the job.

    Returns one row per document with doc_id, start (its token offset in the whole corpus), n_tokens, ids_crc32 (the
    checksum of its ids as little-endian 32-bit integers) and, if `with_ids` is set, the token ids.
    """
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    frame_end = F.aggregate(
        "lengths", F.col("position"), lambda acc, length: acc + length
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_offset = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    shard_offsets_df = (
        frames.groupBy("shard")
        .agg(F.max(frame_end).alias("ids"))
        .select("shard", shard_offset.alias("earlier"))
    )
    schema_ddl = (
        "shard INT, position BIGINT, doc_id BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    )
    decoded_df = frames.mapInArrow(
        partial(_decode_frames, with_ids),
        schema_ddl + (", ids ARRAY<INT>" if with_ids else ""),
    )
    start = (F.col("earlier") + F.col("position")).alias("start")
    return decoded_df.join(shard_offsets_df, "shard").select(
        "doc_id", start, *decoded_df.columns[3:]
    )


def _encode_frames(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer, position = WordTokenizer(definition), 0
    vocab_size = max(tokenizer.vocabulary, end_id + 1)
    for frame in _tokenize_batches(tokenizer, batches):
        ids, offsets = flatten_lists(frame["ids"])
        ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
        blocks = [
            encode_block(block, vocab_size)
            for block in np.split(
                ids, range(MAX_IDS_PER_BLOCK, len(ids), MAX_IDS_PER_BLOCK)
            )
        ]
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "position": [position],
                "doc_ids": build_list_array(frame["doc_id"], np.array([0, len(frame)])),
                "lengths": [np.diff(offsets) + 1],
                "blocks": [blocks],
            }
        )
        position += len(ids)


def _tokenize_batches(
    tokenizer: WordTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and yield (doc_id, ids) batches that each fill roughly one block."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        for batch_slice in slice_by_size(
            byte_lengths(batch["text"]), _TEXT_BYTES_PER_BATCH
        ):
            tokenized = pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice],
                    "ids": tokenizer.encode(batch["text"][batch_slice]),
                }
            )
            num_tokens = len(tokenized) + len(tokenized["ids"].flatten())
            if buffer and buffered_tokens + num_tokens > MAX_IDS_PER_BLOCK:
                yield pa.concat_batches(buffer)
                buffer, buffered_tokens = [], 0
            buffer.append(tokenized)
            buffered_tokens += num_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_frames(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch.to_struct_array()):
        ids = np.concatenate([decode_block(block) for block in frame["blocks"].as_py()])
        lengths = frame["lengths"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        if offsets[-1] != len(ids):
            raise ValueError(
                "a frame of token ids is damaged: its documents' lengths don't add up to its ids"
            )
        columns = {
            "shard": pa.repeat(frame["shard"], len(lengths)),
            "position": frame["position"].as_py() + offsets[:-1],
            "doc_id": frame["doc_ids"].values,
            "n_tokens": lengths,
            "ids_crc32": [
                ids_crc32(ids[start:end]) for start, end in itertools.pairwise(offsets)
            ],
        }
        yield pa.record_batch(
            columns | ({"ids": build_list_array(ids, offsets)} if with_ids else {})
        )
