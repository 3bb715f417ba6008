"""Pack documents into training sequences by concatenating their tokens and splitting the stream at a fixed length.

The first pass tokenizes each partition and computes partition-local token offsets. A prefix sum over the partition
totals gives each document its global offset, which the second pass uses to split it. No tokens are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from scorebook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from scorebook.llm.corpus import long_id, read_corpus, sanitize_utf8, save_result
from scorebook.llm.text import split_batches
from scorebook.llm.tokens import TOKEN_ID, tokenize_batches
from scorebook.operators.joins import lookup

SEQUENCE_LENGTH = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, by_word: bool
) -> DataFrame:
    """Return each document's token ``ids``, partition ID (``part``) and token offset in that partition (``before``)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_count = 0
        for batch, (ids, offsets) in tokenize_batches(batches, tokenizer_json, by_word):
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "before": token_count + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_binary(ids, offsets),
                }
            )
            token_count += len(ids)

    schema = "doc_id long, part long, before long, doc_tokens long, ids binary"
    return docs.select(long_id(), sanitize_utf8()).mapInArrow(tokenize, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
    by_word: bool = False,
) -> DataFrame:
    """Split the token stream of ``docs`` into sequences of ``length`` tokens and return one row per document piece.

    Each piece has ``doc_id``, ``start`` within its document, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    within its sequence, and ``ids`` as little-endian 32-bit integers. Only the last sequence can be short. Documents
    are packed in input order, by partition and then by row.

    ``by_word`` is several times faster. It is exact for tokenizers that fold case, drop whitespace and never merge
    letters with punctuation.

    Every input row is packed, including duplicates and rows with a null ID. Null or empty text yields only ``eos_id``,
    and long text spans multiple sequences. Empty input returns no rows, and extra columns are ignored.
    """
    tokenized = save_result(_tokenize_documents(docs, tokenizer_path, eos_id, by_word))
    totals = save_result(
        tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    )
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - totals.total).alias("base"),
    )
    with_offsets = lookup(
        tokenized, partition_offsets, "part", "inner", totals.count()
    ).withColumn("first", expr("base + before"))

    doc_start = col("first")
    doc_tokens = col("doc_tokens")
    bytes_per_token = TOKEN_ID.itemsize
    sequence_ids = expr(
        f"sequence(first div {length:d}, (first + doc_tokens - 1) div {length:d})"
    )
    sequence_start = col("sequence_id") * length
    piece_start = greatest(sequence_start - doc_start, lit(0))
    piece_length = least(sequence_start + length - doc_start, doc_tokens) - piece_start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        piece_start.alias("start"),
        piece_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (doc_start + piece_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (piece_start * bytes_per_token + 1).cast("int"),
            (piece_length * bytes_per_token).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows with ``sequence_id``, document ``boundaries`` and ``input_ids``.

    A short sequence is padded to ``length``, unless its size is a power of two.
    """

    def decode_and_pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            ids, offsets = unpack_binary(batch["ids"], TOKEN_ID)
            sizes = np.diff(offsets)
            padded_offsets = sizes_to_offsets(
                np.where(sizes & (sizes - 1), length, sizes)
            )
            padded_ids = np.full(padded_offsets[-1], pad_id, np.int32)
            padded_ids[concat_ranges(padded_offsets[:-1], sizes)] = ids
            yield batch.drop_columns("ids").append_column(
                "input_ids", to_list_array(padded_ids, padded_offsets)
            )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated = sequences.select(
        "sequence_id",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids)).alias(
            "ids"
        ),
    )
    boundaries_type = "array<struct<offset long, length long, doc_id long, start long>>"
    return concatenated.mapInArrow(
        decode_and_pad,
        f"sequence_id long, boundaries {boundaries_type}, input_ids array<int>",
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the word-level tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_path, by_word=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token sequences, with a checksum of its token IDs."""
    return pack_for_training(read_corpus(spark, data_dir)).drop("ids")
