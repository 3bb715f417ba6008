"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Each word has a fixed, sparse, random index vector. Its embedding is the sum of its neighbours' index vectors across
the corpus, which Spark aggregates in one pass. Words are hashed into a fixed number of buckets, so the embedding
table has the same size for any corpus. A small neural network scores each document's pooled vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from scorebook.llm.arrays import parent_indices, pack_binary, unpack_binary
from scorebook.llm.corpus import in_fold, long_id, read_corpus, sanitize_utf8
from scorebook.llm.network import Network, fit_network
from scorebook.llm.text import WORD_AND_PUNCTUATION_CLASSES, Texts, split_batches
from scorebook.operators.joins import lookup

NUM_HASH_BUCKETS = 2**14
DIMENSIONS = 64
MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3

# Number of non-zero entries in an index vector: half are +1 and half are -1.
_NONZEROS = 4
_STRIPES = 256


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and bucket of each token (a word or run of punctuation), and each text's token offsets."""
    texts = Texts(column)
    tokens = texts.tokens(WORD_AND_PUNCTUATION_CLASSES)
    hashes = texts.hashes(tokens)
    return (
        hashes,
        (hashes >> np.uint64(48)).astype(np.int64) % NUM_HASH_BUCKETS,
        tokens.bounds,
    )


def _add_context_vectors(context_sums: np.ndarray, column: pa.Array) -> None:
    """Add the index vectors of the previous and next words to each word's row of the flattened ``context_sums``."""
    hashes, buckets, offsets = _words(column)
    doc_indices = parent_indices(offsets)
    left = np.flatnonzero(doc_indices[:-1] == doc_indices[1:])
    # Each hash byte selects a dimension: four bytes apply when the word is a left neighbour, the other four when right.
    nonzero_dims = hashes.view(np.uint8).reshape(-1, 2, _NONZEROS) % DIMENSIONS
    for side, (words, neighbours) in enumerate([(left + 1, left), (left, left + 1)]):
        flat_indices = (buckets[words] * DIMENSIONS)[:, None] + nonzero_dims[
            neighbours, side
        ]
        np.add.at(context_sums, flat_indices[:, ::2].ravel(), 1)
        np.add.at(context_sums, flat_indices[:, 1::2].ravel(), -1)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each hash bucket from all texts. Unused buckets keep a zero vector."""
    schema = "stripe long, sums binary"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        context_sums = np.zeros(NUM_HASH_BUCKETS * DIMENSIONS, np.int64)
        for chunk in split_batches(batches):
            _add_context_vectors(context_sums, chunk["text"])
        if context_sums.any():
            stripes = np.arange(_STRIPES + 1)
            yield pa.record_batch(
                {
                    "stripe": stripes[:-1],
                    "sums": pack_binary(
                        context_sums, stripes * (len(context_sums) // _STRIPES)
                    ),
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            partial_sums = unpack_binary(batch["sums"], np.int64)[0].reshape(
                len(batch), -1
            )
            for stripe, partial_sum in zip(batch["stripe"].to_pylist(), partial_sums):
                totals[stripe] = totals.get(stripe, 0) + partial_sum
        for stripe, total in totals.items():
            yield pa.record_batch({"stripe": [stripe], "sums": [total.tobytes()]})

    partial_sums = docs.select(sanitize_utf8()).mapInArrow(compute_partial_sums, schema)
    vectors = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS))
    for stripe, total in (
        partial_sums.repartition("stripe")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        vectors.reshape(_STRIPES, -1)[stripe] = np.frombuffer(total, np.int64)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_vectors(vectors: np.ndarray, column: pa.Array) -> np.ndarray:
    """Return each text's mean word vector, concatenated with the per-dimension magnitude added by repeated words."""
    _, buckets, offsets = _words(column)
    pooled = np.zeros((len(column), 2, DIMENSIONS), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if end > start:
            unique_buckets, counts = np.unique(buckets[start:end], return_counts=True)
            scaled_vectors = vectors[unique_buckets] / (end - start)
            counts = counts.astype(np.float32)
            pooled[row] = counts @ scaled_vectors, (counts - 1) @ np.abs(scaled_vectors)
    return pooled.reshape(len(column), -1)


@dataclass(frozen=True)
class QualityClassifier:
    vectors: np.ndarray
    network: Network


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_examples: int
) -> pa.Table:
    """Return the labels and features of the labelled documents with the lowest id hashes, sorted by hash."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            features = pa.array(
                [row.tobytes() for row in pool_vectors(vectors, chunk["text"])]
            )
            yield chunk.drop_columns("text").append_column("features", features)

    valid_labels = labels.select(long_id(), col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sampled_docs = lookup(docs, sampled_labels, "doc_id", "inner", max_examples).select(
        "draw", "label", "text"
    )
    examples = sampled_docs.mapInArrow(
        extract_features, "draw long, label double, features binary"
    )
    return (
        examples.groupBy("draw", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Learn word vectors from all texts, then train the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1, or with no matching document, are
    ignored. Examples are deduplicated by id, keeping the lower label on conflict.
    """
    docs = docs.select(long_id(), sanitize_utf8())
    vectors = learn_word_vectors(docs)
    examples = _sample_training_examples(docs, labels, vectors, max_examples)
    features = unpack_binary(examples["features"], np.float32)[0].reshape(
        -1, 2 * DIMENSIONS
    )
    return QualityClassifier(
        vectors, fit_network(features, examples["label"].to_numpy())
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on its full text.

    Null or empty text is scored as the zero vector. If there were no training labels, every score is 0.5. Rows with
    null or duplicate ids are scored normally, empty input returns no rows, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            scores = classifier.network.probabilities(
                pool_vectors(classifier.vectors, chunk["text"])
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return docs.select(long_id(), sanitize_utf8()).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the labels of the ``held_out`` documents."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(5, 0)
    scored = score_quality(
        docs,
        train_classifier(
            docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    predicted = (scored.score >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
