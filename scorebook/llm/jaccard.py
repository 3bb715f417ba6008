"""Exact Jaccard self-join of documents on word shingles, implemented as a distributed T-occurrence search.

A document can match only if enough of its shingles occur elsewhere, which prunes most of a corpus up front.
Matching documents must share a shingle in their prefixes (their rarest shingles). Each shingle maps to a candidate
group, keyed by the lowest id of any document with that shingle in its prefix, and each document is assigned to the
groups of its prefix shingles. Near-duplicates share almost all their groups, so a document ends up in a few groups
rather than one per shingle. Each group is then searched with DivideSkip.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, struct

from scorebook.llm.arrays import (
    sort_and_deduplicate,
    sizes_to_offsets,
    hash_lists,
    to_list_array,
    parent_indices,
    pack_binary,
    concat_ranges,
    segment_sums,
    unpack_binary,
)
from scorebook.llm.clusters import SETS_PER_TILE, prefix_lengths, cluster_similar_sets
from scorebook.llm.corpus import (
    long_id,
    deduplicate_by_id,
    read_corpus,
    save_result,
    working_tables,
)
from scorebook.llm.divide_skip import InvertedIndex
from scorebook.llm.tally import KeyCounts, map_with_key_counts
from scorebook.llm.text import Texts, shingles
from scorebook.operators.joins import lookup

SHINGLE_WORDS = 5
MIN_PERCENT = 75


def _shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts(pc.ascii_lower(batch["text"]))
    words = texts.tokens()
    return sort_and_deduplicate(
        *shingles(texts.hashes(words), words.bounds, shingle_words)
    )


def _find_shared_shingles(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each document's set ``size`` and, for match candidates, the shared ``tokens`` and rarest-first ``prefix``."""

    def build_set_records(
        batch: pa.RecordBatch, key_counts: KeyCounts
    ) -> pa.RecordBatch:
        tokens, offsets = _shingle_sets(batch, shingle_words)
        sizes = np.diff(offsets)
        doc_freqs = key_counts.count(tokens)
        digest = hash_lists(tokens, offsets)
        # Shingles unique to a document are the rarest, so they occupy the start of its prefix.
        prefix_sizes = np.maximum(
            prefix_lengths(sizes, min_percent) - segment_sums(doc_freqs == 1, offsets),
            0,
        )
        keep_mask = (doc_freqs > 1) & (prefix_sizes > 0).repeat(sizes)
        tokens = tokens[keep_mask]
        doc_freqs = doc_freqs[keep_mask]
        offsets = sizes_to_offsets(keep_mask)[offsets]
        doc_indices = parent_indices(offsets)
        prefix_indices = np.argsort(doc_indices << 32 | doc_freqs, kind="stable")[
            concat_ranges(offsets[:-1], prefix_sizes)
        ]
        return pa.record_batch(
            {
                "id": batch["doc_id"],
                "size": sizes,
                "shared": np.diff(offsets),
                "digest": pc.if_else(prefix_sizes > 0, digest, None),
                "centrality": np.bincount(doc_indices, np.log(doc_freqs), len(sizes))
                / np.sqrt(sizes + 1),
                "tokens": pack_binary(tokens, offsets),
                "prefix": pack_binary(
                    tokens[prefix_indices], sizes_to_offsets(prefix_sizes)
                ),
            }
        )

    schema = "id long, size long, shared long, digest binary, centrality double, tokens binary, prefix binary"
    return map_with_key_counts(
        docs,
        lambda batch: (_shingle_sets(batch, shingle_words)[0], None),
        build_set_records,
        schema,
    )


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return one row per set and distinct candidate ``group`` of its prefix shingles."""

    def extract_prefix_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, offsets = unpack_binary(batch["prefix"], np.uint64)
        return tokens, batch["id"].to_numpy().repeat(np.diff(offsets))

    def assign_groups(batch: pa.RecordBatch, key_counts: KeyCounts) -> pa.RecordBatch:
        tokens, offsets = unpack_binary(batch["prefix"], np.uint64)
        is_shared = key_counts.count(tokens) > 1
        groups = sort_and_deduplicate(
            key_counts.least_mark(tokens[is_shared]),
            sizes_to_offsets(is_shared)[offsets],
        )
        return batch.select(["id", "size", "shared", "centrality"]).append_column(
            "homes", to_list_array(*groups)
        )

    schema = "id long, size long, shared long, centrality double, homes array<long>"
    sets_with_groups = map_with_key_counts(
        sets, extract_prefix_keys, assign_groups, schema, "id", "prefix"
    )
    return sets_with_groups.withColumn("group", explode("homes")).drop("homes")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are connected if their shingle sets have
    a Jaccard similarity of at least ``min_percent`` (inclusive). Shingles are compared by 64-bit hash.

    A text shorter than ``shingle_words`` forms one shingle. Null texts and texts without words have no shingles and
    form singleton components. Long texts are not truncated. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. Empty input returns no rows. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select(long_id(), col("text").cast("string")))
    with working_tables(docs.sparkSession) as checkpoint:
        sets = checkpoint(_find_shared_shingles(docs, shingle_words, min_percent))
        candidates = sets.filter("digest IS NOT NULL")
        # Deduplicate identical sets, using the lowest id as the representative.
        min_id_row = F.min(
            struct("id", "size", "shared", "centrality", "prefix")
        ).alias("first")
        representatives = checkpoint(
            candidates.groupBy("digest").agg(min_id_row).select("digest", "first.*")
        )
        members = checkpoint(_assign_candidate_groups(representatives.drop("digest")))
        roots = cluster_similar_sets(
            members, candidates, InvertedIndex, min_percent, tile_sets, checkpoint
        )

        num_candidates = candidates.count()
        roots_by_digest = lookup(
            representatives, roots, "id", at_most=num_candidates
        ).select("digest", coalesce("root", "id").alias("root"))
        roots_by_id = lookup(
            candidates, roots_by_digest, "digest", at_most=num_candidates
        ).select("id", "root")
        components = lookup(sets, roots_by_id, "id", at_most=num_candidates).select(
            "id", "size", coalesce("root", "id")
        )
        return save_result(components.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns."""
    duplicate_ids = (
        jaccard_components(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return lookup(
        deduplicate_by_id(docs),
        duplicate_ids,
        "doc_id",
        "left_anti",
        duplicate_ids.count(),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_corpus(spark, data_dir))
