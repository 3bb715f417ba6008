"""Deduplicate passages across documents using MinHash LSH on their paragraphs (Broder, 1997).

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into connected components.
Each component is kept in its earliest document and removed from all later ones.

A paragraph is a line, a run of consecutive lines that are each too short to qualify, or an entire short text. Copied
text can also start mid-line or span several lines, so ``passages`` applies LSH to every 50-word window as well.

Two lossless prefilters run first. Exact duplicates are reduced to their first document. A global shingle count then
identifies the documents with a paragraph or passage that could match another, and the rest of the corpus is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    rtrim,
    sha2,
    unhex,
)

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sort_and_deduplicate,
    sizes_to_offsets,
    hash_lists,
    to_list_array,
    mix64,
    pack_binary,
    concat_ranges,
    run_offsets,
    segment_sums,
    unpack_binary,
)
from scorebook.llm.clusters import SETS_PER_TILE, cluster_similar_sets
from scorebook.llm.corpus import (
    CheckpointFn,
    long_id,
    deduplicate_by_id,
    read_corpus,
    save_result,
    working_tables,
)
from scorebook.llm.overlaps import MatchConfig
from scorebook.llm.passages import (
    REGIONS_PER_TILE,
    window_starts,
    find_similar_passages,
)
from scorebook.llm.spans import remove_spans
from scorebook.llm.tally import KeyCounts, map_with_key_counts
from scorebook.llm.text import WHITE_SPACE, Spans, Texts, shingles
from scorebook.operators.joins import lookup, union_all

SHINGLE_WORDS = 5
MIN_PERCENT = 75
MIN_RECALL = 0.99
MAX_HASHES = 64
MIN_WORDS = 27
PASSAGE_WORDS = 50


def tune_bands(
    similarity: float, min_recall: float = MIN_RECALL, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the most selective (bands, hashes per band) that achieves ``min_recall`` at the given similarity."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= min_recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {min_recall} at a similarity of {similarity}."
    )


def _find_exact_duplicates(docs: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return the whitespace-trimmed byte range of every text that exactly duplicates an earlier document."""
    whitespace = lit(WHITE_SPACE.decode())
    start = octet_length("text") - octet_length(ltrim("text", whitespace))
    end = octet_length(rtrim("text", whitespace))
    digests = docs.select(
        "doc_id", start.cast("long"), end.cast("long"), unhex(sha2("text", 256))
    )
    digests = checkpoint(digests.toDF("doc_id", "start", "end", "digest")).filter(
        "start < end"
    )
    first_docs = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"))
    return checkpoint(
        lookup(digests, first_docs, "digest")
        .filter("doc_id > first_doc_id")
        .drop("digest")
    )


def _paragraph_word_spans(
    texts: Texts, words: Spans, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and word count of each paragraph."""
    lines = texts.lines()
    offsets = np.append(0, np.searchsorted(words.starts, lines.ends))
    long_lines = np.flatnonzero(np.diff(offsets) >= min_words)
    offsets = np.unique(
        offsets[np.concatenate([lines.bounds, long_lines, long_lines + 1])]
    )
    is_doc_boundary = np.isin(offsets, words.bounds)
    is_paragraph = (np.diff(offsets) >= min_words) | (
        is_doc_boundary[:-1] & is_doc_boundary[1:]
    )
    return offsets[:-1][is_paragraph], np.diff(offsets)[is_paragraph]


def _find_candidate_paragraphs(
    texts: Texts, words: Spans, is_singleton: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    starts, sizes = _paragraph_word_spans(texts, words, config.min_words)
    is_candidate = config.may_link(
        is_singleton, starts, np.maximum(sizes - config.shingle_words + 1, 1)
    )
    return starts[is_candidate], sizes[is_candidate]


def _find_candidate_documents(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return documents that could partially match another. ``lone`` flags words that start a shingle seen only once."""

    def compute_shingles(
        batch: pa.RecordBatch,
    ) -> tuple[Texts, Spans, np.ndarray, np.ndarray]:
        texts = Texts(pc.ascii_lower(batch["text"]))
        words = texts.tokens()
        return (
            texts,
            words,
            *shingles(texts.hashes(words), words.bounds, config.shingle_words),
        )

    def filter_candidates(
        batch: pa.RecordBatch, key_counts: KeyCounts
    ) -> pa.RecordBatch:
        texts, words, keys, offsets = compute_shingles(batch)
        is_singleton, is_candidate = np.zeros((2, len(words.starts)), bool)
        is_singleton[concat_ranges(words.bounds[:-1], np.diff(offsets))] = (
            key_counts.count(keys) == 1
        )
        passage_starts = window_starts(words.bounds, config.passage_words)[0]
        is_candidate[passage_starts] = config.may_link(
            is_singleton, passage_starts, config.passage_shingles
        )
        is_candidate[
            _find_candidate_paragraphs(texts, words, is_singleton, config)[0]
        ] = True
        flagged = batch.select(["doc_id", "text"]).append_column(
            "lone", pack_binary(is_singleton, words.bounds)
        )
        return flagged.filter(segment_sums(is_candidate, words.bounds) > 0)

    return map_with_key_counts(
        docs,
        lambda batch: (compute_shingles(batch)[2], None),
        filter_candidates,
        "doc_id long, text string, lone binary",
    )


class _CandidateParagraphs:
    """The locations (``places``) and shingles of the paragraphs in a batch that could match another paragraph."""

    def __init__(self, batch: pa.RecordBatch, config: MatchConfig):
        texts = Texts(pc.ascii_lower(batch["text"]))
        self._layout = config
        words = texts.tokens()
        starts, sizes = _find_candidate_paragraphs(
            texts, words, unpack_binary(batch["lone"], bool)[0], config
        )
        word_indices = concat_ranges(starts, sizes)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        paragraph_words = Spans(
            words.starts[word_indices],
            words.ends[word_indices],
            sizes_to_offsets(sizes),
        )
        hashes, self._bounds = shingles(
            texts.hashes(paragraph_words), paragraph_words.bounds, config.shingle_words
        )
        self._shingles = hashes.astype(np.uint32)
        self.places = {
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": words.starts[starts] - texts.bounds[rows],
            "end": words.ends[starts + sizes - 1] - texts.bounds[rows],
        }

    def band_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH key of every (paragraph, band) pair and the paragraph index for each key."""
        keys = np.tile(
            np.arange(self._layout.bands, dtype=np.uint64), (len(self._bounds) - 1, 1)
        )
        for (band, _), multiplier in np.ndenumerate(self._layout.multipliers()):
            keys[:, band] = keys[:, band] * GOLDEN_GAMMA + np.minimum.reduceat(
                self._shingles * multiplier, self._bounds[:-1]
            )
        return mix64(keys.ravel()), np.arange(len(keys)).repeat(self._layout.bands)

    def sets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(self._bounds)[indices]
        return sort_and_deduplicate(
            self._shingles[concat_ranges(self._bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )


def _find_band_collisions(candidate_docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the paragraphs that share an LSH bucket with another paragraph.

    Each bucket takes the ID of one of its paragraphs. Duplicates therefore get the same bucket ID from most of their
    bands, and ``buckets`` stores it only once.
    """

    def extract_band_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        candidates = _CandidateParagraphs(batch, config)
        keys, paragraph_indices = candidates.band_keys()
        paragraph_ids = mix64(
            mix64(candidates.places["doc_id"])
            + candidates.places["start"].view(np.uint64)
        )
        return keys, paragraph_ids.view(np.int64)[paragraph_indices]

    def build_collision_batch(
        batch: pa.RecordBatch, key_counts: KeyCounts
    ) -> pa.RecordBatch:
        candidates = _CandidateParagraphs(batch, config)
        keys, paragraph_indices = candidates.band_keys()
        bucket_sizes = key_counts.count(keys)
        collisions = np.flatnonzero(bucket_sizes > 1)
        paragraph_offsets = run_offsets(paragraph_indices[collisions])
        colliding_paragraphs = paragraph_indices[collisions[paragraph_offsets[:-1]]]
        tokens, offsets = candidates.sets(colliding_paragraphs)
        return pa.record_batch(
            {
                **{
                    name: column[colliding_paragraphs]
                    for name, column in candidates.places.items()
                },
                "digest": hash_lists(tokens, offsets),
                "size": np.diff(offsets),
                "centrality": segment_sums(bucket_sizes[collisions], paragraph_offsets),
                "tokens": pack_binary(tokens, offsets),
                "buckets": to_list_array(
                    *sort_and_deduplicate(
                        key_counts.least_mark(keys[collisions]), paragraph_offsets
                    )
                ),
            }
        )

    schema = (
        "doc_id long, start long, end long, digest binary, size long, centrality long, tokens binary, "
        "buckets array<long>"
    )
    return map_with_key_counts(
        candidate_docs, extract_band_keys, build_collision_batch, schema
    )


class _OverlapCounter:
    """Verifies a paragraph against all earlier paragraphs in its tile in one vectorised pass."""

    token_type = np.uint32

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._numbers = np.searchsorted(np.sort(tokens), tokens)
        self._bounds = offsets

    def partners(
        self, row: int, min_overlap: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        start, end = self._bounds[row : row + 2]
        token_mask = np.zeros(len(self._numbers), np.int32)
        token_mask[self._numbers[start:end]] = 1
        is_similar = (
            np.add.reduceat(token_mask[self._numbers[:start]], self._bounds[:row])
            >= min_overlap
        )
        while (remaining := is_similar & is_candidate).any():
            yield int(remaining.argmax())


def _find_duplicate_paragraph_ranges(
    candidate_docs: DataFrame,
    config: MatchConfig,
    tile_sets: int,
    checkpoint_result: CheckpointFn,
) -> DataFrame:
    """Return the byte ranges of paragraphs whose connected component first appears in an earlier document."""
    with working_tables(candidate_docs.sparkSession) as checkpoint:
        paragraphs = checkpoint(_find_band_collisions(candidate_docs, config))
        distinct_sets = paragraphs.select(
            "digest", "size", "centrality", "tokens", "buckets"
        ).distinct()
        shingle_sets = checkpoint(
            distinct_sets.withColumn("id", monotonically_increasing_id())
        )
        bucket_members = shingle_sets.select(
            "id", "size", "centrality", explode("buckets").alias("group")
        )
        roots = cluster_similar_sets(
            bucket_members,
            shingle_sets,
            _OverlapCounter,
            config.percent,
            tile_sets,
            checkpoint,
        )

        components = lookup(shingle_sets, roots, "id").select(
            "digest", coalesce("root", "id").alias("component")
        )
        clustered = checkpoint(
            lookup(paragraphs, components, "digest").select(
                "doc_id", "start", "end", "component"
            )
        )
        first_docs = clustered.groupBy("component").agg(
            F.min("doc_id").alias("first_doc_id")
        )
        return checkpoint_result(
            lookup(clustered, first_docs, "component")
            .filter("doc_id > first_doc_id")
            .drop("component")
        )


def find_repeated_paragraphs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    min_recall: float = MIN_RECALL,
    min_words: int = MIN_WORDS,
    passage_words: int = PASSAGE_WORDS,
    tile_sets: int = SETS_PER_TILE,
    tile_regions: int = REGIONS_PER_TILE,
) -> DataFrame:
    """Return the ranges to remove: ``doc_id``, byte ``start`` and ``end``, and the matching ``first_doc_id``.

    Lines of at least ``min_words`` words match at a Jaccard similarity of ``min_percent``, ignoring ASCII case. Recall
    is ``min_recall`` at that threshold, higher above it, and 100% for identical lines. Any ``passage_words``
    consecutive words that also occur in an earlier document are fully covered. Near-duplicate passages, at the same
    threshold and recall, are covered from the first shared shingle to the last, regardless of line breaks.
    Ranges may overlap. ``docs`` must have one row per ID.

    Consecutive lines shorter than ``min_words`` are merged. If the result is still too short, like a footer, it is
    compared only as part of a passage, unless it is the entire text. Tile sizes affect only performance.
    """
    if not shingle_words <= min_words <= passage_words:
        raise ValueError(
            "A shingle must fit into a paragraph, and a paragraph into a passage."
        )
    config = MatchConfig(
        shingle_words,
        min_words,
        passage_words,
        min_percent,
        *tune_bands(min_percent / 100, min_recall),
    )
    docs = docs.select(long_id(), col("text").cast("string"))
    with working_tables(docs.sparkSession) as checkpoint:
        exact_duplicates = _find_exact_duplicates(docs, checkpoint)
        distinct_docs = lookup(
            docs,
            exact_duplicates.select("doc_id"),
            "doc_id",
            "left_anti",
            exact_duplicates.count(),
        )
        candidate_docs = checkpoint(_find_candidate_documents(distinct_docs, config))
        paragraph_ranges = _find_duplicate_paragraph_ranges(
            candidate_docs, config, tile_sets, checkpoint
        )
        passage_ranges = find_similar_passages(
            candidate_docs, paragraph_ranges, config, tile_regions, checkpoint
        )
        return save_result(
            union_all([exact_duplicates, paragraph_ranges, passage_ranges])
        )


def remove_repeated_paragraphs(docs: DataFrame, **options) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_removed`` byte count and removed byte ``spans``.

    ``options`` are passed to ``find_repeated_paragraphs``. Duplicates within a single document are kept.

    Null text is treated as empty, a short text is one paragraph, and long texts are not truncated. Among identical
    texts, the lowest ID keeps its content. Rows with a null ID are dropped, and duplicate IDs keep the maximum
    ``text`` value. Empty input returns no rows, and extra columns are ignored.
    """
    docs = deduplicate_by_id(docs.select(long_id(), col("text").cast("string")))
    deduplicated = remove_spans(docs, find_repeated_paragraphs(docs, **options))
    return deduplicated.select(
        "doc_id", deduplicated.kept.cast("string").alias("text"), "n_removed", "spans"
    )


def paragraph_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing paragraphs and long passages that also occur in an earlier document."""
    return remove_repeated_paragraphs(read_corpus(spark, data_dir))
