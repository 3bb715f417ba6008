"""Find exact and near-duplicate passages of earlier documents, regardless of start offset or line breaks.

Every window of ``passage_words`` words is a passage and is hashed into all MinHash bands. Candidates that collide are
verified by exact Jaccard similarity. Matches are not merged into connected components, since each passage is similar
to the adjacent one in the same text.

Three filters reduce the work without missing any span to remove. A passage with too few shingles that occur elsewhere
cannot match. An exact duplicate of an earlier passage is removed immediately and represented by that passage. A passage
whose words are already removed need not probe for a match. The rest are shuffled as regions of consecutive passages.

A region is first compared with the earliest region in each of its band buckets, which resolves large groups of near
duplicates. If more of its words could still be removed, it is also compared with all other regions in those buckets.
Candidate pairs are not materialized for this: buckets with the same earliest region are grouped, split into tiles of
bounded size, and searched by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    sliding_min,
    unpack_binary,
    whole_groups,
)
from scorebook.llm.corpus import CheckpointFn
from scorebook.llm.overlaps import (
    CUT_TYPE,
    SEARCH_RESULT_SCHEMA,
    WORD_DTYPE,
    MatchConfig,
    first_occurrence_ranges,
    coverage_depth,
    search_tiles,
    active_overlap_bounds,
)
from scorebook.llm.tally import KeyCounts, map_with_key_counts
from scorebook.llm.text import Texts, split_batches, hash_ngrams
from scorebook.operators.joins import lookup

# Approximate limit on indexed regions per tile (30 MB including the index). The limit on probes is 1/16 of this.
REGIONS_PER_TILE = 8192

_INDEXED_REGIONS_PER_PROBE = 16
_REGIONS_PER_LIST = 1024
_PASSAGES_PER_REGION = 128
_CHUNK_BYTES = 2**18
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "cut": CUT_TYPE,
        "size": pa.int64(),
        "shingles": pa.binary(),
        "words": pa.binary(),
    }
)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of all ``width``-value windows within each list, and their per-list offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


class _CandidatePassages:
    """Passages in a chunk of documents that may match another. ``able`` holds the indices of their first words."""

    def __init__(self, chunk: pa.RecordBatch, config: MatchConfig):
        self.layout = config
        self.texts = Texts(pc.ascii_lower(chunk["text"]))
        self.tokens = self.texts.tokens()
        is_unique = unpack_binary(chunk["lone"], bool)[0]
        self.doc_ids, hashes = chunk["doc_id"].to_numpy()[
            parent_indices(self.tokens.bounds)
        ], self.texts.hashes(self.tokens)
        self.shingles = hash_ngrams(hashes, config.shingle_words)
        starts = window_starts(self.tokens.bounds, config.passage_words)[0]
        width = config.passage_shingles
        self.able = starts[config.may_link(is_unique, starts, width)]
        unique_before = sizes_to_offsets(is_unique)
        shared = np.flatnonzero(
            (coverage_depth(self.able, self.able + width, len(is_unique)) > 0)
            & ~is_unique
        )
        fully_shared = self.able[
            unique_before[self.able] == unique_before[self.able + width]
        ]
        passage_hashes = hash_ngrams(hashes, config.passage_words)[fully_shared]
        # KeyCounts uses only part of each key, so possible exact duplicates get two keys to guard against collisions.
        self.keyed = [
            (self.shingles[shared], shared),
            (passage_hashes, fully_shared),
            (mix64(passage_hashes), fully_shared),
        ]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        keys, positions = map(np.concatenate, zip(*self.keyed))
        return keys, self.doc_ids[positions]

    def first_holders(self, key_counts: KeyCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the earliest ``doc_id`` for the shingle and for the passage starting at each word."""
        first_doc_ids = np.tile(self.doc_ids, (len(self.keyed), 1))
        for doc_ids, (keys, positions) in zip(first_doc_ids, self.keyed):
            repeated = key_counts.count(keys) > 1
            doc_ids[positions[repeated]] = key_counts.least_mark(keys[repeated])
        return first_doc_ids[0], first_doc_ids[1:].max(axis=0)

    def words(
        self, old: np.ndarray, duplicates: np.ndarray, known_spans: pa.ListArray
    ) -> np.ndarray:
        """Build a ``WORD_DTYPE`` record for each word, leaving ``room`` unset.

        A word is marked ``cut`` if it lies in a passage starting at one of ``duplicates`` or in a known byte span.
        """
        tokens = self.tokens
        words = np.zeros(len(old), WORD_DTYPE)
        doc_offsets = self.texts.bounds[parent_indices(tokens.bounds)]
        words["start"], words["end"], words["old"] = (
            tokens.starts - doc_offsets,
            tokens.ends - doc_offsets,
            old,
        )
        doc_offsets, fields = (
            self.texts.bounds[known_spans.value_parent_indices().to_numpy()],
            known_spans.flatten().flatten(),
        )
        starts, ends = (
            np.searchsorted(tokens.starts, field.to_numpy() + doc_offsets)
            for field in fields
        )
        words["cut"] = coverage_depth(
            np.append(starts, duplicates),
            np.append(ends, duplicates + self.layout.passage_words),
            len(old),
        )
        return words

    def regions(self, selected: np.ndarray, words: np.ndarray) -> pa.Table:
        """Group consecutive selected passages into regions.

        Each region has its ``shingles``, its minimum shingle set ``size`` and, if it is a probe, its ``words``.
        """
        config = self.layout
        shingles = self.shingles.astype(np.uint32)
        (starts, ends), seen_earlier = (
            first_occurrence_ranges(shingles, config.passage_shingles),
            words["old"][: len(shingles)],
        )
        sizes = coverage_depth(starts, ends, len(words))[selected]
        shared_counts = coverage_depth(
            starts[seen_earlier], ends[seen_earlier], len(words)
        )[selected]
        max_match_sizes = (
            shared_counts * (100 + config.percent) // config.percent - sizes
        )
        words["room"][selected] = max_match_sizes * (
            100 * shared_counts >= config.percent * sizes
        )

        runs = run_offsets(selected - np.arange(len(selected)))
        region_offsets = np.flatnonzero(
            concat_ranges(0, np.diff(runs)) % _PASSAGES_PER_REGION == 0
        )
        region_starts = selected[region_offsets]
        extra_passages = np.diff(region_offsets, append=len(selected)) - 1
        is_probe = np.logical_or.reduceat(
            active_overlap_bounds(words, selected, config) > 0, region_offsets
        )

        def pack_regions(values: np.ndarray, width: int) -> pa.Array:
            return pack_binary(
                values[concat_ranges(region_starts, extra_passages + width)],
                sizes_to_offsets(extra_passages + width),
            )

        return pa.table(
            {
                "doc_id": self.doc_ids[region_starts],
                "size": np.minimum.reduceat(sizes, region_offsets),
                "shingles": pack_regions(shingles, config.passage_shingles),
                "words": pc.if_else(
                    is_probe, pack_regions(words, config.passage_words), None
                ),
            }
        )


def _find_duplicates_and_regions(
    docs: DataFrame, known_spans: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a ``cut`` for each run of passages found verbatim in an earlier document, and regions for the rest."""

    def scan_chunk(chunk: pa.RecordBatch, key_counts: KeyCounts) -> pa.RecordBatch:
        passages = _CandidatePassages(chunk, config)
        (shingle_first_ids, passage_first_ids), doc_ids = (
            passages.first_holders(key_counts),
            passages.doc_ids,
        )
        duplicates = np.flatnonzero(passage_first_ids < doc_ids)
        words = passages.words(shingle_first_ids < doc_ids, duplicates, chunk["known"])
        runs = run_offsets(
            duplicates - np.arange(len(duplicates)), passage_first_ids[duplicates]
        )
        first_words = duplicates[runs[:-1]]
        last_words = duplicates[runs[1:] - 1] + config.passage_words - 1
        spans = pa.StructArray.from_arrays(
            [
                words["start"][first_words],
                words["end"][last_words],
                passage_first_ids[first_words],
            ],
            CUT_TYPE.names,
        )
        regions = passages.regions(
            passages.able[(passage_first_ids == doc_ids)[passages.able]], words
        )
        exact_spans = pa.table({"doc_id": doc_ids[first_words], "cut": spans})
        combined = pa.concat_tables([exact_spans, regions], promote_options="default")
        return pa.record_batch(
            [
                column.combine_chunks()
                for column in combined.cast(_SCAN_RESULT_SCHEMA).columns
            ],
            schema=_SCAN_RESULT_SCHEMA,
        )

    spans_by_doc = known_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("known")
    )
    docs_with_spans = lookup(docs, spans_by_doc, "doc_id")
    schema = from_arrow_schema(_SCAN_RESULT_SCHEMA)
    scan_results = map_with_key_counts(
        docs_with_spans,
        lambda chunk: _CandidatePassages(chunk, config).keys(),
        scan_chunk,
        schema,
    )
    return scan_results.withColumn("id", monotonically_increasing_id())


def _band_keys(
    regions: pa.RecordBatch, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the band key, region row and maximum match set size for each run of passages with the same band key."""
    shingles, shingle_offsets = unpack_binary(regions["shingles"], np.uint32)
    starts, passage_offsets = window_starts(shingle_offsets, config.passage_shingles)
    words, word_offsets = unpack_binary(regions["words"].drop_null(), WORD_DTYPE)
    rows = parent_indices(passage_offsets)
    max_match_sizes = np.zeros(len(starts), np.int64)
    is_probe = np.array(regions["words"].is_valid())[rows]
    max_match_sizes[is_probe] = active_overlap_bounds(
        words, window_starts(word_offsets, config.passage_words)[0], config
    )
    band_results = []
    for band, permutations in enumerate(config.multipliers()):
        key = np.full(len(starts), band, np.uint64)
        for multiplier in permutations:
            key = (
                key * GOLDEN_GAMMA
                + sliding_min(shingles * multiplier, config.passage_shingles)[starts]
            )
        runs = run_offsets(key, rows)[:-1]
        band_results.append(
            (mix64(key[runs]), rows[runs], np.maximum.reduceat(max_match_sizes, runs))
        )
    return tuple(np.concatenate(column) for column in zip(*band_results))


def _index_regions(regions: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each region, as ``partner``, by those of its band keys that a later document probes."""

    def extract_keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, rows, max_match_sizes = _band_keys(chunk, config)
        # Take the bitwise complement so that the minimum identifies the highest doc_id.
        return keys, np.where(
            max_match_sizes > 0,
            ~chunk["doc_id"].to_numpy()[rows],
            np.iinfo(np.int64).max,
        )

    def build_postings(chunk: pa.RecordBatch, key_counts: KeyCounts) -> pa.RecordBatch:
        keys, rows, _ = _band_keys(chunk, config)
        shared = np.flatnonzero(key_counts.count(keys) > 1)
        probed = shared[
            ~key_counts.least_mark(keys[shared])
            > chunk["doc_id"].to_numpy()[rows[shared]]
        ]
        postings = chunk.select(["id", "doc_id", "size"]).take(rows[probed])
        return postings.append_column("key", pa.array(keys[probed].view(np.int64)))

    band_index = map_with_key_counts(
        regions,
        extract_keys,
        build_postings,
        "id long, doc_id long, size long, key long",
        "id",
        "shingles",
    )
    return band_index.toDF("partner", "first_doc_id", "size", "key")


def _get_probe_keys(probes: DataFrame, config: MatchConfig) -> DataFrame:
    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "shingles", _CHUNK_BYTES):
            keys, rows, max_match_sizes = _band_keys(chunk, config)
            id_columns = {name: chunk[name].take(rows) for name in ("id", "doc_id")}
            yield pa.record_batch(
                {**id_columns, "key": keys.view(np.int64), "room": max_match_sizes}
            ).filter(max_match_sizes > 0)

    return probes.mapInArrow(emit_keys, "id long, doc_id long, key long, room long")


def _search(tiled_regions: DataFrame, config: MatchConfig) -> DataFrame:
    """Compare probe regions (non-null ``words``) with the indexed regions (null ``words``) in the same ``tile``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (search_tiles(tiles, config) for tiles in whole_groups(batches, "tile"))

    # Rows are few but expensive to process, so their partitions must not be coalesced by size.
    num_partitions = int(
        tiled_regions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled_regions = tiled_regions.select(
        "tile", "id", "doc_id", "size", "shingles", "words"
    ).repartition(num_partitions, "tile")
    sorted_regions = tiled_regions.sortWithinPartitions(
        "tile", isnotnull("words"), "doc_id"
    )
    return sorted_regions.mapInArrow(
        search_partition, from_arrow_schema(SEARCH_RESULT_SCHEMA)
    )


def _group_indexed_regions(band_index: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per ``home`` and region ``id`` for the given distinct buckets.

    Near duplicates share dozens of buckets with the same ``home`` (earliest region). Buckets are therefore shuffled as
    id lists of bounded length, and are merged and deduplicated before being exploded into rows.
    """
    part = expr(f"partner div {_REGIONS_PER_LIST}").alias("part")
    id_lists = band_index.groupBy("key", "size", part).agg(
        collect_set("partner").alias("ids")
    )
    grouped = lookup(id_lists, buckets, ["key", "size"], "inner").groupBy(
        "home", "part"
    )
    merged = grouped.agg(array_distinct(flatten(collect_list("ids"))).alias("ids"))
    return merged.select("home", explode("ids").alias("id"))


def _assign_tiles(visits: DataFrame, tile_regions: int) -> DataFrame:
    """Split each ``home`` group into a grid, so that every probe shares one tile with every indexed region."""
    is_probe = isnotnull("words")
    probes_per_tile = max(tile_regions // _INDEXED_REGIONS_PER_PROBE, 1)
    grid_sizes = visits.groupBy("home").agg(
        ceil(count_if(is_probe) / probes_per_tile).alias("rows"),
        ceil(count_if(~is_probe) / tile_regions).alias("columns"),
    )
    assignments = lookup(visits, grid_sizes, "home")
    for axis, is_replicated in (("rows", ~is_probe), ("columns", is_probe)):
        hashed_index = array(pmod(xxhash64("id"), axis))
        all_indices = sequence(lit(0), col(axis) - 1)
        assignments = assignments.withColumn(
            axis, explode(when(is_replicated, all_indices).otherwise(hashed_index))
        )
    return assignments.withColumn("tile", xxhash64("home", "rows", "columns"))


def find_similar_passages(
    docs: DataFrame,
    known_spans: DataFrame,
    config: MatchConfig,
    tile_regions: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return spans to remove beyond ``known_spans``: ``doc_id``, byte ``start`` and ``end``, and ``first_doc_id``.

    A passage that is similar enough to one in an earlier document is removed from their first shared shingle to their
    last. ``docs`` has ``doc_id``, ``text`` and ``lone``, which flags each word that starts an unshared shingle.
    """
    scan_results = checkpoint(_find_duplicates_and_regions(docs, known_spans, config))
    exact_spans = scan_results.where("cut IS NOT NULL").select("doc_id", "cut.*")
    regions = scan_results.where("cut IS NULL").drop("cut")
    probes = regions.where("words IS NOT NULL")
    indexed_regions = regions.withColumn("words", lit(None).cast("binary"))
    if probes.isEmpty():
        return exact_spans
    band_index = checkpoint(_index_regions(regions, config))
    first_region = F.min(struct("first_doc_id", col("partner").alias("home"))).alias(
        "first"
    )
    earliest_per_bucket = checkpoint(
        band_index.groupBy("key", "size")
        .agg(first_region)
        .select("key", "size", "first.*")
    )

    def find_candidate_buckets(probe_regions: DataFrame) -> DataFrame:
        """Return the buckets to probe. A key has one per set size, so at most as many as a passage has shingles."""
        matches = lookup(
            _get_probe_keys(probe_regions, config), earliest_per_bucket, "key", "inner"
        )
        return matches.where("size <= room AND first_doc_id < doc_id").select(
            "id", "key", "size", "home"
        )

    earliest_candidates = lookup(
        find_candidate_buckets(probes)
        .selectExpr("id AS tile", "home AS id")
        .distinct(),
        indexed_regions,
        "id",
        "inner",
    )
    search_results = checkpoint(
        _search(
            earliest_candidates.unionByName(probes.withColumn("tile", col("id"))),
            config,
        )
    )
    unresolved = search_results.where("words IS NOT NULL").select("id", "words")
    if not unresolved.isEmpty():
        probes = checkpoint(regions.drop("words").join(unresolved, "id"))
        probed_buckets = checkpoint(find_candidate_buckets(probes))
        candidates = lookup(
            _group_indexed_regions(band_index, probed_buckets.drop("id").distinct()),
            indexed_regions,
            "id",
            "inner",
        )
        grouped_regions = checkpoint(
            candidates.unionByName(
                lookup(
                    probed_buckets.select("home", "id").distinct(),
                    probes,
                    "id",
                    "inner",
                )
            )
        )
        search_results = search_results.union(
            _search(_assign_tiles(grouped_regions, tile_regions), config)
        )
    return exact_spans.union(search_results.select("doc_id", inline("cuts")))
