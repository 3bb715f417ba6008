"""Remove near-duplicates of earlier lines with an exact set-similarity join (PPJoin; Xiao et al., 2008).

Each line's words are sorted by corpus frequency, rarest first. Similar lines must share a word in their prefixes, so
only prefixes are indexed. Candidate pairs from a posting list must also pass a length filter, a positional filter and a
bitmap filter (Sandes et al., 2020), none of which has false negatives. Remaining pairs are verified on their word sets.

One match is enough to remove a line, so the join avoids enumerating all pairs. Exact duplicates are dropped first. Each
line then verifies the best of its first candidates, with long posting lists split into slices. Only unresolved lines
search exhaustively, in lists partitioned by line size and a second word, so the cost does not grow with word frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_count,
    bit_get,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from scorebook.llm.arrays import (
    sort_and_deduplicate,
    sizes_to_offsets,
    hash_lists,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    slices_by_weight,
    unpack_binary,
)
from scorebook.llm.clusters import prefix_lengths
from scorebook.llm.corpus import (
    CheckpointFn,
    long_id,
    deduplicate_by_id,
    read_corpus,
    save_result,
    working_tables,
)
from scorebook.llm.prefix_lists import (
    INDEXED,
    PROBES,
    NUM_SLOTS,
    Postings,
    Prefixes,
    Tiling,
    rank_by_frequency,
    is_repeated,
    slice_counts,
    hash_slots,
)
from scorebook.llm.tally import (
    KeyCounts,
    bucket_keys,
    map_with_key_counts,
    choose_partition_count,
)
from scorebook.llm.text import Texts, split_batches
from scorebook.operators.joins import lookup, union_all

MIN_PERCENT = 80
# A posting list slice is at most roughly the size of a bucket.
LINES_PER_SLICE = 2**18

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_BUCKET_BYTES = 8 * 2**20
_PAGE_LINES = 64
_PAIR_BATCH_SIZE = 2**16

# ``room`` is the line's word count from this word onward: the maximum overlap if this is the first shared word.
_ENTRY_DTYPE = np.dtype(
    {
        "names": ["bits", "list", "doc_id", "line_no", "size", "room", "role"],
        "formats": ["2u8", "u4", "i8", "u4", "u4", "u4", "u1"],
    }
)


def _word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, None]:
    texts = Texts(pc.ascii_lower(batch["text"]))
    return texts.hashes(texts.tokens()), None


def _build_bitmaps(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a 128-bit XOR bitmap per word set. Hamming distance is a lower bound on the sets' symmetric difference."""
    bit_masks = np.uint64(1) << (words & np.uint64(63))
    is_upper = words >> np.uint64(6) & np.uint64(1)
    combined, upper = (
        np.bitwise_xor.reduceat(bits, offsets[:-1])
        for bits in (bit_masks, bit_masks * is_upper)
    )
    return np.column_stack([combined ^ upper, upper])


def _compute_signatures(docs: DataFrame, percent: int, slice_lines: int) -> DataFrame:
    """Compute the ``digest``, ``size``, ``bitmap`` and ``prefix`` of each non-blank line's word set.

    The prefix omits words that occur only once. A line is ``sliced`` if any remaining prefix word has a posting list
    with multiple slices. For these lines, ``next_word`` is the first word after the prefix, or 0 if there is none.
    Lines that can match on a single shared word have none, so they share 0 as their second word.
    """

    def compute_batch_signatures(
        batch: pa.RecordBatch, word_counts: KeyCounts
    ) -> pa.RecordBatch:
        texts = Texts(pc.ascii_lower(batch["text"]))
        tokens, lines = texts.tokens(), texts.lines()
        cumulative_words = np.searchsorted(tokens.starts, lines.ends)
        non_blank = np.flatnonzero(np.diff(cumulative_words, prepend=0))
        hashes = texts.hashes(tokens)
        words, offsets = sort_and_deduplicate(
            rank_by_frequency(hashes, word_counts.count(hashes)),
            np.append(0, cumulative_words[non_blank]),
        )
        sizes = np.diff(offsets)
        doc_idx = parent_indices(lines.bounds)[non_blank]
        lengths = prefix_lengths(sizes, percent)
        prefix = words[concat_ranges(offsets[:-1], lengths)]
        prefix_offsets = sizes_to_offsets(lengths)
        repeated = is_repeated(prefix)
        sliced = slice_counts(prefix[prefix_offsets[1:] - 1], slice_lines) > 1
        next_words = words.take(offsets[:-1] + lengths, mode="clip").view(np.int64)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[doc_idx],
                "line_no": non_blank - lines.bounds[doc_idx],
                "digest": hash_lists(words, offsets),
                "size": sizes,
                "bitmap": pack_binary(
                    _build_bitmaps(words, offsets).ravel(), 2 * np.arange(len(offsets))
                ),
                "prefix": pack_binary(
                    prefix[repeated], sizes_to_offsets(repeated)[prefix_offsets]
                ),
                "sliced": sliced,
                "next_word": np.where(sliced & (lengths < sizes), next_words, 0),
            }
        )

    signature_schema = "digest binary, size long, bitmap binary, prefix binary, sliced boolean, next_word long"
    return map_with_key_counts(
        docs,
        _word_hashes,
        compute_batch_signatures,
        f"doc_id long, line_no long, {signature_schema}",
    )


def _pack_postings(
    batch: pa.RecordBatch, postings: Postings, role: int, buckets: int
) -> pa.RecordBatch:
    """Group postings by bucket and return one row of packed entries per bucket."""
    keys = bucket_keys(postings.keys, buckets)
    order = np.argsort(keys >> 32 << 32 | np.arange(len(keys)))
    lines = np.zeros(len(batch), _ENTRY_DTYPE)
    for name in (*_LINE_KEY, "size"):
        lines[name] = batch[name].to_numpy()
    lines["bits"], lines["role"] = (
        unpack_binary(batch["bitmap"], np.uint64)[0].reshape(-1, 2),
        role,
    )
    entries = lines.take(postings.rows[order])
    keys = keys[order]
    entries["list"], entries["room"] = keys.astype(np.uint32), postings.rooms[order]
    offsets = run_offsets(keys >> 32)
    return pa.record_batch(
        {"bucket": keys[offsets[:-1]] >> 32, "entries": pack_binary(entries, offsets)}
    )


class _PostingLists:
    """The entries of one bucket, sorted by posting list and line size."""

    def __init__(self, entries: np.ndarray, percent: int):
        keys = entries["list"].astype(np.int64) << 31 | entries["size"]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.bits = [half.copy()[order] for half in entries["bits"].T]
        self.percent = percent
        max_overlaps, self.sizes, self.doc_ids, self.line_nos, self.roles = (
            entries[name].astype(np.int64)[order]
            for name in ("room", "size", "doc_id", "line_no", "role")
        )
        # The length filter gives a lower bound on a candidate's size, and the positional filter an upper bound.
        self.smallest, self.largest = (
            -(-percent * self.sizes // 100),
            max_overlaps * (100 + percent) // percent - self.sizes,
        )

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return sum(
            np.bitwise_count(half[left] ^ half[right]) for half in self.bits
        ).astype(np.int64)

    def _passes(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass the filters and whose candidate is an earlier, indexed line."""
        pair_idx = np.flatnonzero(self.largest[candidates] >= self.sizes[probes])
        left = probes[pair_idx]
        right = candidates[pair_idx]
        sizes = self.sizes[left] + self.sizes[right]
        pair_idx = pair_idx[
            (100 + self.percent) * self._distances(left, right)
            <= (100 - self.percent) * sizes
        ]
        left = probes[pair_idx]
        right = candidates[pair_idx]
        same_doc = self.doc_ids[right] == self.doc_ids[left]
        is_earlier = np.where(
            same_doc,
            self.line_nos[right] < self.line_nos[left],
            self.doc_ids[right] < self.doc_ids[left],
        )
        return pair_idx[is_earlier & (self.roles[right] & INDEXED > 0)]

    def candidates(self, exhaustive: bool) -> Iterator[np.ndarray]:
        """Yield rows of line key, earlier line key and distance. Unless ``exhaustive``, probes stop early on a hit."""
        probes = np.flatnonzero(self.roles & PROBES)
        list_keys = self.keys[probes] - self.sizes[probes]
        cursors = np.searchsorted(self.keys, list_keys + self.smallest[probes])
        ends = np.searchsorted(self.keys, list_keys + self.largest[probes], "right")
        max_step = 1
        while (active := cursors < ends).any():
            probes = probes[active]
            cursors = cursors[active]
            ends = ends[active]
            steps = np.minimum(ends - cursors, max_step)
            for chunk in slices_by_weight(steps, _PAIR_BATCH_SIZE):
                probe_idx = np.arange(chunk.start, chunk.stop).repeat(steps[chunk])
                candidates = concat_ranges(cursors[chunk], steps[chunk])
                hits = self._passes(probes[probe_idx], candidates)
                pairs = probes[probe_idx[hits]], candidates[hits]
                key_columns = (
                    column[side]
                    for side in pairs
                    for column in (self.doc_ids, self.line_nos)
                )
                yield np.column_stack([*key_columns, self._distances(*pairs)])
                if not exhaustive:
                    ends[probe_idx[hits]] = 0
            cursors, max_step = cursors + steps, 2 * max_step


@dataclass(frozen=True)
class _PostingPartitioner:
    """Partitions line postings into buckets by posting list key."""

    percent: int
    slice_lines: int

    def _prefixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Prefixes]]:
        return (
            (batch, Prefixes(batch, self.percent, self.slice_lines))
            for batch in split_batches(batches, "prefix")
        )

    def _deal(
        self,
        lines: DataFrame,
        postings_fn: Callable[[Prefixes, int], Iterable[Postings]],
        role: int,
        total_entries: int,
    ) -> DataFrame:
        num_buckets = choose_partition_count(
            lines, total_entries * _ENTRY_DTYPE.itemsize, _BUCKET_BYTES
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, prefixes in self._prefixes(batches):
                yield from (
                    _pack_postings(batch, postings, role, num_buckets)
                    for postings in postings_fn(prefixes, role)
                    if len(postings.rows)
                )

        return lines.mapInArrow(pack_partition, "bucket long, entries binary")

    def _sieve_for(self, probes: DataFrame) -> np.ndarray:
        """Build a fixed-size, single-hash Bloom filter over the probes' words and posting list keys.

        False positives are rare as long as there are few probes.
        """

        def find_occupied_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            occupied = np.zeros(NUM_SLOTS, bool)
            for _, prefixes in self._prefixes(batches):
                occupied[hash_slots(prefixes.words)] = True
                for postings in prefixes.in_all_lists(PROBES):
                    occupied[hash_slots(postings.keys)] = True
            yield pa.record_batch({"slot": np.flatnonzero(occupied)})

        bloom_filter = np.zeros(NUM_SLOTS, bool)
        bloom_filter[
            probes.mapInArrow(find_occupied_slots, "slot long")
            .distinct()
            .toArrow()["slot"]
            .to_numpy()
        ] = True
        return bloom_filter

    def _tiling(
        self, lines_by_role: dict[int, DataFrame], bloom_filter: np.ndarray
    ) -> tuple[Tiling, int]:
        """Measure the posting lists of frequent words. Return their tiling and total entry count after tiling."""

        def count_postings(role: int, count_col: str) -> DataFrame:
            def count_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for _, prefixes in self._prefixes(batches):
                    for postings in _filter_postings(
                        prefixes, role, bloom_filter, prefixes.is_frequent
                    ):
                        keys, counts = np.unique(
                            postings.keys.view(np.int64), return_counts=True
                        )
                        yield pa.record_batch({"list": keys, count_col: counts})

            return (
                lines_by_role[role]
                .filter("sliced")
                .mapInArrow(count_partition, f"list long, {count_col} long")
            )

        count_cols = {INDEXED: "indexed", PROBES: "probes"}
        list_sizes = union_all(
            count_postings(*side) for side in count_cols.items()
        ).groupBy("list")
        list_sizes = list_sizes.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols.values())
        )
        index_slices, probe_slices = (
            greatest(ceil(col(name) / self.slice_lines), lit(1))
            for name in count_cols.values()
        )
        # Lists that need no splitting aggregate into one row, so the driver collects at most NUM_SLOTS + 1 rows.
        slot = (
            when(index_slices * probe_slices > 1, pmod("list", lit(NUM_SLOTS)))
            .otherwise(-1)
            .alias("slot")
        )
        slot_stats = list_sizes.groupBy(slot).agg(
            F.max(index_slices),
            F.max(probe_slices),
            F.sum(list_sizes.indexed * probe_slices + list_sizes.probes * index_slices),
        )
        *tiling, entry_counts = (
            column.to_numpy() for column in slot_stats.toArrow().sort_by("slot").columns
        )
        return Tiling(*tiling), int(entry_counts.sum())

    def once_each(self, lines: DataFrame, num_prefix_words: int) -> DataFrame:
        """Assign each line to one slice of each prefix word's posting list, as both a probe and an indexed entry."""
        return self._deal(
            lines,
            lambda prefixes, _: [prefixes.in_drawn_slices()],
            INDEXED | PROBES,
            num_prefix_words,
        )

    def exhaustively(
        self, lines: DataFrame, unresolved: DataFrame, num_prefix_words: int
    ) -> DataFrame:
        """Co-locate each unresolved line with all its possible matches, in tiles of at most about two slices."""
        lines_by_role = {INDEXED: lines, PROBES: unresolved}
        bloom_filter = self._sieve_for(unresolved)
        tiling, num_entries = self._tiling(lines_by_role, bloom_filter)

        def tile_postings(prefixes: Prefixes, role: int) -> Iterator[Postings]:
            for postings in _filter_postings(prefixes, role, bloom_filter):
                yield from tiling.spread(postings, prefixes.draws, role)

        return union_all(
            self._deal(df, tile_postings, role, num_prefix_words + num_entries)
            for role, df in lines_by_role.items()
        )


def _filter_postings(
    prefixes: Prefixes,
    role: int,
    bloom_filter: np.ndarray,
    mask: np.ndarray | bool = True,
) -> Iterator[Postings]:
    for postings in prefixes.in_all_lists(
        role, mask & bloom_filter[hash_slots(prefixes.words)]
    ):
        yield postings.pick(bloom_filter[hash_slots(postings.keys)])


def _candidate_pairs(
    bucketed_postings: DataFrame, percent: int, exhaustive: bool
) -> DataFrame:
    """Return candidate (line, earlier line) pairs with their bitmap ``distance``. May contain duplicate pairs."""
    columns = [*_LINE_KEY, *_EARLIER_LINE_KEY, "distance"]

    def search_bucket(bucket: pa.Table) -> pa.Table:
        candidates = _PostingLists(
            unpack_binary(bucket["entries"], _ENTRY_DTYPE)[0], percent
        ).candidates(exhaustive)
        return pa.table(
            list(
                np.concatenate([np.empty((0, len(columns)), np.int64), *candidates]).T
            ),
            names=columns,
        )

    return bucketed_postings.groupBy("bucket").applyInArrow(
        search_bucket, ", ".join(f"{name} long" for name in columns)
    )


def _verify_candidates(
    pairs: DataFrame, docs: DataFrame, percent: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity with any candidate meets the threshold."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_sets = (
                (set(line.as_py().lower().split()) for line in batch[name])
                for name in ("line", "earlier_line")
            )
            is_similar = [
                100 * len(left & right) >= percent * len(left | right)
                for left, right in zip(*word_sets)
            ]
            yield batch.select(_LINE_KEY).filter(pa.array(is_similar, pa.bool_()))

    line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
    line_nos_by_doc = line_keys.groupBy("doc_id").agg(
        collect_set("line_no").alias("wanted")
    )
    candidate_docs = lookup(docs, line_nos_by_doc, "doc_id", "inner", 2 * pairs.count())
    selected_lines = transform(
        "wanted",
        lambda line_no: struct(
            line_no, get("lines", line_no.cast("int")).cast("binary")
        ),
    )
    split_docs = candidate_docs.withColumn("lines", split("text", "\n"))
    line_texts = checkpoint(
        split_docs.select("doc_id", inline(selected_lines)).toDF(*_LINE_KEY, "line")
    )
    text_pairs = lookup(
        lookup(
            pairs,
            line_texts.toDF(*_EARLIER_LINE_KEY, "earlier_line"),
            _EARLIER_LINE_KEY,
        ),
        line_texts,
        _LINE_KEY,
    )
    return checkpoint(
        text_pairs.mapInArrow(verify_partition, "doc_id long, line_no long").distinct()
    )


def _find_original_lines(docs: DataFrame, percent: int, slice_lines: int) -> DataFrame:
    """Return the non-blank lines that match no earlier line, as one bit ``mask`` per document ``page``."""
    with working_tables(docs.sparkSession) as checkpoint:
        # Spark also applies this window limit map-side, so heavily duplicated lines do not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("digest").orderBy(*_LINE_KEY)
        )
        ranked = _compute_signatures(docs, percent, slice_lines).withColumn(
            "turn", row_number
        )
        lines = checkpoint(ranked.filter("turn = 1").drop("digest", "turn"))
        num_prefix_words = (
            lines.agg(F.sum(expr(f"size * {100 - percent:d} div 100 + 1"))).first()[0]
            or 0
        )
        partitioner = _PostingPartitioner(percent, slice_lines)

        candidates = _candidate_pairs(
            partitioner.once_each(lines, num_prefix_words), percent, exhaustive=False
        ).groupBy(*_LINE_KEY)
        pairs = checkpoint(
            candidates.agg(
                F.min(struct("distance", *_EARLIER_LINE_KEY)).alias("best")
            ).select(*_LINE_KEY, "best.*")
        )
        matched = _verify_candidates(pairs, docs, percent, checkpoint)
        partially_searched = pairs.select(*_LINE_KEY).union(
            lines.filter("sliced").select(*_LINE_KEY)
        )
        unmatched = checkpoint(
            lookup(partially_searched.distinct(), matched, _LINE_KEY, "left_anti")
        )
        if num_unmatched := unmatched.count():
            unresolved = checkpoint(
                lookup(lines, unmatched, _LINE_KEY, "left_semi", num_unmatched)
            )
            bucketed_postings = partitioner.exhaustively(
                lines, unresolved, num_prefix_words
            )
            pairs = checkpoint(
                _candidate_pairs(bucketed_postings, percent, exhaustive=True).distinct()
            )
            matched = matched.union(
                _verify_candidates(pairs, docs, percent, checkpoint)
            )

        originals = lookup(
            lines.select(*_LINE_KEY), matched, _LINE_KEY, "left_anti", matched.count()
        )
        mask = expr(f"bit_or(shiftleft(1L, int(line_no % {_PAGE_LINES})))").alias(
            "mask"
        )
        return save_result(
            originals.groupBy("doc_id", expr(f"line_no div {_PAGE_LINES} AS page")).agg(
                mask
            )
        )


def _masks_by_document(page_masks: DataFrame) -> DataFrame:
    by_doc = page_masks.groupBy("doc_id").agg(
        map_from_entries(collect_list(struct("page", "mask"))).alias("by_page"),
        sequence(lit(0), F.max("page")).alias("pages"),
        F.sum(bit_count("mask")).alias("n_originals"),
    )
    masks = transform("pages", lambda page: try_element_at("by_page", page))
    return by_doc.select("doc_id", "n_originals", masks.alias("masks"))


def _should_keep_line(line: Column, line_no: Column) -> Column:
    """Return whether a line is original or blank. Checking the first character skips the regex for most lines."""
    is_original = (
        bit_get(
            get("masks", (line_no / _PAGE_LINES).cast("int")), line_no % _PAGE_LINES
        )
        == 1
    )
    return is_original | ((F.ascii(line) <= ord(" ")) & ~line.rlike(_WORD_PATTERN))


def remove_similar_lines(
    docs: DataFrame, min_percent: int = MIN_PERCENT, slice_lines: int = LINES_PER_SLICE
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add the ``n_lines`` and ``n_removed_lines`` columns.

    Lines are split on line feeds and words on ASCII whitespace, with A-Z lowercased. A line is removed if its word
    set has a Jaccard similarity of at least ``min_percent`` (inclusive) with any earlier input line, ordered by
    ``doc_id`` and then position. Blank lines are kept but not counted.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with a null id are dropped; for
    duplicate ids, the row with the greatest text is kept. Empty input returns no rows. Other columns pass through,
    except existing ``n_lines`` and ``n_removed_lines`` columns, which are replaced.
    """
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("doc_id", "text", "n_lines", "n_removed_lines")
    ]
    unique_docs = deduplicate_by_id(docs).select(
        long_id(), col("text").cast("string"), struct("*").alias("row")
    )
    page_masks = _find_original_lines(
        unique_docs.select("doc_id", "text"), min_percent, slice_lines
    )

    unique_docs = unique_docs.withColumn("row", unique_docs.row.dropFields("text"))
    with_masks = lookup(
        unique_docs,
        _masks_by_document(page_masks),
        "doc_id",
        at_most=page_masks.count(),
    )
    # Use a generator so the split is evaluated once; a plain column would be recomputed by every downstream filter.
    split_docs = with_masks.withColumn("lines", explode(array(split("text", "\n"))))
    split_docs = split_docs.withColumn("kept", F.filter("lines", _should_keep_line))
    num_removed = zeroifnull(array_size("lines") - array_size("kept")).cast("long")
    return split_docs.select(
        "doc_id",
        array_join("kept", "\n").alias("text"),
        *(split_docs.row[name].alias(name) for name in passthrough_cols),
        (zeroifnull("n_originals") + num_removed).alias("n_lines"),
        num_removed.alias("n_removed_lines"),
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and remove lines with at least 80% Jaccard similarity to an earlier line."""
    return remove_similar_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
