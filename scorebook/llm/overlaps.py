"""Compare regions of consecutive passages by the exact Jaccard similarity of their shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from scorebook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    run_offsets,
    sliding_min,
    unpack_binary,
)

# ``old``: the shingle starting at this word also occurs in an earlier document.
# ``room``: upper bound on the shingle count of an earlier match for the passage starting here, or 0 if none can match.
WORD_DTYPE = np.dtype(
    [("start", "i4"), ("end", "i4"), ("room", "i4"), ("old", "?"), ("cut", "?")]
)
CUT_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "end", "first_doc_id")])
SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "doc_id": pa.int64(),
        "words": pa.binary(),
        "cuts": pa.list_(CUT_TYPE),
        "verified": pa.int64(),
    }
)

_SMALL_CANDIDATE_COUNT = 4
_CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchConfig:
    shingle_words: int
    min_words: int
    passage_words: int
    percent: int
    bands: int
    rows: int

    @property
    def passage_shingles(self) -> int:
        return self.passage_words - self.shingle_words + 1

    def multipliers(self) -> np.ndarray:
        """Return each band's odd multipliers, used as MinHash permutations of the 32-bit shingles."""
        return (
            mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | np.uint32(1)
        ).reshape(self.bands, -1)

    def may_link(
        self, is_singleton: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Flag the ranges with few enough singletons (shingles seen only once) to reach the similarity threshold."""
        prefix_sums = sizes_to_offsets(is_singleton)
        return (
            100 * (prefix_sums[starts + sizes] - prefix_sums[starts])
            <= (100 - self.percent) * sizes
        )


def coverage_depth(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Count the ranges that cover each position."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )[:length]


def first_occurrence_ranges(
    shingles: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle, return the range of passages in which it is the first occurrence of its value."""
    positions = np.arange(len(shingles))
    order = np.argsort(shingles, kind="stable")
    duplicates = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
    prev_occurrence_ends = np.zeros(len(shingles), np.int64)
    prev_occurrence_ends[order[duplicates + 1]] = order[duplicates] + 1
    ends = np.minimum(positions + 1, max(len(shingles) - window_size + 1, 0))
    return (
        np.minimum(np.maximum(prev_occurrence_ends, positions - window_size + 1), ends),
        ends,
    )


def _spans_uncut_words(
    is_shared: np.ndarray,
    is_cut: np.ndarray,
    passage_starts: np.ndarray,
    config: MatchConfig,
) -> np.ndarray:
    """Flag passages with an uncut word from their first shared shingle through their last. ``is_shared`` may be 2-D."""
    positions = np.arange(is_shared.shape[-1])
    uncut_prefix_sums = sizes_to_offsets(~is_cut)
    starts = np.minimum.accumulate(
        np.where(is_shared, positions, len(is_cut))[..., ::-1], axis=-1
    )[..., ::-1][..., passage_starts]
    ends = np.maximum.accumulate(positions * is_shared, axis=-1)[
        ..., passage_starts + config.passage_shingles - 1
    ]
    return uncut_prefix_sums[ends + config.shingle_words] > uncut_prefix_sums[starts]


def active_overlap_bounds(
    words: np.ndarray, passage_starts: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return each passage's ``room`` bound, or 0 if all words from its first ``old`` shingle through its last are cut."""
    return words["room"][passage_starts] * _spans_uncut_words(
        words["old"], words["cut"], passage_starts, config
    )


class _ProbeRegion:
    """A region being checked for duplicate text. ``cuts`` accumulates the byte ranges to remove."""

    def __init__(self, shingles: np.ndarray, words: np.ndarray, config: MatchConfig):
        self.shingles = shingles
        self.words = words.copy()
        self.layout = config
        self.firsts = np.arange(len(words) - config.passage_words + 1)
        self._counted_by = first_occurrence_ranges(shingles, config.passage_shingles)
        self._sizes = coverage_depth(*self._counted_by, len(self.firsts))
        self.cuts = []
        self.verified = 0
        self.is_settled = False

    @cached_property
    def _membership(self) -> np.ndarray:
        starts, ends = self._counted_by
        return (
            (starts[:, None] <= self.firsts) & (self.firsts < ends[:, None])
        ).astype(np.float32)

    def may_lose(self, is_shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Flag (candidate, passage) pairs that could cut more words, given shared shingles and minimum set sizes."""
        overlap = (is_shared.astype(np.float32) @ self._membership).astype(np.int64)
        percent = self.layout.percent
        meets_threshold = (100 + percent) * overlap >= percent * (
            self._sizes + np.maximum(sizes[:, None], overlap)
        )
        return meets_threshold & _spans_uncut_words(
            is_shared, self.words["cut"], self.firsts, self.layout
        )

    def _repeated_words(self, other_shingles: np.ndarray) -> np.ndarray:
        """Compare every passage with every passage of another region, and return a mask of the duplicate words."""
        window_size = self.layout.passage_shingles
        percent = self.layout.percent
        is_shared = ~sliding_min(other_shingles[:, None] != self.shingles, window_size)
        size_sums = (
            coverage_depth(
                *first_occurrence_ranges(other_shingles, window_size), len(is_shared)
            )[:, None]
            + self._sizes
        )
        overlap = (is_shared.astype(np.float32) @ self._membership).astype(np.int64)
        other_idx, probe_idx = np.nonzero(
            (100 + percent) * overlap >= percent * size_sums
        )
        common = sliding_window_view(is_shared, window_size, axis=1)[
            other_idx, probe_idx
        ]
        starts = probe_idx + common.argmax(axis=1)
        ends = probe_idx + self.layout.passage_words - common[:, ::-1].argmax(axis=1)
        return coverage_depth(starts, ends, len(self.words)) > 0

    def verify(self, other_shingles: np.ndarray, doc_id: int) -> None:
        words = self.words
        is_duplicate = self._repeated_words(other_shingles)
        self.verified += 1
        if (is_duplicate & ~words["cut"]).any():
            words["cut"] |= is_duplicate
            for start, end in np.flatnonzero(
                np.diff(is_duplicate, prepend=False, append=False)
            ).reshape(-1, 2):
                self.cuts.append(
                    (int(words["start"][start]), int(words["end"][end - 1]), doc_id)
                )
            self.is_settled = not active_overlap_bounds(
                words, self.firsts, self.layout
            ).any()


class _IndexedRegions:
    """An inverted index over the build-side regions of one tile, ordered by document ID."""

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
    ):
        self._shingles = shingles[offsets[0] : offsets[-1]]
        self._bounds = offsets - offsets[0]
        self._doc_ids, self._sizes = doc_ids, sizes

    @cached_property
    def _postings(self) -> np.ndarray:
        postings = np.sort(
            self._shingles.astype(np.int64) << 31 | parent_indices(self._bounds)
        )
        return postings[run_offsets(postings)[:-1]]

    def _candidates(self, probe: _ProbeRegion, num_earlier: int) -> Iterator[int]:
        """Lazily yield the regions among the first ``num_earlier`` that could still cut words from the probe.

        Regions containing the rarest relevant shingle are visited first. A shingle is dropped once its posting list is
        exhausted, and the search stops when the remaining shingles cannot match, so long posting lists are rarely read.
        """
        postings = self._postings
        keys = probe.shingles.astype(np.int64) << 31
        starts = np.searchsorted(postings, keys)
        ends = np.searchsorted(postings, keys + num_earlier)
        remaining = ends - starts
        visited = np.zeros(num_earlier, bool)
        batch_size = _SMALL_CANDIDATE_COUNT
        min_size = self._sizes[:num_earlier].min(keepdims=True)
        while len(
            passage_starts := np.flatnonzero(
                probe.may_lose(remaining[None] > 0, min_size)
            )
        ):
            relevant = np.flatnonzero(
                coverage_depth(
                    passage_starts,
                    passage_starts + probe.layout.passage_shingles,
                    len(keys),
                )
                * remaining
            )
            rarest = relevant[remaining[relevant].argmin()]
            batch_size = min(4 * batch_size, _CANDIDATE_BATCH_SIZE)
            rows = postings[starts[rarest] : ends[rarest]] - keys[rarest]
            rows = rows[~visited[rows]][:batch_size]
            lookup_keys = keys + rows[:, None]
            is_shared = (
                postings.take(np.searchsorted(postings, lookup_keys), mode="clip")
                == lookup_keys
            )
            visited[rows], remaining = True, remaining - is_shared.sum(axis=0)
            while len(rows) and len(
                eligible := np.flatnonzero(
                    probe.may_lose(is_shared, self._sizes[rows]).any(axis=1)
                )
            ):
                yield rows[eligible[0]]
                rows = rows[eligible[1:]]
                is_shared = is_shared[eligible[1:]]

    def cut(self, probe: _ProbeRegion, doc_id: int) -> None:
        """Verify the probe against regions from earlier documents, recording duplicate ranges in its ``cuts``."""
        num_earlier = np.searchsorted(self._doc_ids, doc_id)
        for row in (
            range(num_earlier)
            if num_earlier <= _SMALL_CANDIDATE_COUNT
            else self._candidates(probe, num_earlier)
        ):
            probe.verify(
                self._shingles[self._bounds[row] : self._bounds[row + 1]],
                int(self._doc_ids[row]),
            )
            if probe.is_settled:
                return


def search_tiles(tiles: pa.RecordBatch, config: MatchConfig) -> pa.RecordBatch:
    """Return each probe's ``cuts``, its ``words`` if more could still be cut, and the number of regions ``verified``.

    Each ``tile`` must list its indexed regions first, sorted by ``doc_id``, then its probes. Only probes have ``words``.
    """
    shingles, offsets = unpack_binary(tiles["shingles"], np.uint32)
    words, word_offsets = unpack_binary(tiles["words"].fill_null(b""), WORD_DTYPE)
    ids, doc_ids, sizes, tile_ids = (
        tiles[name].to_numpy() for name in ("id", "doc_id", "size", "tile")
    )
    results = []
    is_indexed = np.diff(word_offsets) == 0
    for start, end in pairwise(run_offsets(tile_ids).tolist()):
        probe_start = start + np.count_nonzero(is_indexed[start:end])
        index = _IndexedRegions(
            shingles,
            offsets[start : probe_start + 1],
            doc_ids[start:probe_start],
            sizes[start:probe_start],
        )
        for row in range(probe_start, end):
            row_slices = slice(*offsets[row : row + 2]), slice(
                *word_offsets[row : row + 2]
            )
            index.cut(
                probe := _ProbeRegion(
                    shingles[row_slices[0]], words[row_slices[1]], config
                ),
                doc_ids[row],
            )
            pending_words = None if probe.is_settled else probe.words.tobytes()
            results.append(
                dict(
                    zip(
                        SEARCH_RESULT_SCHEMA.names,
                        (
                            ids[row],
                            doc_ids[row],
                            pending_words,
                            probe.cuts,
                            probe.verified,
                        ),
                    )
                )
            )
    return pa.RecordBatch.from_pylist(results, SEARCH_RESULT_SCHEMA)
