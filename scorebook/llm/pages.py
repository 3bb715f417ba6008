"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages are sorted by host and URL path into equal-sized blocks, so large hosts do not cause data skew. Neighbours are
compared using only their line hashes, and their longest common subsequence is treated as the site template.
The template is removed, subject to the two corrections described in ``article``.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, regexp_extract, struct
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.article import extract_main_lines
from scorebook.llm.corpus import (
    long_id,
    deduplicate_by_id,
    read_corpus,
    sanitize_utf8,
    save_result,
    working_tables,
)
from scorebook.llm.markup import Outline
from scorebook.llm.text import split_batches
from scorebook.operators.joins import lookup
from scorebook.operators.sequences import with_previous

_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "differs": pa.bool_(),
        "nearness": pa.int64(),
        "shared": pa.list_(pa.int32()),
    }
)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.where(right == value, lengths[:-1] + 1, lengths[1:]), out=lengths[1:]
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using linear space (Hirschberg, 1975)."""
    pairs = []
    subproblems = [(np.arange(len(left)), np.arange(len(right)))]
    while subproblems:
        left_idx, right_idx = subproblems.pop()
        left_idx, right_idx = (
            left_idx[np.isin(left[left_idx], right[right_idx])],
            right_idx[np.isin(right[right_idx], left[left_idx])],
        )
        for _ in ("from the start", "from the end"):
            prefix_length = _common_prefix_length(left[left_idx], right[right_idx])
            pairs += zip(
                left_idx[:prefix_length].tolist(), right_idx[:prefix_length].tolist()
            )
            left_idx = left_idx[prefix_length:][::-1]
            right_idx = right_idx[prefix_length:][::-1]
        if len(left_idx) == 1:
            pairs += zip(
                left_idx.tolist(),
                right_idx[right[right_idx] == left[left_idx]].tolist(),
            )
        elif len(left_idx) and len(right_idx):
            first_half, second_half = np.array_split(left_idx, 2)
            suffix_lengths = _lcs_prefix_lengths(
                left[second_half][::-1], right[right_idx][::-1]
            )
            split = (
                _lcs_prefix_lengths(left[first_half], right[right_idx])
                + suffix_lengths[::-1]
            ).argmax()
            subproblems += [
                (first_half, right_idx[:split]),
                (second_half, right_idx[split:]),
            ]
    return sorted(pairs)


def _line_hashes(pages: DataFrame) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            outlines = map(Outline, batch["html"].to_pylist())
            hashes = [
                np.array(
                    [crc32(line.text.encode()) for line in page.lines], "u4"
                ).tobytes()
                for page in outlines
            ]
            yield batch.drop_columns("html").append_column("hashes", pa.array(hashes))

    host, path = (
        regexp_extract(sanitize_utf8("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    with_url_parts = pages.select(
        "page_id", lower(host).alias("host"), path.alias("path"), sanitize_utf8("html")
    )
    return with_url_parts.where("host != ''").mapInArrow(
        hash_lines, "page_id long, host string, path string, hashes binary"
    )


def find_shared_lines(pages: DataFrame) -> DataFrame:
    """For each page with a neighbour, return the indices of the lines they have in common as ``shared``.

    The neighbour is the previous or next page in path order. Prefer one that does not duplicate the whole page, then
    the one with the longer common path prefix, then the one with more shared lines.
    """

    def align_pair(row: dict) -> Iterator[dict]:
        page_pair = row, row["previous"]
        hashes = [np.frombuffer(page["hashes"], "u4") for page in page_pair]
        matches = longest_common_subsequence(*hashes)
        prefix_length = len(commonprefix([page["path"] for page in page_pair]))
        for i, page in enumerate(page_pair):
            values = (
                page["page_id"],
                len(matches) < len(hashes[i]),
                prefix_length,
                [match[i] for match in matches],
            )
            yield dict(zip(_ALIGNMENT_SCHEMA.names, values))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "hashes"):
            yield pa.RecordBatch.from_pylist(
                [record for row in batch.to_pylist() for record in align_pair(row)],
                _ALIGNMENT_SCHEMA,
            )

    with working_tables(pages.sparkSession) as checkpoint:
        paired = with_previous(
            checkpoint(_line_hashes(pages)), ["host"], ["path", "page_id"], ["hashes"]
        )
        aligned = paired.where("previous IS NOT NULL").mapInArrow(
            align_batches, from_arrow_schema(_ALIGNMENT_SCHEMA)
        )
        best_alignment = F.max(
            struct("differs", "nearness", F.size("shared"), "shared")
        )["shared"]
        return save_result(
            aligned.groupBy("page_id").agg(best_alignment.alias("shared"))
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` (one line per block) and ``n_chars``.

    Null or empty HTML yields empty text, and long pages are not truncated. Pages with no URL or no neighbour on their
    host are extracted using only their markup. Ties on path are broken by ID. Rows with a null ID are dropped, and
    duplicate IDs keep the maximum ``html`` value. Empty input returns no rows, and extra columns are ignored.
    """

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            rows = zip(batch["html"].to_pylist(), batch["shared"].to_pylist())
            texts = [
                "\n".join(extract_main_lines(Outline(html), set(shared or ())))
                for html, shared in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    pages = deduplicate_by_id(
        pages.select(long_id("page_id"), col("url").cast("string"), "html"),
        "page_id",
        "html",
    )
    with_shared_lines = lookup(
        pages.select("page_id", "url", sanitize_utf8("html")),
        find_shared_lines(pages),
        "page_id",
    )
    texts = with_shared_lines.mapInArrow(
        extract_text, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, with site boilerplate removed."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
