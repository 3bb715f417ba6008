"""Quality filtering with weak supervision: heuristic rules act as labeling functions, weighted by estimated accuracy.

Each rule votes good or bad on a text, or abstains. Spark counts the occurrences of each vote pattern, and
expectation-maximisation over those counts estimates each rule's accuracy on good and on bad texts without any
labels (Dawid and Skene, 1979). Texts are filtered by posterior probability, so no single weak rule is a hard filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, struct, when

from scorebook.llm.arrays import (
    sort_and_deduplicate,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)
from scorebook.llm.corpus import long_id, read_corpus, sanitize_utf8, save_result
from scorebook.llm.text import WORD_BYTE_MASK, Spans, Texts, split_batches, hash_ngrams

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Limits the size of the vote pattern table, which has at most 3 ** rules rows.
MAX_RULES = 12

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = list(b".!?\"')")
# ASCII letters, and the leading bytes of the UTF-8 ranges that contain mostly letters.
_LETTER_BYTE_MASK = bytes(
    chr(byte).isalpha() if byte < 128 else 0xC3 <= byte <= 0xED and byte != 0xE2
    for byte in range(256)
)
_BYTE_CLASSES = {
    "word_chars": [
        byte for byte in range(256) if WORD_BYTE_MASK[byte] and not 0x80 <= byte < 0xC0
    ],
    "n_symbols": list(_SYMBOLS),
    "n_letters": [byte for byte in range(256) if _LETTER_BYTE_MASK[byte]],
    "n_capitals": list(range(ord("A"), ord("Z") + 1)),
    "n_digits": list(b"0123456789"),
}
_WORD_METRICS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_letter_words",
    "n_repeat_words",
)
_LINE_METRICS = ("n_lines", "n_dup_lines", "n_ended_lines")
TEXT_METRICS = (*_BYTE_CLASSES, *_WORD_METRICS, *_LINE_METRICS)

# Label model priors, and their strength as a pseudo-count of texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_TEXTS = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates on the text metrics. It abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad), -1)
            .when(expr(self.good) & (col("n_words") > 0), 1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "word_length",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule(
        "letter_words",
        "n_letter_words >= 0.9 * n_words",
        "n_letter_words < 0.8 * n_words",
    ),
    Rule(
        "letters",
        "n_letters >= 0.9 * word_chars",
        "n_letters + n_digits < 0.8 * word_chars",
    ),
    Rule("capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.3 * n_letters"),
    Rule("digits", "n_digits <= 0.05 * word_chars", "n_digits > 0.25 * word_chars"),
    Rule(
        "function_words",
        "n_short_words >= 0.2 * n_words",
        "n_words >= 30 AND n_short_words < 0.1 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words >= 0.4 * n_words",
        "n_distinct_words < least(0.25 * n_words, 500)",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words <= 0.15 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
        "n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines >= 0.9 * n_lines",
        "n_ended_lines < 0.5 * n_lines",
    ),
)


def _repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    trigram_counts = np.maximum(np.diff(offsets) - 2, 0)
    starts = concat_ranges(offsets[:-1], trigram_counts)
    keys = hash_ngrams(hashes, 3)[starts] + mix64(
        np.arange(len(trigram_counts))
    ).repeat(trigram_counts)
    _, key_indices, occurrences = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[occurrences[key_indices] > 1, None] + np.arange(3)] = True
    return is_repeated


def _compute_byte_metrics(texts: Texts) -> list[np.ndarray]:
    histograms = np.stack(
        [
            np.bincount(texts.bytes[start:end], minlength=256)
            for start, end in pairwise(texts.bounds)
        ]
    )
    return [
        histograms[:, byte_values].sum(axis=1) for byte_values in _BYTE_CLASSES.values()
    ]


def _compute_word_metrics(texts: Texts, words: Spans) -> list[np.ndarray]:
    hashes = texts.hashes(words)
    has_letter = np.maximum.reduceat(texts.classes(_LETTER_BYTE_MASK), words.starts) > 0
    masks = (
        has_letter & (words.ends - words.starts <= 3),
        has_letter,
        _repeated_words(hashes, words.bounds),
    )
    distinct_counts = np.diff(sort_and_deduplicate(hashes, words.bounds)[1])
    return [
        np.diff(words.bounds),
        distinct_counts,
        *(segment_sums(mask, words.bounds) for mask in masks),
    ]


def _compute_line_metrics(texts: Texts, words: Spans) -> list[np.ndarray]:
    lines = texts.lines()
    cumulative_words = np.searchsorted(words.starts, lines.ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    offsets = sizes_to_offsets(has_words)[lines.bounds]
    distinct_counts = np.diff(
        sort_and_deduplicate(texts.hashes(lines)[has_words], offsets)[1]
    )
    ends_sentence = np.isin(
        texts.bytes[words.ends[cumulative_words[has_words] - 1] - 1], _SENTENCE_ENDS
    )
    return [
        np.diff(offsets),
        np.diff(offsets) - distinct_counts,
        segment_sums(ends_sentence, offsets),
    ]


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``TEXT_METRICS`` counts for each row. Blank lines are not counted."""

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            texts = Texts(chunk["text"])
            words = texts.tokens()
            metrics = [
                *_compute_byte_metrics(texts),
                *_compute_word_metrics(texts, words),
                *_compute_line_metrics(texts, words),
            ]
            yield pa.record_batch(
                [chunk["doc_id"], *metrics], names=["doc_id", *TEXT_METRICS]
            )

    schema = ", ".join(f"{name} long" for name in ("doc_id", *TEXT_METRICS))
    return docs.select(long_id(), sanitize_utf8()).mapInArrow(
        compute_batch_metrics, schema
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and on bad texts, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and the log-likelihood ratios of each rule's good and bad votes."""
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        logit, good_weights, bad_weights = self.log_odds()
        for vote, good_weight, bad_weight in zip(
            votes, good_weights.tolist(), bad_weights.tolist()
        ):
            logit = (
                when(vote > 0, good_weight).when(vote < 0, bad_weight).otherwise(0.0)
                + logit
            )
        return 1 / (1 + exp(-logit))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation on vote patterns (1 good, -1 bad, 0 abstain) and their counts."""

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)

    voted_good = patterns > 0
    voted_bad = patterns < 0
    voted = patterns != 0
    n_rules = patterns.shape[1]
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(n_rules, _PRIOR_ON_GOOD),
        np.full(n_rules, _PRIOR_ON_BAD),
    )
    prev_posterior = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        prior, good_weights, bad_weights = model.log_odds()
        posterior = 1 / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-9):
            break
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        prev_posterior = posterior
        accuracy_on_good = smoothed_rate(
            good_counts @ voted_good, good_counts @ voted, _PRIOR_ON_GOOD
        )
        # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
        accuracy_on_bad = np.maximum(
            smoothed_rate(bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_ON_BAD),
            1 - accuracy_on_good,
        )
        model = LabelModel(
            smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            accuracy_on_good,
            accuracy_on_bad,
        )
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept``, ``quality_probability`` and per-rule ``votes``.

    A text fails the base filter if it has under 50 words, or over half of them are in repeated trigrams.
    Any other text is kept if its probability of being good is at least ``min_probability``.

    Null text is treated as empty: all its metrics are 0 and it fails the base filter. Long texts are not truncated.
    Rows with a null or duplicate id are included in fitting and scoring. Empty input returns no rows, and other
    columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    votes = struct(*(rule.vote().alias(rule.name) for rule in rules))
    votes_df = save_result(compute_text_metrics(docs).withColumn("votes", votes))
    pattern_counts = sorted(
        (*pattern, count)
        for pattern, count in votes_df.groupBy("votes").count().collect()
    )
    pattern_table = np.array(pattern_counts, np.int64).reshape(-1, len(rules) + 1)
    probability = fit_label_model(
        pattern_table[:, :-1], pattern_table[:, -1]
    ).posterior([votes_df.votes[rule.name] for rule in rules])
    base_failed = (votes_df.n_words < MIN_WORDS) | (
        100 * votes_df.n_repeat_words > MAX_REPEAT_PERCENT * votes_df.n_words
    )
    return votes_df.select(
        "doc_id",
        *TEXT_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        "votes",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality filter."""
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(read_corpus(spark, data_dir))
    return scored_df.select(
        "doc_id", *base_metrics, "base_failed", "kept", "quality_probability"
    )
