from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from scorebook.llm.collocations import (
    mine_collocations,
    score_phrases,
    top_collocations,
)
from scorebook.llm.phrase_counts import PhraseCounter
from tests.builders import make_df, values
from tests.comparison import assert_matches_definition
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text, words

COUNTS_SCHEMA = "lang string, phrase string, count long"


def make_corpus_df(rows: list[tuple]):
    df = make_df(
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in rows],
    )
    return df.repartition(3).select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, "phrase", "a", "n")
        ),
    )


def count_all_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(tokens[offset:] for offset in range(size)))
                )
    return counts


def brute_force_ranking(
    rows: list[tuple], top: int, min_count: int, max_words: int = 4
) -> list[tuple]:
    """Rank collocations by counting and scoring all phrases, excluding those subsumed by a longer phrase."""
    ranking = []
    for lang, counts in sorted(count_all_phrases(rows, max_words).items()):
        candidates = {
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase in candidates
            for end in range(len(phrase) + 1)
            for start in range(end)
            if end - start < len(phrase)
            and 100 * counts[phrase] >= 80 * counts[phrase[start:end]]
        }
        scored = []
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for phrase in candidates - subsumed:
            splits = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            min_split = min(
                splits, key=lambda split: 2_000_000 * counts[phrase] // sum(split)
            )
            scored.append(
                (
                    -(2_000_000 * counts[phrase] // sum(min_split)),
                    -counts[phrase],
                    b" ".join(phrase),
                    min_split,
                )
            )
        for rank, (neg_score, neg_count, phrase, min_split) in enumerate(
            sorted(scored)[:top], 1
        ):
            ranking.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *min_split,
                    total_words,
                    -neg_score,
                )
            )
    return ranking


def generate_collocation_texts(seed: int) -> list[tuple]:
    """Generate texts from common words, rare words and fixed phrases of two to six words, sometimes truncated."""
    rng = random.Random(seed)
    idioms = [words(2 + i % 5, f"idiom {i}", "south") for i in range(30)]
    idioms += [["the", *idiom] for idiom in idioms[:4]] * 6

    def generate_document() -> str:
        tokens = []
        for _ in range(60):
            tokens += rng.choice(
                [
                    rng.choice(idioms)[: rng.randint(1, 12)],
                    ["The"],
                    words(1, rng.random()),
                ]
            )
        return "".join(
            word + rng.choice([" "] * 40 + ["\t ", ", ", ".\n", "\r"])
            for word in tokens
        )

    return [
        (rng.choice(["big", "big", "small", None]), generate_document())
        for _ in range(90)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"top": 1},
        {"top": 12},
        {"top": 10_000},
        {"top": 8, "max_words": 6},
        {"top": 8, "max_words": 2},
    ],
    ids=["the_best", "a_few", "all", "long_phrases", "pairs_only"],
)
def test_ranking_matches_brute_force(spark, options):
    rows = generate_collocation_texts(options["top"])
    options = options | {"min_count": 4}
    assert values(
        mine_collocations(make_corpus_df(rows), **options)
    ) == brute_force_ranking(rows, **options)


def test_search_expands_highest_bounds_first_and_prunes_most_branches(
    spark, monkeypatch
):
    rows = [("big", text) for _, text in generate_collocation_texts(0)]
    steps = []
    extensions = PhraseCounter.extensions

    def spy(counter, phrases, *args):
        steps.append(
            {tuple(phrase.encode().split()) for phrase in values(phrases, "phrase")}
        )
        return extensions(counter, phrases, *args)

    monkeypatch.setattr(PhraseCounter, "extensions", spy)
    assert values(mine_collocations(make_corpus_df(rows), 3, 4)) == brute_force_ranking(
        rows, 3, 4
    )
    counts = count_all_phrases(rows, 2)["big"]
    bounds = {
        pair: freq / (counts[pair[:1]] + freq)
        for pair, freq in counts.items()
        if len(pair) == 2 and freq >= 4
    }
    assert min(map(bounds.get, steps[0])) > max(
        map(bounds.get, bounds.keys() - steps[0])
    )
    assert len(bounds.keys() & set.union(*steps)) < len(bounds) / 2


@pytest.mark.parametrize("sieve_bytes", [8, 64], ids=["full", "crowded"])
def test_undersized_frontier_filter_does_not_change_results(spark, sieve_bytes):
    rows = generate_collocation_texts(sieve_bytes)
    assert values(
        mine_collocations(make_corpus_df(rows), 20, 4, max_sieve_bytes=sieve_bytes)
    ) == brute_force_ranking(rows, 20, 4)


def test_ties_at_cutoff_are_broken_by_count_then_byte_order(spark):
    # In UTF-16 code unit order, the emoji would sort before the full-width letter.
    phrases = ["ｚ 1", "😀 2", "é 3", "z 4", *(f"a{i} b{i}" for i in range(40))]
    rows = [("x", ". ".join(phrases * 2)), *[("x", ", ".join(phrases[:4]))] * 2]
    actual = values(
        mine_collocations(make_corpus_df(rows), top=5, min_count=2),
        "rank",
        "phrase",
        "a",
        "score",
    )
    expected = [("z 4", 4), ("é 3", 4), ("ｚ 1", 4), ("😀 2", 4), ("a0 b0", 2)]
    assert actual == [(rank, *row, 1_000_000) for rank, row in enumerate(expected, 1)]


def test_phrase_is_subsumed_by_longer_phrase_in_pruned_branch(spark):
    rows = [
        (
            "x",
            "the red fox. " * 8
            + "red fox. " * 2
            + "the. " * 500
            + "blue jay. " * 9
            + "blue.",
        )
    ]
    assert values(mine_collocations(make_corpus_df(rows), top=1, min_count=8)) == [
        ("x", 1, "blue jay", 9, 10, 9, 547, 947368)
    ]


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = {"a": 2**63 - 1, "b": 2**63 - 1, "a b": 2**63 - 2}
    df = make_df(
        COUNTS_SCHEMA,
        [
            {"lang": "x", "phrase": phrase, "count": count}
            for phrase, count in counts.items()
        ],
    )
    assert values(score_phrases(df, df), "score", "bound") == [(999_999, 999_999)]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *((lang, text) for _, text in EDGE_CASE_ROWS for lang in (None, "und", "")),
        ("loop", "ha " * 50_000),
        ("long words", f"{'y' * 20_000} {generate_text(2, 1)};" * 3),
        ("silent", None),
    ]
    assert values(
        mine_collocations(make_corpus_df(rows), top=30, min_count=2)
    ) == brute_force_ranking(rows, 30, 2)


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(make_corpus_df([])).isEmpty()
    with pytest.raises(ValueError):
        mine_collocations(make_corpus_df([]), max_words=1)


def test_top_collocations_match_sql_definition(spark, medium_dir):
    assert_matches_definition(spark, top_collocations, medium_dir)
