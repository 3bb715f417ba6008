"""Find the top collocations per language using best-first branch and bound.

A phrase's score is the minimum Dice coefficient over its two-way splits. An extension occurs at most as often as its
prefix, and the suffix after its first word occurs at least as often as the whole. The counts of a prefix and of its
first word therefore give an upper bound on the score of that prefix and all its extensions.

The search starts from frequent bigrams. Each iteration takes the phrases with the highest bounds and counts their
extensions in one corpus scan. This scores the extensions and determines whether each expanded phrase is subsumed by
a longer one. The search stops when no unexpanded phrase has a bound that reaches its language's top-k cutoff.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    zeroifnull,
)

from scorebook.llm.corpus import read_corpus, sanitize_utf8, save_result, working_tables
from scorebook.llm.phrase_counts import PhraseCounter
from scorebook.operators.joins import lookup
from scorebook.operators.running import cumulative_window
from scorebook.operators.sequences import with_preceding_sum

TOP_K = 2000
MIN_COUNT = 30
MAX_WORDS = 4
SUBSUMPTION_PERCENT = 80
MAX_FILTER_BYTES = 16 * 2**20
MAX_SCORE = 1_000_000

_KEY = ["lang", "phrase"]
# Consider this multiple of the top-k candidates, since higher-ranked phrases may turn out to be subsumed. The search
# widens by the same factor each time those branches are fully expanded.
_EXPANSION_FACTOR = 8
_FILTER_BYTES_PER_PHRASE = 16
_SCORE_STEP = 1000


def _dice_score(count_col: str, left_col: str, right_col: str) -> Column:
    """Return the Dice coefficient in millionths, rounded down. Decimal arithmetic avoids 64-bit overflow."""
    return expr(
        f"{2 * MAX_SCORE} * CAST({count_col} AS decimal(19)) div (CAST({left_col} AS decimal(19)) + {right_col})"
    )


def _with_size(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("size", size(split("phrase", " ")))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split.

    Returns the phrase's ``size`` and count ``a``, the split's part counts ``l`` and ``r`` and its ``score``, and an
    upper ``bound`` on the scores of the phrase and its extensions.

    Both inputs have ``lang``, ``phrase`` and ``count``. Phrases with a part missing from ``counts`` are omitted.
    """
    splits = _with_size(phrases).filter("size > 1").withColumnRenamed("count", "a")
    splits = splits.withColumn("k", explode(sequence(lit(1), col("size") - 1)))
    for side, index_expr in (("l", "k"), ("r", "k - size")):
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {side}")
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits = lookup(splits, part_counts, ["lang", "part"], "inner")
    scored = splits.groupBy(*_KEY, "size", "a").agg(
        count("*").alias("cuts"),
        F.min(struct(_dice_score("a", "l", "r").alias("score"), "k", "l", "r")).alias(
            "weakest"
        ),
        F.min(_dice_score("a", "l", "a")).alias("bound"),
    )
    return (
        scored.filter("cuts = size - 1")
        .select(*_KEY, "size", "a", "weakest.*", "bound")
        .drop("k")
    )


def _with_search_state(
    scored: DataFrame,
    extensions: DataFrame,
    expanded: DataFrame,
    max_words: int,
    subsumption_percent: int,
) -> DataFrame:
    """Add the flags ``open`` (can still be expanded) and ``absorbed`` (known to be subsumed by a longer phrase).

    Checking one-word extensions is sufficient, since they occur at least as often as any phrase containing them.
    """
    subphrase = expr(
        "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))"
    )
    updates = _with_size(extensions).select(
        "lang", subphrase.alias("phrase"), "count", lit(True).alias("open")
    )
    updates = updates.union(expanded.select(*_KEY, lit(0), lit(False)))
    phrase_state = updates.groupBy(*_KEY).agg(
        F.max("count").alias("around"), every("open").alias("open")
    )
    extension_count, phrase_count = (
        zeroifnull(name).cast("decimal(19)") for name in ("around", "a")
    )
    state_columns = {
        "open": coalesce("open", lit(True)) & (col("size") < max_words),
        "absorbed": (extension_count > 0)
        & (100 * extension_count >= subsumption_percent * phrase_count),
    }
    return lookup(scored, phrase_state, _KEY).withColumns(state_columns).drop("around")


def _prune_candidates(nodes: DataFrame, top: int, search_width: int) -> DataFrame:
    """Keep phrases whose upper bound reaches their language's score cutoff, ``least``, including ties.

    The cutoff is the ``top``-th best score among finalized, non-subsumed phrases, or the ``search_width``-th best among
    all non-subsumed phrases if that is higher. It is rounded down to a thousandth of the score range, so each
    language's window partition has at most 1,001 rows.
    """
    score_window = cumulative_window(Window.partitionBy("lang").orderBy(desc("score")))
    by_score = nodes.filter("NOT absorbed").groupBy(
        "lang", expr(f"score - score % {_SCORE_STEP} AS score")
    )
    histogram = by_score.agg(
        count("*").alias("possible"), count_if(~col("open")).alias("settled")
    )
    limit_reached = (F.sum("settled").over(score_window) >= top) | (
        F.sum("possible").over(score_window) >= search_width
    )
    cutoffs = (
        histogram.withColumn("enough", limit_reached)
        .filter("enough")
        .groupBy("lang")
        .agg(F.max("score").alias("least"))
    )
    return lookup(nodes, cutoffs, "lang").fillna({"least": 0}).filter("bound >= least")


def mine_collocations(
    docs: DataFrame,
    top: int = TOP_K,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    max_sieve_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split into segments at ``.,;:!?`` and line breaks, then into words at blanks, with A-Z lowercased.
    A candidate has 2 to ``max_words`` words and occurs ``a`` times within segments, at least ``min_count``. It is
    scored by its lowest-scoring split (the first on ties), whose parts occur ``l`` and ``r`` times. ``n`` is the
    language's total word count. A candidate is dropped if a longer phrase containing it occurs at least
    ``subsumption_percent`` percent as often. Score ties are broken by higher frequency, then by UTF-8 byte order.
    The result is exact. ``max_sieve_bytes`` caps the filter sent to every task in each iteration; a frontier too
    large for it causes extra phrases to be counted.

    Null text is treated as empty and a null language as ``und``. Long texts are not truncated, and duplicate rows are
    all counted. Empty input returns no rows. Other columns, including ``doc_id``, are ignored.
    """
    if min(top, min_count, max_sieve_bytes) < 1 or max_words < 2:
        raise ValueError(
            "A phrase has at least two words, and the other limits must be positive."
        )
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit("und"))
    counter = PhraseCounter(docs.select(lang.alias("lang"), sanitize_utf8()), min_count)
    with working_tables(docs.sparkSession) as checkpoint:
        base_counts = checkpoint(counter.words_and_pairs())
        bigrams = checkpoint(score_phrases(base_counts, base_counts))
        scored, extensions, expanded = (
            bigrams,
            base_counts.limit(0),
            bigrams.select(*_KEY).limit(0),
        )
        for iteration in itertools.count():
            search_width = min(
                top * _EXPANSION_FACTOR ** (1 + iteration // max(max_words - 2, 1)),
                2**62,
            )
            nodes = checkpoint(
                _with_search_state(
                    scored, extensions, expanded, max_words, subsumption_percent
                )
            )
            candidates = checkpoint(_prune_candidates(nodes, top, search_width))
            frontier = candidates.filter("open")
            if not (frontier_size := frontier.count()):
                break
            new_extensions = counter.extensions(
                frontier,
                max_words,
                min(frontier_size * _FILTER_BYTES_PER_PHRASE, max_sieve_bytes),
            )
            extensions, expanded = checkpoint(
                extensions.union(new_extensions).distinct()
            ), expanded.union(frontier.select(*_KEY))
            scored = bigrams.union(
                score_phrases(extensions, base_counts.union(extensions))
            )

        eligible = candidates.filter("score >= least AND NOT absorbed")
        numbered = with_preceding_sum(
            eligible, ["lang"], [desc("score"), desc("a"), "phrase"], lit(1), "above"
        )
        totals = base_counts.filter("phrase = ''").selectExpr("lang", "count AS n")
        ranked = lookup(
            numbered.filter(numbered.above < top), totals, "lang"
        ).withColumn("rank", numbered.above + 1)
        return save_result(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language in the corpus."""
    return mine_collocations(read_corpus(spark, data_dir))
