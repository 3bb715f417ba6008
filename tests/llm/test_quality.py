from __future__ import annotations

import re
from collections import Counter
from itertools import product
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scorebook.llm import classifier as quality
from scorebook.llm import rules
from scorebook.llm.corpus import in_fold, read_corpus
from scorebook.llm.network import Network, fit_temperature, fit_network
from scorebook.llm.rules import fit_label_model, score_quality, quality_verdicts
from tests.builders import make_df, values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text."""
    tokens = words(80, f"junk {seed}")
    return [
        "### ".join(tokens),
        " | ".join(tokens),
        " ".join(tokens[:3] * 30),
        "!! ".join(tokens).upper(),
    ][seed % 4]


def expected_base_metrics(text: str | None) -> tuple:
    tokens = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    half_repeated = " ".join(
        f"w{i}" for i in [*range(15), *range(100, 130), *range(15)]
    )
    texts = [
        *map(junk, range(4)),
        "a\n\na\n \n \na \na\r\na",
        "a a a a",
        "a b c",
        "a b c",
        half_repeated,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                half_repeated.replace("w100 ", ""),
                generate_text(49, 1),
                generate_text(50, 1),
            ]
        ),
    ]
    actual = values(
        score_quality(make_documents_df(rows)), "doc_id", *BASE_METRIC_COLUMNS, "kept"
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *expected_base_metrics(text)) for doc_id, text in rows
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    assert score_quality(make_documents_df([])).isEmpty()


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.85, 0.99])
    accuracy_on_bad = np.array([0.9, 0.7, 0.55, 0.8, 0.4])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_quality_scores_match_per_document_expectation_maximisation(spark, small_dir):
    scored_rows = collect_sorted_records(score_quality(read_corpus(spark, small_dir)))
    doc_votes = [
        {rule: vote for rule, vote in row["votes"].items() if vote}
        for row in scored_rows
    ]
    priors, posteriors = {1: rules._PRIOR_ON_GOOD, -1: rules._PRIOR_ON_BAD}, [
        {1: 0, -1: 0}
    ] * len(doc_votes)

    def smoothed_rate(successes: float, trials: float, prior: float) -> float:
        return (successes + rules._PRIOR_TEXTS * prior) / (trials + rules._PRIOR_TEXTS)

    for _ in range(500):
        vote_counts, accuracies = Counter(), {}
        for votes, posterior in zip(doc_votes, posteriors):
            vote_counts.update(
                {
                    (*vote, label): posterior[label]
                    for vote in votes.items()
                    for label in priors
                }
            )
        for rule, label in product(scored_rows[0]["votes"], priors):
            successes = vote_counts[rule, label, label]
            accuracies[rule, label] = smoothed_rate(
                successes, successes + vote_counts[rule, -label, label], priors[label]
            )
        accuracies |= {
            (rule, -1): max(accuracies[rule, -1], 1 - accuracies[rule, 1])
            for rule in scored_rows[0]["votes"]
        }
        good_count, bad_count = (
            sum(posterior[label] for posterior in posteriors) for label in priors
        )
        good_share, posteriors = (
            smoothed_rate(good_count, good_count + bad_count, rules._PRIOR_GOOD_SHARE),
            [],
        )
        for votes in doc_votes:
            joint = {1: good_share, -1: 1 - good_share}
            for (rule, vote), label in product(votes.items(), priors):
                joint[label] *= (
                    accuracies[rule, label]
                    if vote == label
                    else 1 - accuracies[rule, label]
                )
            posteriors.append(
                {label: joint[label] / sum(joint.values()) for label in priors}
            )

    assert [row["quality_probability"] for row in scored_rows] == pytest.approx(
        [posterior[1] for posterior in posteriors], abs=1e-5
    )
    assert all(
        row["kept"] == (posterior[1] >= 0.5 and not row["base_failed"])
        for row, posterior in zip(scored_rows, posteriors)
    )


def test_noisy_rule_does_not_filter_out_good_documents(spark):
    good_rows = [(i, generate_text(120, i) + "." * (i % 2)) for i in range(160)]
    scored_df = score_quality(
        make_documents_df([*good_rows, *((200 + i, junk(i)) for i in range(40))])
    )
    assert values(scored_df.where("kept"), "doc_id") == list(range(160))
    assert scored_df.where("kept AND votes.sentence_ends = -1").count() == 80


def test_quality_rules_agree_with_corpus_labels(spark, medium_dir):
    scored_df = quality_verdicts(spark, medium_dir).where("NOT base_failed")
    scored_df = scored_df.join(
        read_corpus(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert scored_df.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.04
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = fit_network(features[:2000], labels[:2000])
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_network_matches_reference_forward_pass_and_numerical_gradients():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    w1, b1, w2, b2 = weights = [rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1)]
    network = Network(np.ones(3), np.full(3, 2.0), weights, temperature=3)

    def compute_logit(sample: np.ndarray) -> float:
        inputs = [(value - 1) / 2 for value in sample]
        hidden = [
            max(sum(map(mul, inputs, column)) + bias, 0)
            for column, bias in zip(w1.T, b1)
        ]
        return sum(map(mul, hidden, w2)) + b2[0]

    def compute_loss() -> float:
        log_losses = [
            np.log1p(np.exp(compute_logit(sample) * (1 - 2 * label)))
            for sample, label in zip(features, labels)
        ]
        return np.mean(log_losses) + 0.001 / 2 * ((w1**2).sum() + (w2**2).sum())

    assert network.probabilities(features) == pytest.approx(
        [1 / (1 + np.exp(-compute_logit(sample) / 3)) for sample in features]
    )
    for weight, gradient in zip(weights, network.gradients(features, labels)):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_random_indexing_and_mean_pooling_match_reference_implementation(spark):
    texts = [generate_text(40, i) for i in range(30)]
    text_column = make_df("text string", [{"text": text} for text in texts]).toArrow()[
        "text"
    ]
    hashes, buckets, offsets = quality._words(text_column)
    context_sums = np.zeros((quality.NUM_HASH_BUCKETS, quality.DIMENSIONS))
    for pos in set(range(len(buckets))) - set(offsets):
        for word_pos, context_pos, byte_slice in (
            (pos, pos - 1, slice(4)),
            (pos - 1, pos, slice(4, 8)),
        ):
            for byte, sign in zip(
                hashes[context_pos].tobytes()[byte_slice], (1, -1, 1, -1)
            ):
                context_sums[buckets[word_pos], byte % quality.DIMENSIONS] += sign
    vectors = quality.learn_word_vectors(make_documents_df(enumerate(texts)))
    np.testing.assert_allclose(
        vectors, [row / (np.sqrt(row @ row) or 1) for row in context_sums], atol=1e-6
    )

    for doc_buckets, pooled in zip(
        np.split(buckets, offsets[1:-1]), quality.pool_vectors(vectors, text_column)
    ):
        repeated_sum = sum(
            abs(vectors[bucket]) * (bucket in doc_buckets[:pos])
            for pos, bucket in enumerate(doc_buckets)
        )
        assert pooled == pytest.approx(
            np.append(sum(vectors[doc_buckets]), repeated_sum) / len(doc_buckets),
            abs=1e-5,
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_with_same_context_have_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "seven stones fell"]
    vectors = quality.learn_word_vectors(make_documents_df(enumerate(texts)))
    text_column = make_df(
        "text string", [{"text": word} for word in ("cat", "dog", "stones")]
    ).toArrow()["text"]
    cat, dog, stones = quality.pool_vectors(vectors, text_column)
    assert cat @ dog == pytest.approx(1) and abs(cat @ stones) < 0.5


def test_classifier_separates_unseen_texts_and_handles_edge_cases(spark):
    rows = [(i, junk(i // 2) if i % 2 else generate_text(80, i)) for i in range(400)]
    label_rows = [(i, 1 - i % 2) for i in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (777, 0),
    ]
    labels_df = make_df(
        "doc_id long, quality int",
        [{"doc_id": doc_id, "quality": label} for doc_id, label in label_rows],
    )
    docs_df = make_documents_df([*rows, *EDGE_CASE_ROWS])
    model = quality.train_classifier(docs_df, labels_df, max_examples=200)
    scored_rows = collect_sorted_records(quality.score_quality(docs_df, model))
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert [
        row["score"] > 0.5 for row in scored_rows if row["doc_id"] in range(300, 400)
    ] == [True, False] * 50

    assert quality.score_quality(make_documents_df([]), model).isEmpty()
    untrained_model = quality.train_classifier(make_documents_df([]), labels_df)
    assert values(
        quality.score_quality(make_documents_df(rows[:1]), untrained_model), "score"
    ) == [0.5]


def test_classifier_held_out_accuracy_on_corpus(spark, medium_dir):
    scored_df = quality.quality_scores(spark, medium_dir).where("held_out")
    scored_df = scored_df.join(
        read_corpus(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (scored_df.predicted == (scored_df.score >= 0.3)).all()
    assert (scored_df.predicted == scored_df.quality).groupby(
        scored_df.quality
    ).mean().mean() > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = when(in_fold(5, 0), 1 - col("quality")).otherwise(col("quality"))
    read_corpus(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(quality.quality_scores(spark, str(tmp_path))) == values(
        quality.quality_scores(spark, small_dir)
    )
