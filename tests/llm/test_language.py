from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scorebook.llm import language
from scorebook.llm.corpus import in_fold, read_corpus
from scorebook.llm.language import (
    KneserNey,
    character_grams,
    drop_rejected,
    identify_languages,
    predicted_languages,
    train_identifier,
)
from tests.builders import make_df, values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
)

TRAINED_LANGUAGES = ("east", "north", "south")


def make_labelled_df(docs_per_language: int):
    rows = [
        (lang, generate_text(80, i, lang))
        for lang in TRAINED_LANGUAGES
        for i in range(docs_per_language)
    ]
    rows += [(None, generate_text(80, 0, "west")), ("north", None), ("sums", "1+2")]
    return make_df(
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in rows],
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(make_labelled_df(100))


@pytest.mark.parametrize("context", ["kar", " ka", "qqo", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    model = KneserNey(
        *np.unique(character_grams(generate_text(300, 1)), return_counts=True)
    )
    prefix = np.uint64(int.from_bytes(context.encode("utf-16-le"), "little"))
    assert np.exp2(
        -model.bits(np.arange(2**16, dtype=np.uint64) << np.uint64(48) | prefix)
    ).sum() == pytest.approx(1)


def test_hash_array_probabilities_match_dict_reference():
    def extract_ngrams(text: str) -> list[str]:
        return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]

    train_text = generate_text(200, 1)
    test_text = f"{generate_text(15, 2)} {generate_text(5, 3, 'south')}"
    counts = {4: Counter(extract_ngrams(train_text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        count_of_counts = Counter(counts[len(ngram)].values())
        backoff = probability(ngram[1:])
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        next_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            (discounted + discount * len(next_counts) * backoff) / sum(next_counts)
            if next_counts
            else backoff
        )

    model = KneserNey(*np.unique(character_grams(train_text), return_counts=True))
    assert np.exp2(-model.bits(character_grams(test_text))) == pytest.approx(
        [*map(probability, extract_ngrams(test_text))], rel=1e-5
    )


def test_higher_continuation_count_is_more_likely_in_unseen_context():
    model = KneserNey(
        *np.unique(character_grams("qu " * 50 + "ae be ce de"), return_counts=True)
    )
    single_context_bits, multi_context_bits = (
        model.bits(character_grams(text))[-2] for text in ("zzzu", "zzze")
    )
    assert multi_context_bits < single_context_bits


def test_identifies_trained_languages_and_rejects_unknown_language(identifier):
    langs = [*TRAINED_LANGUAGES, "west"] * 25
    docs_df = make_documents_df(
        (i, generate_text(20 + i, f"new {i}", lang).upper())
        for i, lang in enumerate(langs)
    )
    for lang, row in zip(
        langs, collect_sorted_records(identify_languages(docs_df, identifier))
    ):
        assert row["rejected"] == (lang == "west")
        assert row["lang_pred"] in TRAINED_LANGUAGES and (
            lang == "west" or row["lang_pred"] == lang and row["score"] > 0.9
        )
    accepted_df = drop_rejected(docs_df, identifier)
    assert accepted_df.columns == docs_df.columns and accepted_df.count() == 75


def test_handles_edge_case_rows(identifier):
    rows = [*EDGE_CASE_ROWS, (1, "123 + 456 😀"), (2, "𝐀")]
    predictions = collect_sorted_records(
        identify_languages(make_documents_df(rows), identifier)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    undetermined = [
        (row["doc_id"], row["score"], row["rejected"])
        for row in predictions
        if row["lang_pred"] == "und"
    ]
    assert undetermined == [(doc_id, 0, True) for doc_id in (-(2**63), -7, 1, 9001)]
    assert identify_languages(make_documents_df([]), identifier).isEmpty()


def test_prediction_uses_full_text(identifier):
    text = f"{generate_text(5_000, 1, 'north')} {generate_text(20_000, 2, 'south')}"
    assert values(
        identify_languages(make_documents_df([(1, text)]), identifier), "lang_pred"
    ) == ["south"]


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    same_text_df = make_df(
        "lang string, text string",
        [{"lang": lang, "text": "same text"} for lang in "ba"],
    )
    docs_df = make_documents_df([(1, "same")])
    assert values(
        identify_languages(docs_df, train_identifier(same_text_df)),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]
    assert values(
        identify_languages(docs_df, train_identifier(make_labelled_df(0))), "lang_pred"
    ) == ["und"]


def test_language_can_exceed_equal_share_of_ngram_budget(spark):
    texts = {
        "north": generate_text(2_000, 1),
        "south": generate_text(3, 1, "south"),
        "west": generate_text(3, 1, "west"),
    }
    sizes = [len(np.unique(character_grams(text))) for text in texts.values()]
    train_df = make_df(
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in texts.items()],
    )
    assert [
        len(model.shares[4][0])
        for model in train_identifier(train_df, max_grams=sum(sizes)).models
    ] == sizes


def test_models_over_memory_limit_stay_in_dataframe_with_same_predictions(
    identifier, monkeypatch
):
    monkeypatch.setattr("scorebook.llm.language._BLOCK_BYTES", 2**15)
    distributed = train_identifier(make_labelled_df(100), max_grams=300)
    texts = [
        generate_text(30, f"new {i}", lang)
        for i, lang in enumerate([*TRAINED_LANGUAGES, "west"] * 5)
    ]
    docs_df = make_documents_df([*EDGE_CASE_ROWS, *enumerate(texts)])
    actual, expected = (
        collect_sorted_records(
            identify_languages(docs_df, model), ("doc_id", "cross_entropy")
        )
        for model in (distributed, identifier)
    )
    assert actual == expected
    assert isinstance(distributed.models, DataFrame)
    assert (*distributed.typical, distributed.tolerance) == (
        *identifier.typical,
        identifier.tolerance,
    )
    assert Counter(drop_rejected(docs_df, distributed).collect()) == Counter(
        drop_rejected(docs_df, identifier).collect()
    )
    assert identify_languages(make_documents_df([]), distributed).isEmpty()


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    predictions = (
        predicted_languages(spark, medium_dir)
        .join(read_corpus(spark, medium_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and held_out.rejected.mean() < 0.02


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    relabelled = when(in_fold(4, 2), "other").otherwise(col("lang"))
    read_corpus(spark, small_dir).withColumn("lang", relabelled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(predicted_languages(spark, str(tmp_path))) == values(
        predicted_languages(spark, small_dir)
    )


def test_threshold_calibration_uses_all_labelled_documents(spark, monkeypatch):
    captured_costs = []
    calibrate = language._calibrated

    def spy(identifier, costs, *args):
        captured_costs.append(costs.toPandas())
        return calibrate(identifier, costs, *args)

    monkeypatch.setattr(language, "_calibrated", spy)
    monkeypatch.setattr(language, "MIN_TOLERANCE_BITS", 0)
    rows = [
        {"lang": lang, "text": generate_text(4, i, lang)}
        for lang in TRAINED_LANGUAGES
        for i in range(7000)
    ]
    model, (costs,) = (
        train_identifier(make_df("lang string, text string", rows)),
        captured_costs,
    )
    assert len(costs) == len(rows)
    assert list(model.typical) == list(costs.groupby("group").bits.median())
    excess = (costs.bits - model.typical[costs.group]) / costs.spread
    assert model.tolerance == np.quantile(
        excess, 1 - language.FALSE_REJECTION_RATE, method="lower"
    )
