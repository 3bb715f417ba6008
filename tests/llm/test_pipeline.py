from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, length, when

from corpus_pipeline import STAGES, language_id, run
from scorebook.llm import corpus
from scorebook.llm.corpus import DOCUMENT_COLUMNS
from scorebook.llm.decontamination import contaminated_documents
from scorebook.llm.jaccard import near_duplicate_components
from tests.builders import make_df, values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text, words

BENCHMARK_ITEM = generate_text(30, "benchmark item")
MULTILINE_BENCHMARK_ITEM = (
    " ".join(BENCHMARK_ITEM.split()[:20]) + "\n" + " ".join(BENCHMARK_ITEM.split()[20:])
)


def with_labels(rows: list):
    """Build a documents DataFrame with language labels.

    Every label is used for training, so the mixed-script row is left unlabelled.
    """
    lang = when(expr("doc_id % 9 != 0 AND doc_id != 9003"), "north")
    return make_documents_df(rows).withColumns(
        {"lang": lang, "source": lang, "n_chars": length("text").cast("long")}
    )


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_df(
        "item_id long, text string", [{"item_id": 1, "text": BENCHMARK_ITEM}]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_despite_lost_shuffle_files(
    spark, data_dir, monkeypatch
):
    def make_rewrapped_text(seed: int) -> str:
        tokens = words(120, seed)
        return "\n".join(" ".join(tokens[start : start + 40]) for start in (0, 40, 80))

    rows = [
        *((doc_id, generate_text(120, doc_id)) for doc_id in range(60)),
        *[(108, generate_text(120, "foreign", "east")), (109, None)],
        *[
            (200, generate_text(120, 1)),
            (201, f"{generate_text(120, 2)}\n{generate_text(60, 'own line')}"),
        ],
        (202, f"{generate_text(120, 4)}\n{generate_text(3, 'stump')}"),
        (300, make_rewrapped_text(3)),
        (400, f"{generate_text(90, 'quoting')} {BENCHMARK_ITEM}"),
        # Line deduplication removes the benchmark item's first line from 402, leaving too little of it to be flagged.
        *(
            (doc_id, f"{MULTILINE_BENCHMARK_ITEM} {generate_text(90, doc_id)}")
            for doc_id in (401, 402)
        ),
    ]
    with_labels(rows).write.parquet(f"{data_dir}/documents.parquet")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = corpus._write

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_write(*args)

    monkeypatch.setattr(corpus, "_write", write_after_executor_loss)
    token_counts = dict(values(run(spark, data_dir).groupBy("doc_id").sum("length")))
    assert list(token_counts) == [*range(60), 201]
    assert token_counts[201] < 0.7 * min(token_counts[doc_id] for doc_id in range(60))


def test_near_duplicates_and_contaminated_documents_are_not_packed(spark, medium_dir):
    packed_ids = set(values(run(spark, medium_dir), "doc_id"))
    duplicate_ids = set(
        values(
            near_duplicate_components(spark, medium_dir).filter(
                "doc_id != component_id"
            ),
            "doc_id",
        )
    )
    contaminated_ids = set(
        values(
            contaminated_documents(spark, medium_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        duplicate_ids
        and contaminated_ids
        and packed_ids.isdisjoint(duplicate_ids | contaminated_ids)
    )
    assert (
        len(packed_ids | duplicate_ids | contaminated_ids)
        > 0.98 * corpus.read_corpus(spark, medium_dir).count()
    )


def test_language_id_without_labels_keeps_texts_containing_letters(spark, data_dir):
    unlabelled_df = with_labels(
        [(0, "Some words"), (9, "字"), (18, "1 + 2"), (27, None)]
    )
    assert values(language_id(spark, unlabelled_df, data_dir), "doc_id") == [0, 9]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    result_df = stage(spark, with_labels(EDGE_CASE_ROWS), data_dir)
    assert name == "packing" or result_df.columns == list(DOCUMENT_COLUMNS)
    dropped_ids_by_stage = {
        "language_id": {-(2**63), -7, 9001, 9003},
        "line_dedup": {None, 2**63 - 1},
        "near_dedup": {None, 2**63 - 1},
        "decontamination": {None},
        "packing": set(),
    }
    assert (
        set(values(result_df, "doc_id"))
        == {doc_id for doc_id, _ in EDGE_CASE_ROWS} - dropped_ids_by_stage[name]
    )
    assert stage(spark, with_labels([]), data_dir).isEmpty()
