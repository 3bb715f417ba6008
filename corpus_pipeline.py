"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the ``documents`` columns and drop any others. Every stage accepts an empty table, nulls in any column, duplicate
rows and texts of any length, with the behavior documented by its underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scorebook.llm.corpus import DOCUMENT_COLUMNS, read_corpus, save_result
from scorebook.llm.decontamination import drop_contaminated, find_benchmark_items
from scorebook.llm.jaccard import drop_near_duplicates, jaccard_components
from scorebook.llm.language import drop_rejected, train_identifier
from scorebook.llm.lines import remove_similar_lines
from scorebook.llm.packing import pack_for_training
from scorebook.operators.joins import lookup


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the labelled languages.

    The language identifier is trained on all labelled documents. If there are none, no language can be ruled out,
    so every text containing a letter is kept.
    """
    docs, identifier = docs.select(*DOCUMENT_COLUMNS), train_identifier(docs)
    return (
        drop_rejected(docs, identifier)
        if identifier.languages
        else docs.filter(docs.text.rlike(r"\pL"))
    )


def _find_ids_masked_by_line_removal(
    docs: DataFrame, modified_ids: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Return ids that the next two stages would drop, but may miss once lines are removed from ``modified_ids``.

    Line removal can leave too little of a benchmark item to detect, or make a near-duplicate pair dissimilar.
    """
    modified_count = modified_ids.count()
    components = jaccard_components(docs)
    affected = (
        lookup(components, modified_ids, "doc_id", "left_semi", modified_count)
        .select("component_id")
        .distinct()
    )
    duplicates = lookup(
        components.filter("doc_id != component_id"),
        affected,
        "component_id",
        "left_semi",
    )
    contaminated = find_benchmark_items(
        lookup(docs, modified_ids, "doc_id", "left_semi", modified_count), benchmark
    )
    return save_result(duplicates.select("doc_id").union(contaminated.select("doc_id")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are similar to earlier ones, and drop documents that lose all their words as a result.

    Also drops rows with a null id, and near duplicates or contaminated documents that line removal could mask.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    cleaned = remove_similar_lines(docs)
    modified_ids = save_result(cleaned.filter("n_removed_lines > 0").select("doc_id"))
    masked_ids = _find_ids_masked_by_line_removal(
        docs, modified_ids, read_corpus(spark, sf_dir, "benchmark")
    )
    remaining = cleaned.filter("n_lines = 0 OR n_removed_lines < n_lines")
    remaining = lookup(remaining, masked_ids, "doc_id", "left_anti", masked_ids.count())
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are kept; null ids are dropped."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or have a null id. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences, and return the segments with their ids."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_result(stage(spark, docs, sf_dir))
    return docs
