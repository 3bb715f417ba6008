"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams of all labelled texts, with no pruning. Small models are sorted hash arrays
serialized with the scoring tasks, so scoring needs no shuffle. Large models are estimated in Spark and stored in a
table, which each block of texts joins to fetch the weights it needs. A text is assigned the language with the lowest
cross-entropy (bits per character), and is rejected if that value exceeds the language's calibrated threshold.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from scorebook.llm.arrays import sizes_to_offsets, lookup_sorted, mix64
from scorebook.llm.corpus import (
    CheckpointFn,
    in_fold,
    long_id,
    read_corpus,
    sanitize_utf8,
    save_result,
    working_tables,
)
from scorebook.llm.text import split_batches
from scorebook.operators.joins import lookup, union_all
from scorebook.operators.sequences import with_preceding_sum

UNDETERMINED = "und"
MAX_GRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.002
MIN_TOLERANCE_BITS = 0.5

# An n-gram packs four UTF-16 code units into one 64-bit integer, with the first unit in the lowest bits.
_ORDER, _SYMBOL_BITS = 4, 16
_SPACE = ord(" ")
_CHUNK_BYTES = 2 * 2**20
# Target for a block's bytes times the number of languages, since every language may return weights for all its n-grams.
_BLOCK_BYTES = 4 * 2**20
_MIN_DISCOUNT, _MAX_DISCOUNT = 0.1, 0.9
# Length in characters at which sampling noise doubles the variance of a text's cross-entropy.
_SHORT_TEXT = 200
_SHARPNESS_GRID = np.geomspace(0.02, 4, 24)
# Losses are summed as integer multiples of this unit, so the total is independent of row order.
_LOSS_UNIT = 1e-12


def _normalize_code_unit(code_unit: int) -> int:
    """Lowercase letters, keep combining marks and surrogates, and map everything else to a space."""
    category = unicodedata.category(chr(code_unit))
    return (
        ord(chr(code_unit).lower()[0])
        if category[0] in "LM" or category == "Cs"
        else _SPACE
    )


_NORMALIZATION_TABLE = np.array(
    [_normalize_code_unit(code_unit) for code_unit in range(2**_SYMBOL_BITS)], "<u2"
)


def character_grams(text: str) -> np.ndarray:
    """Return one n-gram per character of the normalized text, collapsing consecutive spaces."""
    symbols = _NORMALIZATION_TABLE.take(
        np.frombuffer(f" {text} ".encode("utf-16-le"), "<u2")
    )
    non_space = symbols != _SPACE
    padded = np.concatenate(
        [
            np.full(_ORDER - 1, _SPACE, "<u2"),
            symbols[1:][non_space[1:] | non_space[:-1]],
        ]
    )
    return np.ndarray((len(padded) - _ORDER + 1,), "<u8", padded, strides=(2,))


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_SYMBOL_BITS * (order - 1)) - 1)


def _build_hash_lookup(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys)
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


class KneserNey:
    """Character model with discounted probabilities (``shares``) and backoff weights (``leftovers``) per order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        self.shares, self.leftovers = {}, {}
        for order in range(_ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), _MIN_DISCOUNT, _MAX_DISCOUNT)
            contexts, context_idx, num_types = np.unique(
                _contexts(ngrams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts, len(contexts))
            self.shares[order] = _build_hash_lookup(
                ngrams, (counts - discount) / totals[context_idx]
            )
            self.leftovers[order] = _build_hash_lookup(
                contexts, discount * num_types / totals
            )
            # Lower orders use continuation counts: the number of distinct characters preceding each n-gram.
            ngrams, counts = np.unique(
                ngrams >> np.uint64(_SYMBOL_BITS), return_counts=True
            )

    @classmethod
    def from_weights(cls, weights: pa.Table) -> KneserNey:
        """Build a partial model from a subset of the rows returned by ``_compute_kneser_ney_weights``."""
        slots, keys, values = (
            weights[name].to_numpy() for name in ("slot", "key", "weight")
        )
        model = cls.__new__(cls)
        orders = range(1, _ORDER + 1)
        model.shares = {
            order: _build_hash_lookup(keys[slots == order], values[slots == order])
            for order in orders
        }
        model.leftovers = {
            order: _build_hash_lookup(keys[slots == -order], values[slots == -order])
            for order in orders
        }
        return model

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for order in range(1, _ORDER + 1):
            suffixes, suffix_idx = np.unique(
                ngrams >> np.uint64(_SYMBOL_BITS * (_ORDER - order)),
                return_inverse=True,
            )
            probability *= lookup_sorted(
                *self.leftovers[order], mix64(_contexts(suffixes, order)), 1
            )[suffix_idx]
            probability += lookup_sorted(*self.shares[order], mix64(suffixes), 0)[
                suffix_idx
            ]
        return -np.log2(probability)


def _cross_entropies(
    models: Sequence[KneserNey], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy (bits per character) under each model, and the text lengths."""
    ngrams = [character_grams(text) for text in texts.to_pylist()]
    lengths = np.array([len(text_ngrams) for text_ngrams in ngrams])
    encoded = pa.array(np.concatenate(ngrams)).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    non_empty = np.flatnonzero(lengths)
    entropies = np.zeros((len(texts), len(models)))
    for model_idx, model in enumerate(models):
        totals = np.add.reduceat(
            model.bits(unique_ngrams)[indices], sizes_to_offsets(lengths)[non_empty]
        )
        entropies[non_empty, model_idx] = totals / lengths[non_empty]
    return entropies, lengths


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute language posteriors. Logits scale with sqrt(length) because adjacent characters are correlated."""
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * sharpness
        * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _tolerance_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _SHORT_TEXT / np.maximum(lengths, 1))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their ``typical`` cross-entropies and the rejection ``tolerance`` for long texts.

    Models too large to serialize with tasks are stored as a weights table for the lifetime of the application.
    """

    languages: list[str]
    models: list[KneserNey] | DataFrame
    typical: np.ndarray
    tolerance: float = np.inf
    sharpness: float = 1.0

    def judge(self, texts: pa.Array) -> dict[str, pa.Array]:
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropies = np.zeros(len(texts))
        rejected = ~scorable
        if scorable.any():
            entropies, lengths = _cross_entropies(self.models, texts.filter(scorable))
            best_idx = entropies.argmin(axis=1)
            predictions[scorable] = np.array(self.languages, object)[best_idx]
            scores[scorable] = _posteriors(entropies, lengths, self.sharpness).max(
                axis=1
            )
            min_entropies[scorable] = entropies.min(axis=1)
            rejected[scorable] = min_entropies[scorable] > self.typical[
                best_idx
            ] + self.tolerance * _tolerance_scale(lengths)
        return {
            "lang_pred": pa.array(predictions, pa.string()),
            "score": pa.array(scores),
            "cross_entropy": pa.array(min_entropies, mask=~scorable),
            "rejected": pa.array(rejected),
        }


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, over all texts (``in_all``) and excluding ``set_aside`` texts (``in_rest``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=2 * _CHUNK_BYTES):
            groups = (
                pa.table(batch)
                .group_by(["lang", "set_aside"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for group in groups.to_pylist():
                ngrams = np.concatenate(
                    [character_grams(text) for text in group["text_list"]]
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(group["lang"], len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "in_all": counts,
                        "in_rest": counts * (not group["set_aside"]),
                    }
                )

    counts = labelled.mapInArrow(
        count_partition, "lang string, gram long, in_all long, in_rest long"
    )
    return counts.groupBy("lang", "gram").agg(
        F.sum("in_all").alias("in_all"), F.sum("in_rest").alias("in_rest")
    )


def _compute_kneser_ney_weights(
    counts: DataFrame, count_col: str, checkpoint: CheckpointFn
) -> DataFrame:
    """Compute the ``KneserNey`` weights for all languages in Spark.

    ``slot`` is the n-gram order for discounted probabilities and the negated order for backoff weights.
    """
    ngrams = counts.select("lang", "gram", col(count_col).alias("count")).filter(
        "count > 0"
    )
    count = col("count")
    n1 = count_if(count == 1)
    n2 = count_if(count == 2)
    raw_discount = n1 / greatest(n1 + 2 * n2, lit(1))
    discount = least(greatest(raw_discount, lit(_MIN_DISCOUNT)), lit(_MAX_DISCOUNT))
    weight_dfs = []
    for order in range(_ORDER, 0, -1):
        if order < _ORDER:
            ngrams = checkpoint(
                ngrams.groupBy(
                    "lang", shiftrightunsigned("gram", _SYMBOL_BITS).alias("gram")
                ).count()
            )
        with_context = ngrams.withColumn(
            "context", col("gram").bitwiseAND(2 ** (_SYMBOL_BITS * (order - 1)) - 1)
        )
        contexts = with_context.groupBy("lang", "context").agg(
            F.sum(count).alias("total"), F.count("*").alias("kinds")
        )
        contexts = contexts.join(
            broadcast(ngrams.groupBy("lang").agg(discount.alias("discount"))), "lang"
        )
        ngram_stats = lookup(with_context, contexts, ["lang", "context"], "inner")
        weight_dfs += [
            ngram_stats.selectExpr(
                "lang",
                f"{order} slot",
                "gram key",
                "float((count - discount) / total) weight",
            ),
            contexts.selectExpr(
                "lang",
                f"{-order} slot",
                "context key",
                "float(discount * kinds / total) weight",
            ),
        ]
    return union_all(weight_dfs)


def _required_weight_keys(block: pa.Table) -> pa.Table:
    """Return the ``slot`` and ``key`` of every weight needed to score a block of texts."""
    ngrams = np.concatenate(
        [character_grams(text) for text in block["text"].to_pylist()]
    )
    keys_by_slot = {}
    for order in range(_ORDER, 0, -1):
        keys_by_slot[order] = np.unique(ngrams)
        keys_by_slot[-order] = np.unique(_contexts(keys_by_slot[order], order))
        ngrams = keys_by_slot[order] >> np.uint64(_SYMBOL_BITS)
    slots = np.array(list(keys_by_slot), np.int32).repeat(
        [len(keys) for keys in keys_by_slot.values()]
    )
    keys = np.concatenate(list(keys_by_slot.values())).view(np.int64)
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(keys)), "slot": slots, "key": keys}
    )


def _map_with_models(
    df: DataFrame,
    identifier: LanguageIdentifier,
    batch_fn: Callable[[pa.RecordBatch, LanguageIdentifier], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Map batches to ``schema`` with ``batch_fn(batch, identifier)``, loading the weights their ``text`` needs."""
    if not isinstance(identifier.models, DataFrame):

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch_fn(batch, identifier)
                for batch in split_batches(batches, limit=_CHUNK_BYTES)
            )

        return df.mapInArrow(map_partition, schema)

    base_identifier = replace(identifier, models=[])

    def map_block(block: pa.Table, weights: pa.Table) -> pa.Table:
        models = [
            KneserNey.from_weights(weights.filter(pc.field("lang") == lang))
            for lang in base_identifier.languages
        ]
        batches = split_batches(
            block.drop_columns("block").to_batches(), limit=_CHUNK_BYTES
        )
        return pa.Table.from_batches(
            [
                batch_fn(batch, replace(base_identifier, models=models))
                for batch in batches
            ]
        )

    total_bytes = df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_blocks = total_bytes * len(base_identifier.languages) // _BLOCK_BYTES + 1
    with working_tables(df.sparkSession) as checkpoint:
        # Checkpoint so that both passes see the same block assignment for each row.
        blocks = checkpoint(
            df.withColumn(
                "block", pmod(xxhash64(monotonically_increasing_id()), lit(num_blocks))
            )
        )
        required_keys = blocks.groupBy("block").applyInArrow(
            _required_weight_keys, "block long, slot int, key long"
        )
        block_weights = required_keys.join(identifier.models, ["slot", "key"])
        return save_result(
            blocks.groupBy("block")
            .cogroup(block_weights.groupBy("block"))
            .applyInArrow(map_block, schema)
        )


def _compute_validation_losses(
    identifier: LanguageIdentifier, validation_df: DataFrame
) -> DataFrame:
    """Score each held-out labelled text against its true language.

    Returns the language index (``group``), the cross-entropy under that language (``bits``), the tolerance scale
    (``spread``) and the log loss for each candidate sharpness (``losses``).
    """

    def evaluate_batch(
        batch: pa.RecordBatch, local_identifier: LanguageIdentifier
    ) -> pa.RecordBatch:
        entropies, lengths = _cross_entropies(local_identifier.models, batch["text"])
        labels = pc.index_in(
            batch["lang"], pa.array(local_identifier.languages)
        ).to_numpy()
        label_idx = np.arange(len(labels)), labels
        label_probs = np.column_stack(
            [
                _posteriors(entropies, lengths, sharpness)[label_idx]
                for sharpness in _SHARPNESS_GRID
            ]
        )
        losses = np.rint(-np.log(label_probs + 1e-6) / _LOSS_UNIT).astype(np.int64)
        columns = {
            "group": labels,
            "bits": entropies[label_idx],
            "spread": _tolerance_scale(lengths),
            "losses": list(losses),
        }
        return pa.record_batch(columns).filter(lengths > 0)

    return _map_with_models(
        validation_df,
        identifier,
        evaluate_batch,
        "group int, bits double, spread double, losses array<long>",
    )


def _exact_quantile_bounds(df: DataFrame, quantile: float) -> list[Row]:
    """Return the two values bracketing an exact quantile per ``group``, without sending a whole group to one task."""
    ranked = with_preceding_sum(df, ["group"], ["value"], lit(1), "rank")
    ranked = ranked.join(broadcast(df.groupBy("group").count()), "group")
    target_rank = (col("count") - 1) * quantile
    bounds = ranked.filter(col("rank").between(floor(target_rank), ceil(target_rank)))
    return bounds.groupBy("group").agg(F.min("value"), F.max("value")).collect()


def _calibrated(
    identifier: LanguageIdentifier, metrics: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate the rejection thresholds and score sharpness from the output of ``_compute_validation_losses``."""
    if metrics.isEmpty():
        return identifier
    medians = np.full(len(identifier.languages), np.inf)
    for lang_idx, lower, upper in _exact_quantile_bounds(
        metrics.select("group", metrics.bits.alias("value")), 0.5
    ):
        medians[lang_idx] = (lower + upper) / 2
    excess = (metrics.bits - lit(medians.tolist())[metrics["group"]]) / metrics.spread
    pooled = metrics.select(lit(0).alias("group"), excess.alias("value"))
    ((_, tolerance, _),) = _exact_quantile_bounds(pooled, 1 - false_rejection_rate)
    losses = metrics.agg(
        *(
            F.sum(metrics.losses[i].cast("decimal(20)"))
            for i in range(len(_SHARPNESS_GRID))
        )
    ).first()
    sharpness = _SHARPNESS_GRID[losses.index(min(losses))]
    return replace(
        identifier,
        typical=medians,
        tolerance=max(tolerance, MIN_TOLERANCE_BITS),
        sharpness=sharpness,
    )


def train_identifier(
    labelled: DataFrame,
    max_grams: int = MAX_GRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns.

    Rows with no label or no letters are ignored; duplicate rows are counted. No n-grams are pruned. Models with up
    to ``max_grams`` n-grams in total are held in memory and larger ones in a table, with identical results.

    Calibration uses two-fold cross-validation over all texts. The threshold is set to reject
    ``false_rejection_rate`` of them, but is at least half a bit per character above a language's median. A language
    whose texts all fall into one fold cannot be validated, so its predictions are never rejected.
    """
    labelled = labelled.select(col("lang").cast("string"), sanitize_utf8()).filter(
        "lang IS NOT NULL"
    )
    labelled = labelled.withColumn("set_aside", pmod(xxhash64("text"), lit(2)) == 0)
    with working_tables(labelled.sparkSession) as checkpoint:
        counts = checkpoint(_count_ngrams(labelled)).withColumn(
            "in_aside", col("in_all") - col("in_rest")
        )
        in_both_folds = (F.max("in_rest") > 0) & (F.max("in_aside") > 0)
        lang_stats = counts.groupBy("lang").agg(F.count("*"), in_both_folds).collect()
        model_sizes = {lang: size for lang, size, _ in lang_stats}
        languages = sorted(model_sizes)

        def fit_models(
            count_col: str, save_weights: CheckpointFn
        ) -> list[KneserNey] | DataFrame:
            if sum(model_sizes.values()) > max_grams:
                return save_weights(
                    _compute_kneser_ney_weights(counts, count_col, checkpoint)
                )
            collected = counts.select("lang", "gram", count_col).toArrow()
            tables = (collected.filter(pc.field("lang") == lang) for lang in languages)
            return [
                KneserNey(
                    table["gram"].to_numpy().view(np.uint64),
                    table[count_col].to_numpy(),
                )
                for table in tables
            ]

        identifier = LanguageIdentifier(
            languages,
            fit_models("in_all", save_result),
            np.full(len(languages), np.inf),
        )
        validation_df = labelled.filter(
            labelled.lang.isin(
                [lang for lang, _, has_both_folds in lang_stats if has_both_folds]
            )
        )
        folds = {
            "in_rest": validation_df.filter("set_aside"),
            "in_aside": validation_df.filter("NOT set_aside"),
        }
        metrics = (
            _compute_validation_losses(
                replace(identifier, models=fit_models(count_col, checkpoint)), fold
            )
            for count_col, fold in folds.items()
        )
        return _calibrated(
            identifier, checkpoint(union_all(metrics)), false_rejection_rate
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score``, ``cross_entropy`` in bits and ``rejected`` per row.

    Predictions use only the text, which is never truncated. Null texts and texts without letters are labelled
    ``und`` and rejected with score 0, as are all texts if the identifier has no languages. Other rejected texts
    still report their closest language. Ties are broken by language name. Rows with null or duplicate ids are
    scored normally, empty input returns no rows, and other columns are ignored.
    """

    def predict_batch(
        batch: pa.RecordBatch, local_identifier: LanguageIdentifier
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], **local_identifier.judge(batch["text"])}
        )

    schema = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    return _map_with_models(
        docs.select(long_id(), sanitize_utf8()), identifier, predict_batch, schema
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns."""

    def filter_batch(
        batch: pa.RecordBatch, local_identifier: LanguageIdentifier
    ) -> pa.RecordBatch:
        return batch.filter(
            pc.invert(local_identifier.judge(batch["text"])["rejected"])
        )

    packed = docs.select(
        sanitize_utf8(), struct("*").withField("text", lit("")).alias("rest")
    )
    accepted = _map_with_models(
        packed, identifier, filter_batch, packed.schema.toNullable()
    )
    return accepted.select(
        accepted.rest.withField("text", accepted.text).alias("row")
    ).select("row.*")


def train_with_holdout(docs: DataFrame) -> LanguageIdentifier:
    """Train on three quarters of the documents, holding out the rest for evaluation."""
    return train_identifier(docs.filter(~in_fold(4, 2)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. Documents marked ``held_out`` are excluded from training."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(docs, train_with_holdout(docs))
    return predictions.select(
        "doc_id", in_fold(4, 2).alias("held_out"), *predictions.columns[1:]
    )
