"""Training and inference for document language identification.

Each text is assigned the language whose model gives the lowest cross-entropy per character. The
prediction is rejected if that value exceeds the language's median by more than a threshold, which
is calibrated on held-out labelled texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from flowloom.llm.arrays import Batches, struct_array
from flowloom.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from flowloom.llm.language import kneser_ney
from flowloom.llm.language.ngrams import iter_ngram_batches
from flowloom.llm.steps import as_one_step, store_and_count
from flowloom.llm.tasks import batch_column, map_batches
from flowloom.session import release

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang_pred string, score double, cross_entropy double, excess double, rejected boolean>"

# Labelled texts are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4

# Text length at which the sampling variance of cross-entropy equals the between-text variance.
SHORT_TEXT_CHARS = 200

# Cap on the effective text length used for scoring, since characters are far from independent.
EVIDENCE_CHARS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training each language's model on a random sample of distinct, whole texts.

    A sample has about `chars_per_language` characters, or one text if that is longer. Together with
    `max_languages`, this bounds model size. `false_rejections` is the target rejection rate for
    known languages. Texts less than `min_excess` bits per character above the median are accepted.
    """

    order: int = 4
    chars_per_language: int = 2_000_000
    max_languages: int = 256
    false_rejections: float = 0.002
    min_excess: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with per-language models and median cross-entropies, and a rejection threshold."""

    order: int
    models: dict[str, kneser_ney.Model]
    typical: dict[str, float]
    max_excess: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` (0 to 1), `cross_entropy`, `excess` and `rejected` columns.

        Only the text is used, so duplicates and null ids have no effect. Ties are broken by
        language name. Texts that are null or have no letters get `und` with score 0 and are
        rejected. With no trained models, all other texts also get `und` but are not rejected.
        """
        return with_struct_fields(docs, self._prediction(docs.sparkSession))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `predict` does not reject, unmodified."""
        temp_col = unique_column_name(docs, "prediction")
        predicted = docs.withColumn(temp_col, self._prediction(docs.sparkSession))
        return predicted.where(~col(temp_col)["rejected"]).drop(temp_col)

    def _prediction(self, spark: SparkSession) -> Column:
        order, max_excess = self.order, self.max_excess
        labels = np.array([*self.models, UNDETERMINED], object)
        medians = np.array([self.typical.get(label, np.nan) for label in labels])
        models = spark.sparkContext.broadcast(list(self.models.values()))

        def predict_batch(texts: pa.Array) -> pa.Array:
            entropies, chars = kneser_ney.cross_entropies(models.value, texts, order)
            entropies = np.column_stack([entropies, np.where(chars > 0, 1e9, -1.0)])
            best_idx = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            is_unknown = best_idx == len(labels) - 1
            logits = (min_entropy[:, None] - entropies) * np.minimum(
                chars, EVIDENCE_CHARS
            )[:, None]
            excess = (min_entropy - medians[best_idx]) * np.sqrt(
                chars / (chars + SHORT_TEXT_CHARS)
            )
            return struct_array(
                lang_pred=pa.array(labels[best_idx], pa.string()),
                score=np.where(is_unknown, 0.0, 1 / np.exp2(logits).sum(axis=1)),
                cross_entropy=pa.array(min_entropy, mask=is_unknown),
                excess=pa.array(excess, mask=np.isnan(excess)),
                rejected=(chars == 0) | (excess > max_excess),
            )

        return batch_column(predict_batch, PREDICTION_SCHEMA, text_or_empty())


def train_language_identifier(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on the `text` and `lang` columns, ignoring rows with no label or no letters.

    Duplicate texts count once. Raises `ValueError` if there are more than `max_languages` labels.
    """
    if training.order < 2:
        raise ValueError("the order must be 2 or more")
    sample = _sample_training_texts(labelled, training)
    counts = _count_ngrams(sample, training.order)
    provisional = LanguageIdentifier(
        training.order, _fit_models(counts, "fitting", training.order), {}, np.inf
    )
    final = replace(provisional, models=_fit_models(counts, "all", training.order))
    calibrated = _calibrate(final, provisional, sample.where("calibrates"), training)
    release(sample)
    return calibrated


@as_one_step
def _sample_training_texts(labelled: DataFrame, training: TrainingConfig) -> DataFrame:
    df = labelled.select(col("lang").cast("string"), text_or_empty().alias("text"))
    df = df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    df = df.withColumn("hash", xxhash64("text"))
    # Duplicates are sampled together and count once, so they must not lower the sampling fraction.
    text_lengths = df.select("lang", "hash", length("text").alias("chars")).distinct()
    sample_key = shiftrightunsigned("hash", 11) / 2**53
    fraction = greatest(training.chars_per_language / F.sum("chars"), F.min(sample_key))
    fractions, n_langs = store_and_count(
        text_lengths.groupBy("lang").agg(fraction.alias("share"))
    )
    if n_langs > training.max_languages:
        raise ValueError(f"{n_langs} different labels are more than max_languages")
    sampled = df.join(broadcast(fractions), "lang").where(sample_key <= col("share"))
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    return (
        sampled.select("lang", "text").distinct().withColumn("calibrates", is_holdout)
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Count each `gram` per `lang`, both with (`all`) and without (`fitting`) the holdout set."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            folds = (
                pa.table(batch)
                .group_by(["lang", "calibrates"])
                .aggregate([("text", "list")])
            )
            for lang, is_holdout, texts in zip(
                *folds.select(["lang", "calibrates", "text_list"])
            ):
                for distinct, ngram_ids, _, _ in iter_ngram_batches(
                    texts.values, order
                ):
                    counts = np.bincount(ngram_ids)
                    ngrams = pa.array(
                        distinct.view(f"V{4 * order}").ravel().tolist(), pa.binary()
                    )
                    columns = [pa.repeat(lang, len(counts)), ngrams, counts]
                    columns.append(counts * (not is_holdout.as_py()))
                    yield pa.record_batch(columns, ["lang", "gram", "all", "fitting"])

    partial = map_batches(
        sample, count_batches, "lang string, gram binary, all long, fitting long"
    )
    totals = (F.sum(name).alias(name) for name in ("all", "fitting"))
    return partial.groupBy("lang", "gram").agg(*totals).toArrow()


def _fit_models(
    counts: pa.Table, column: str, order: int
) -> dict[str, kneser_ney.Model]:
    seen = counts.filter(counts[column].to_numpy() > 0)
    by_lang = (
        seen.group_by("lang")
        .aggregate([("gram", "list"), (column, "list")])
        .sort_by("lang")
    )
    models = {}
    for lang, ngrams, freqs in zip(
        by_lang["lang"], by_lang["gram_list"], by_lang[f"{column}_list"]
    ):
        code_points = np.frombuffer(b"".join(ngrams.as_py()), np.uint32).reshape(
            -1, order
        )
        models[lang.as_py()] = kneser_ney.fit(code_points, freqs.values.to_numpy())
    return models


def _calibrate(
    final: LanguageIdentifier,
    provisional: LanguageIdentifier,
    holdout: DataFrame,
    training: TrainingConfig,
) -> LanguageIdentifier:
    """Calibrate rejection. Languages without holdout texts get no median and are never rejected."""
    zero_baseline = replace(provisional, typical=dict.fromkeys(provisional.models, 0.0))
    correct = zero_baseline.predict(holdout).where(
        "lang_pred = lang AND cross_entropy > 0"
    )
    scores = correct.select("lang", "cross_entropy", "excess").toArrow().to_pandas()
    if scores.empty:
        return final
    medians = scores.groupby("lang")["cross_entropy"].median()
    excess = scores["excess"] * (
        1 - scores["lang"].map(medians) / scores["cross_entropy"]
    )
    threshold = max(
        training.min_excess, excess.quantile(1 - training.false_rejections, "higher")
    )
    return replace(final, typical=medians.to_dict(), max_excess=float(threshold))
