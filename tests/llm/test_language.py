"""Tests for language identification, using synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flowloom.llm.language import kneser_ney
from flowloom.llm.language.identify import (
    TrainingConfig,
    _sample_training_texts,
    train_language_identifier,
)
from flowloom.llm.language.ngrams import iter_ngram_batches
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents, table

SYLLABLES = {
    "ka": "ka ki ko ta to mi na ru".split(),
    "ko": "ko ku ta te mo ni ra ri".split(),
    "ру": "ра ру ко ми на то".split(),
    "unknown": "sch wyr pf th zz gh".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(language: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(lang, seed))
        for lang in ("ka", "ko", "ру")
        for seed in range(150)
    ]
    rows += [
        (None, generate_text("unknown", 1)),
        ("digits", "123"),
        ("ka", None),
        *[rows[0]] * 100,
    ]
    return train_language_identifier(
        table(spark, LABELLED_SCHEMA, rows), TrainingConfig(chars_per_language=40_000)
    )


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        0.9,
        max(
            0.1,
            count_of_counts[1] / max(1, count_of_counts[1] + 2 * count_of_counts[2]),
        ),
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    (train_batch,) = iter_ngram_batches(
        pa.array([generate_text("ka", 1), generate_text("ka", 2)]), 3
    )
    (eval_batch,) = iter_ngram_batches(pa.array([generate_text("ko", 1) + " é"]), 3)
    counts = np.bincount(train_batch.uses)
    model = kneser_ney.fit(train_batch.distinct, counts)
    ngram_counts = Counter(dict(zip(map(tuple, train_batch.distinct), counts)))
    expected = [
        reference_probability(ngram_counts, tuple(ngram))
        for ngram in eval_batch.distinct
    ]
    assert kneser_ney.probabilities([model], eval_batch.distinct)[0] == pytest.approx(
        expected, 1e-5
    )
    continuations = np.array(
        [(ord("k"), ord("a"), code) for code in range(kneser_ney.ALPHABET_SIZE)], "u4"
    )
    assert kneser_ney.probabilities([model], continuations).sum() == pytest.approx(
        1, 1e-5
    )


def test_ngrams_ignore_case_and_punctuation_and_respect_text_boundaries():
    (batch,) = iter_ngram_batches(pa.array(["Ab, 12 É!", "?", "c"]), 3)
    ngrams = ["".join(map(chr, ngram)) for ngram in batch.distinct[batch.uses]]
    assert ngrams == ["\1 a", " ab", "ab ", "b é", " é ", "\1 c", " c "]
    assert (list(batch.rows), list(batch.bounds)) == ([0, 2], [0, 5, 7])


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    assert list(identifier.models) == ["ka", "ko", "ру"]
    rows = [
        (lang, generate_text(lang, seed, 20))
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    rows.append(("ko", generate_text("ka", 0, 1000) + generate_text("ko", 0, 250_000)))
    for row in (
        identifier.predict(table(spark, LABELLED_SCHEMA, rows)).drop("text").collect()
    ):
        assert row.rejected == (row.lang == "unknown") and 0 <= row.score <= 1
        assert row.rejected or row.lang_pred == row.lang


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [("ka", generate_text("ka", seed)) for seed in range(200)]
    config = TrainingConfig(chars_per_language=30_000)
    baseline, with_duplicates = (
        collect_sorted_rows(
            _sample_training_texts(table(spark, LABELLED_SCHEMA, labelled), config),
            "text",
            "calibrates",
        )
        for labelled in (rows, rows + [rows[0]] * 1800)
    )
    assert sum(len(text) for text, _ in with_duplicates) == pytest.approx(
        30_000, rel=0.25
    )
    assert with_duplicates == baseline and any(
        is_calibration for _, is_calibration in with_duplicates
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, identifier):
    text = generate_text("ka", 2000)
    docs = make_documents(
        spark, {1: None, 2: "", 3: "12 %% 😀", 4: text}, (4, text), (None, text.upper())
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "prediction", "rejected"], lit("mine"))
    )
    predictions = collect_sorted_rows(
        identifier.predict(docs), "lang_pred", "rejected", "score"
    )
    assert (
        predictions == [("ka", False, predictions[0][2])] * 3 + [("und", True, 0.0)] * 3
    )
    accepted_df = identifier.accepted(docs)
    assert accepted_df.columns == docs.columns and collect_sorted_rows(
        accepted_df, "doc_id"
    ) == [(None,), (4,), (4,)]


def test_empty_training_set_and_tied_languages(spark):
    docs = make_documents(spark, {1: "abc", 2: None})
    empty_identifier = train_language_identifier(table(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        empty_identifier.predict(docs), "lang_pred", "rejected"
    ) == [
        ("und", False),
        ("und", True),
    ]
    assert empty_identifier.predict(make_documents(spark, {})).collect() == []
    tied_df = table(spark, LABELLED_SCHEMA, [("y", "abc"), ("x", "abc")])
    assert collect_sorted_rows(
        train_language_identifier(tied_df).predict(docs), "lang_pred", "score"
    ) == [
        ("und", 0),
        ("x", 0.5),
    ]
    with pytest.raises(ValueError, match="max_languages"):
        train_language_identifier(tied_df, TrainingConfig(max_languages=1))
