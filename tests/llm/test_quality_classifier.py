"""The classifier separates unseen spam from prose and locates spam passages using only document-level labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm.descent import minimise
from foldwise.llm.jobs import quality_scores
from foldwise.llm.passages import PASSAGE_WORDS, extract_passage_features
from foldwise.llm.quality_classifier import QualityModel, train_quality_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import load

# Synthetic test data: one passage of spam.
SPAM_TEXT = " BUY$$$ ###" * (PASSAGE_WORDS // 2)


def judged(spark, model, texts) -> list:
    return [
        row.judged
        for row in collect_sorted_by_id(
            documents(spark, texts).withColumn("judged", model.judge("text"))
        )
    ]


def test_passages_cover_every_word_and_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    bags = extract_passage_features(pa.array(texts))
    assert list(bags.per_text(bags.features[:, -2]) * PASSAGE_WORDS) == [
        len(split_words(text)) for text in texts
    ]
    np.testing.assert_array_equal(
        bags.features,
        np.vstack(
            [extract_passage_features(pa.array([text])).features for text in texts]
        ),
    )
    assert np.isfinite(bags.features).all() and bags.features[:, -2].max() <= 1


def test_repeats_are_counted_by_word_passage_and_phrase():
    (features,) = extract_passage_features(pa.array(["a a b c a b c d"])).features
    assert list(8 * features[-5:-2]) == [1, 4, 1]


def test_gradient_matches_finite_differences():
    bags = extract_passage_features(
        pa.array([generate_text(0, 200) + SPAM_TEXT, generate_text(1, 150), ""])
    )
    labels = np.array([0, 1, 1])
    model = QualityModel.untrained(4, 3, 0.0, seed=0)
    weights = np.random.default_rng(0).normal(size=len(model.flat()))

    def loss(point: np.ndarray) -> float:
        return model.with_weights(point).loss_and_gradient(bags, labels)[0]

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        model.with_weights(weights).loss_and_gradient(bags, labels)[1:],
        numerical_gradient,
        atol=1e-7,
    )


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, residual = point[0], point[1] - point[0] ** 2
        return 1 + (1 - x) ** 2 + 100 * residual**2, np.array(
            [2 * (x - 1) - 400 * x * residual, 200 * residual]
        )

    np.testing.assert_allclose(
        minimise(rosenbrock, np.array([-1.2, 1.0]), 200, 1e-14), [1, 1], atol=1e-5
    )


def test_attention_locates_spam_passage_in_text_longer_than_training_examples(spark):
    examples = [
        (
            f"{generate_text(i, 300)}{SPAM_TEXT * (i % 3 == 0)} {generate_text(-i, 5 * i)}",
            int(i % 3 > 0),
        )
        for i in range(300)
    ]
    train_df = spark.createDataFrame(
        [*examples, examples[0], ("unlabelled", None), ("odd", 7)],
        "text string, label int",
    )
    model = train_quality_model(with_conflicting_columns(train_df, "passages"))
    long_text = generate_text(1000, 99 * PASSAGE_WORDS)
    spam, clean, *edge_cases = judged(
        spark, model, [long_text + SPAM_TEXT, long_text, *EDGE_CASE_TEXTS]
    )
    assert spam.score < 0.3 and clean.score > 0.9
    assert (
        len(spam.attention) == 100
        and spam.attention[-1] > 0.3
        and sum(spam.attention) == pytest.approx(1)
    )
    assert (
        all(0 <= row.score <= 1 for row in edge_cases)
        and edge_cases[0] == edge_cases[1] == edge_cases[2]
        and edge_cases[-3] == edge_cases[-2]
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, as_folder):
    labels = load(sample_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = spark.createDataFrame(
        labels.assign(quality=labels.quality.mask(is_held_out, 1 - labels.quality))
    )
    rows = quality_scores(
        spark, [as_folder(labels=flipped_labels), sample_dir], max_labelled=None
    ).toPandas()
    eval_df = rows[rows.held_out].merge(labels)
    assert len(rows) == len(load(sample_dir, "documents")) and set(
        eval_df.doc_id
    ) == set(labels.doc_id[is_held_out])
    assert (eval_df.predicted == eval_df.quality).mean() > 0.97 and (
        rows.predicted == (rows.score >= 0.3)
    ).all()


def test_handles_single_class_and_empty_training_data(
    spark, no_docs, as_folder, caplog
):
    model = train_quality_model(
        documents(spark, ["a", None]).selectExpr("text", "1 AS label")
    )
    assert [row.score for row in judged(spark, model, [SPAM_TEXT, None])] == [
        0.75,
        0.75,
    ] and "lack a class" in caplog.text
    input_dir = as_folder(
        documents=no_docs, labels=no_docs.selectExpr("doc_id", "1 AS quality")
    )
    assert quality_scores(spark, input_dir).collect() == []
