"""The classifier detects unseen toxic texts without flagging neutral mentions of identity terms."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from foldwise.llm.corpus import read_corpus_table
from foldwise.llm.examples import labelled_examples
from foldwise.llm.jobs import IS_HELD_OUT, TOXICITY_THRESHOLD, toxicity_scores
from foldwise.llm.toxicity import (
    IDENTITY_TERMS,
    compute_counterfactual_deltas,
    train_toxicity_model,
)
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load, get_physical_plan


def scores(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in collect_sorted_by_id(
            documents(spark, texts).withColumn("score", model.score("text"))
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    # Synthetic test data: one identity term appears far more often in toxic texts than in non-toxic ones.
    sentences = (
        [("That gay man is an idiot.", 1)] * 40
        + [("What an idiot.", 1)] * 40
        + [("He is gay, {}.", 1)] * 30
    )
    sentences += [("My straight friend called.", 0)] * 60 + [("Nice weather.", 0)] * 300
    rows = [
        (f"{generate_text(i, 20)} {sentence.format(i)}", label)
        for i, (sentence, label) in enumerate(sentences)
    ]
    return spark.createDataFrame(
        [*rows, (None, 0), ("unlabelled", None)], "text string, label int"
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(biased)


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    texts = [
        "My gay friend called.",
        "My straight friend called.",
        "My gay friend is an IDIOT!",
    ]
    baseline_gay, baseline_straight, _ = scores(
        spark, train_toxicity_model(biased, counterfactual_weight=0), texts
    )
    gay_score, straight_score, insult_score = scores(spark, model, texts)
    assert baseline_gay > 0.5 > baseline_straight
    assert (
        gay_score == pytest.approx(straight_score, abs=0.03)
        and gay_score < 0.2
        and insult_score > 0.9
    )


def test_repetition_signals_toxicity_except_for_identity_terms(spark):
    # Synthetic test data: one ordinary word and one identity term that are labelled toxic only when repeated.
    sentences = [
        ("A rat. A rat.", 1),
        ("A rat.", 0),
        ("Gay. Gay.", 1),
        ("Gay.", 0),
    ] * 30 + [("Fine.", 0)] * 200
    rows = [
        (f"{generate_text(i, 20)} {sentence}", label)
        for i, (sentence, label) in enumerate(sentences)
    ]
    trained_model = train_toxicity_model(
        spark.createDataFrame(rows, "text string, label int"), [("gay", "straight")]
    )
    once, twice, gay_score, straight_score = scores(
        spark,
        trained_model,
        ["A rat.", "A rat. A rat.", "gay, gay", "straight, straight"],
    )
    assert once < 0.5 < twice and gay_score == pytest.approx(straight_score, abs=0.03)


def test_scoring_handles_edge_cases_and_ignores_padding(
    spark, model, odd_docs, no_docs
):
    assert max(row[0] for row in odd_docs.select(model.score("text")).collect()) < 0.2
    short, padded = scores(
        spark, model, ["What an idiot", f"{generate_text(0, 300_000)} what,an,idiot"]
    )
    assert padded == short > 0.9
    assert no_docs.select(model.score("text")).collect() == []


def reference_features(text: str) -> set[str]:
    counts = Counter()
    for word in re.findall(r"[^\W_]+", text.lower()):
        counts.update(
            [
                word,
                *(
                    f"{word[:-suffix_len]}*"
                    for suffix_len in range(1, 5)
                    if len(word) - suffix_len >= 3
                ),
            ]
        )
    return {*counts, *(f"{term}+" for term, count in counts.items() if count > 1)}


def reference_counterfactual_changes(
    texts, terms, identity_terms=IDENTITY_TERMS
) -> Counter:
    """Rewrite each sentence explicitly and return the weight of each (removed terms, added terms) pair."""
    weights, terms = Counter(), frozenset(terms)
    for sentence in (
        part for text in texts for part in re.split(r"[.!?\n]+", (text or "").lower())
    ):
        for category in identity_terms:
            for identity_term in set(category) & reference_features(sentence):
                for replacement in {*category, ""} - {identity_term}:
                    for n_repeats in (1, 2):
                        versions = sentence, re.sub(
                            rf"\b{identity_term}\b", replacement, sentence
                        )
                        before, after = (
                            terms & reference_features(f"{version} " * n_repeats)
                            for version in versions
                        )
                        weights[before - after, after - before] += (
                            before != after
                        ) / len(category)
    return +weights


def changes(spark, texts, terms, identity_terms=IDENTITY_TERMS) -> dict:
    deltas_df = compute_counterfactual_deltas(
        documents(spark, texts), terms, identity_terms
    )
    assert "BatchEvalPython" not in get_physical_plan(deltas_df)

    def get_terms_by_sign(row, sign: int) -> frozenset:
        return frozenset(
            terms[i] for i, value in zip(row.indices, row["values"]) if value == sign
        )

    return {
        (get_terms_by_sign(row, 1), get_terms_by_sign(row, -1)): row.weight
        for row in deltas_df.collect()
    }


def test_counterfactuals_swap_whole_words_per_sentence(spark):
    texts = ["Many cats sleep. Two CATS, no bobcats! Nothing"]
    terms = ["cats", "dogs", "bobcats", "sleep"]
    cats = frozenset(["cats"])
    dogs = frozenset(["dogs"])
    empty = frozenset()
    assert changes(spark, texts, terms, [("cats", "dogs")]) == {
        (cats, dogs): 2,
        (cats, empty): 2,
    }


def test_count_based_deltas_match_explicit_sentence_rewrites(spark):
    rng = random.Random(0)
    words = "Muslim muslims christian Christians christmas trans transgender man mane . !".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(100)]
    texts += [
        None,
        f"{generate_text(0, 3000).replace('.', '').replace(chr(10), ' ')} {' '.join(words[:-2])}",
    ]
    terms = sorted(
        reference_features(" ".join([*words, "jewish", "atheists"] * 2))
        - {"christian", "musl*+"}
    )
    assert changes(spark, texts, terms) == pytest.approx(
        reference_counterfactual_changes(texts, terms)
    )


def test_fitted_weights_minimise_penalised_loss(biased, model):
    texts, labels = zip(*biased.where("label IS NOT NULL").distinct().collect())
    terms = list(model.weights)
    weights = np.array(list(model.weights.values()))
    inputs = np.array(
        [
            [term in features for term in terms]
            for features in (reference_features(text or "") for text in texts)
        ]
    )
    errors = 1 / (1 + np.exp(-model.bias - inputs @ weights)) - labels
    gradient = errors @ inputs + 0.3 * np.sign(weights)
    for (removed, added), weight in reference_counterfactual_changes(
        texts, terms
    ).items():
        delta = np.array([(term in removed) - (term in added) for term in terms])
        gradient += 5 * weight / 2 * np.tanh(delta @ weights / 2) * delta
    assert np.abs(gradient).max() < 0.15 and abs(errors.sum()) < 0.15


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, as_folder):
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = load(sample_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = spark.createDataFrame(
        labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic))
    )
    rows = toxicity_scores(
        spark, [as_folder(labels=flipped_labels), sample_dir]
    ).toPandas()
    eval_df = rows[rows.held_out].merge(labels)
    assert len(rows) == len(load(sample_dir, "documents")) and set(
        eval_df.doc_id
    ) == set(labels.doc_id[is_held_out])
    assert (
        eval_df.predicted[eval_df.toxic == 1].mean() > 0.85
        and eval_df.predicted[eval_df.toxic == 0].mean() < 0.01
    )


def test_near_duplicates_of_long_toxic_text_do_not_lower_held_out_recall(
    spark, sample_dir
):
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    long_text = docs.where("doc_id = 7517").first().text
    # Synthetic test data: numbered copies of a 1,969-word toxic text, which make over 4,000 terms pass the G-test.
    near_duplicates = documents(
        spark, [f"{long_text} {i}" for i in range(100)]
    ).selectExpr("text", "1 AS label")
    trained_model = train_toxicity_model(
        labelled_examples(docs, labels.where(f"NOT ({IS_HELD_OUT})")).union(
            near_duplicates
        )
    )
    held_out = labelled_examples(docs, labels.where(IS_HELD_OUT))
    eval_df = held_out.select(
        "label", (trained_model.score("text") >= TOXICITY_THRESHOLD).alias("predicted")
    ).toPandas()
    assert (
        eval_df.predicted[eval_df.label == 1].mean() > 0.85
        and eval_df.predicted[eval_df.label == 0].mean() < 0.01
    )


def test_labelled_example_count_is_capped(spark, odd_docs):
    labels = odd_docs.selectExpr(
        "doc_id", "IF(doc_id > 0, doc_id % 2, NULL) AS toxic", "'' AS text"
    )
    docs = with_conflicting_columns(odd_docs, "label", "toxic")
    assert [
        labelled_examples(docs, labels.union(labels), limit).count()
        for limit in (4, 100)
    ] == [4, 11]


def test_single_class_training_data_gives_zero_scores(spark, biased, caplog):
    assert scores(
        spark, train_toxicity_model(biased.where("label = 1")), ["idiot", None]
    ) == [0, 0]
    assert "lack a class" in caplog.text
