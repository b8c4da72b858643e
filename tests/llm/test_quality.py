"""Quality metrics are exact, and the label model recovers rule accuracies without ground-truth labels."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from foldwise.llm.jobs import quality_verdicts
from foldwise.llm.quality import Rule, fit_label_model, score_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import load


def base_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[i:] for i in range(5))))
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference_on_edge_case_texts(spark, odd_docs, as_folder):
    input_dir = as_folder(
        documents=with_conflicting_columns(
            odd_docs.union(odd_docs), "n_words", "measures", "kept"
        )
    )
    rows = collect_sorted_by_id(quality_verdicts(spark, input_dir))
    assert rows[::2] == rows[1::2] and [row[1:7] for row in rows[::2]] == list(
        map(base_measures, EDGE_CASE_TEXTS)
    )
    assert [row.doc_id for row in rows[::2] if row.kept] == [9, 10, 11]


def test_predictions_agree_with_unseen_labels(spark, sample_dir):
    rows = (
        quality_verdicts(spark, sample_dir)
        .toPandas()
        .merge(load(sample_dir, "documents"), validate="1:1")
    )
    assert list(rows.iloc[:, 1:7].itertuples(index=False)) == list(
        map(base_measures, rows.text)
    )
    labelled = rows[~rows.base_failed].merge(load(sample_dir, "labels"))
    assert (
        labelled.kept[labelled.quality == 1].mean() > 0.99
        and labelled.kept[labelled.quality == 0].mean() < 0.1
    )


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.55]
    truth = rng.choice([1, -1], 40_000, p=[0.7, 0.3])
    votes = {
        f"v{i}": truth
        * rng.choice([1, -1], len(truth), p=[accuracy, 1 - accuracy])
        * (rng.random(len(truth)) < 0.8)
        for i, accuracy in enumerate(accuracies)
    }
    votes_df = spark.createDataFrame(pd.DataFrame(votes).assign(truth=truth))
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} = 1", f"{name} = -1") for name in votes]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], [accuracies] * 2, atol=0.02
    )
    scored = votes_df.withColumn("p", model.probability()).toPandas()
    passes_all = scored[list(votes)].min(axis=1) >= 0
    assert (
        ((scored.p >= 0.5) == (scored.truth == 1)).mean()
        > 0.94
        > 0.7
        > (passes_all == (scored.truth == 1)).mean()
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_docs = documents(
        spark,
        [generate_text(seed, 12 + 5 * seed) for seed in range(100)],
        ids=[None, *range(99)],
    )
    assert score_quality(clean_docs).where("is_good").count() == 100


def test_empty_input(no_docs):
    assert score_quality(no_docs).collect() == []
