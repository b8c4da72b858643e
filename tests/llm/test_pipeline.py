"""The output of each pipeline stage propagates to the final tokenised corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldwise.llm.corpus import load_tokenizer
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import read_output_table


@pytest.fixture
def corpus(spark):
    # The insult and the email address are synthetic test data.
    texts = [
        f"{generate_text(i, 60)} {'You idiot.' if i % 5 == 0 else 'Write to jo@example.org.'}"
        for i in range(300)
    ]
    texts += [
        texts[1],
        texts[2].replace("the", "THE"),
        None,
        "",
        generate_text(0, 50_000),
    ]
    sources = ["web" if i % 7 else None for i in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, sources=sources),
        "given",
        "score",
        "pii_spans",
        "epoch",
        "n_tokens",
    )
    return docs.union(docs.where("doc_id = 3"))


def test_each_stage_consumes_previous_stage_output(spark, corpus, as_folder, out):
    labels = corpus.where("doc_id < 200").select(
        "doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")
    )
    tokens = corpus_pipeline.run(spark, as_folder(documents=corpus, labels=labels), out)
    non_toxic, deduplicated, pseudonymised, mixed = tables = [
        read_output_table(spark, out, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic_ids = {i for i in range(300) if i % 5}

    assert all(
        list(table.columns) == corpus.columns and set(table.epoch) == {"mine"}
        for table in tables
    )
    assert set(non_toxic.doc_id) == non_toxic_ids | {300, 301, 302, 303, 304}
    assert (
        sorted(deduplicated.doc_id)
        == sorted(pseudonymised.doc_id)
        == sorted(non_toxic_ids | {302, 304})
    )
    assert not pseudonymised.text.str.contains(
        "jo@example"
    ).any() and pseudonymised.text.str.len().equals(pseudonymised.n_chars)
    assert mixed.source.isna().sum() > 2 * pseudonymised.source.isna().sum()
    decoded = tokens.select(
        "doc_id", load_tokenizer(spark).decode("token_ids").cast("string")
    ).collect()
    assert sorted(decoded) == sorted(zip(mixed.doc_id, mixed.text.fillna("")))


def test_empty_input(spark, no_docs, as_folder):
    input_dir = as_folder(
        documents=no_docs, labels=no_docs.select("doc_id", F.lit(0).alias("toxic"))
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []


def test_rerun_resumes_after_last_completed_stage(
    spark, odd_docs, as_folder, out, monkeypatch
):
    calls = []

    def make_stage(name: str):
        def apply(spark, docs, folder):
            calls.append(name)
            if calls == ["first", "second"]:
                raise OSError("made up for the test")
            return docs.drop("text")

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    input_dir = as_folder(documents=odd_docs, labels=odd_docs.select("doc_id"))
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, input_dir, out)
    assert [corpus_pipeline.run(spark, input_dir, out).count() for _ in range(2)] == [
        odd_docs.count()
    ] * 2
    assert calls == ["first", "second", "second"]
    odd_docs.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, input_dir, out).count() == 2 * odd_docs.count()
