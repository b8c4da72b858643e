"""Corpus pipeline: filter toxic documents, remove near-duplicates, pseudonymise, mix sources and tokenise.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema, including extra columns with any name. Null text is treated as empty, and empty input
produces empty output. Documents are loaded whole, so a worker needs enough memory for roughly a dozen copies of any
single document.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import __version__
from foldwise.llm.corpus import (
    default_ranks_path,
    files_checksum,
    get_max_labels,
    load_tokenizer,
    get_pseudonym_key,
    read_corpus_table,
)
from foldwise.llm.jobs import TOXICITY_THRESHOLD, toxicity_score
from foldwise.llm.mixing import mix_sources
from foldwise.llm.pseudonyms import pseudonymise
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.runtime import digest
from foldwise.sources.store import JobOutput


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a classifier trained on these documents and the ``labels`` table.

    Duplicate rows get the same prediction. If a class is absent from the labels, warn and keep all rows.
    """
    score = toxicity_score(
        docs, read_corpus_table(spark, sf_dir, "labels"), get_max_labels(spark)
    )
    return docs.where(score < TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Documents without words form one group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in every row. Nulls and text lengths are preserved, so ``n_chars`` remains valid."""
    pseudonymised_df = pseudonymise(
        docs.select("text", F.struct("*").alias("given")), get_pseudonym_key(spark)
    )
    return pseudonymised_df.select(
        F.col("given").withField("text", F.col("text")).alias("given")
    ).select("given.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per copy. Null counts as a single source."""
    return mix_sources(
        docs.select("doc_id", "text", "source", F.struct("*").alias("given"))
    ).select("given.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    encoded_df = docs.select(
        "doc_id", "source", load_tokenizer(spark).encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materialising each stage's output as a Parquet table for the next stage.

    A rerun with the same output directory skips stages already completed with the same input files and settings.
    """
    output = JobOutput(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    checksums = files_checksum(docs), files_checksum(
        read_corpus_table(spark, sf_dir, "labels")
    )
    fingerprint = digest(
        __version__,
        checksums,
        get_max_labels(spark),
        get_pseudonym_key(spark),
        default_ranks_path(),
    )
    for name, stage in STAGES:
        table = output.table(name).keep_current(
            fingerprint, partial(stage, spark, docs, sf_dir)
        )
        docs = table.read()
        fingerprint = digest(table.versions())
    return docs
