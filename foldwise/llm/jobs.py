"""Job entry points that run each corpus operator over its full input table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.chunks import remove_duplicate_spans
from foldwise.llm.corpus import load_tokenizer, get_pseudonym_key, read_corpus_table
from foldwise.llm.examples import MAX_LABELLED, labelled_examples
from foldwise.llm.hard_negatives import mine_hard_negatives
from foldwise.llm.minhash import MinHash, as_hex, hex_digits
from foldwise.llm.mixing import MixtureConfig, mix_sources
from foldwise.llm.pseudonyms import pseudonymise
from foldwise.llm.quality import score_quality
from foldwise.llm.quality_classifier import train_quality_model
from foldwise.llm.secret_scans import BASE_RULES, BlobScanStore
from foldwise.llm.simhash import find_near_duplicate_groups
from foldwise.llm.toxicity import train_toxicity_model
from foldwise.llm.vectors import quantise
from foldwise.llm.warc_reader import read_warc
from foldwise.llm.warc_writer import parse_page_id, write_warc
from foldwise.llm.whitening import fit_whitening
from foldwise.sources import files
from foldwise.sources.store import JobOutput
from foldwise.sources.tables import DataDir

IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# DuckDB reference query that computes the result of ``archive_pages`` without writing an archive.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       IF(holder > page_id, 'revisit', 'response') AS record_type, IF(holder > page_id, holder, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           IF(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), NULL) AS holder
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def temperature_mix(
    spark: SparkSession,
    data_dir: DataDir,
    target_entropy: float | None = None,
    max_epochs: float = MixtureConfig.max_epochs,
    budget_tokens: int | None = None,
) -> DataFrame:
    """Sample a mixture that upweights small sources, returning each document occurrence and its position."""
    mixed = mix_sources(
        read_corpus_table(spark, data_dir),
        MixtureConfig(target_entropy, max_epochs, budget_tokens),
    )
    return mixed.select(
        "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
    )


def document_fingerprints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint per document for similarity estimation."""
    fingerprint = as_hex(MinHash().fingerprint("text"))
    return read_corpus_table(spark, data_dir).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def quality_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify documents by the votes of the quality rules. Very short or highly repetitive documents always fail."""
    scored = score_quality(read_corpus_table(spark, data_dir))
    return scored.withColumn(
        "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        *(
            "is_good AND NOT base_failed AS kept",
            "quality_probability",
            "array_join(objections, ',') AS objections",
        ),
    )


def token_digests(
    spark: SparkSession, data_dir: DataDir, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, hashing the token ids and decoded bytes to audit a tokenised corpus."""

    @F.arrow_udf("string")
    def ids_sha256(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ]
        )

    tokenizer = load_tokenizer(spark, ranks_path)
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("token_ids")
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new ``archives`` directory and return the records read back from it."""
    archive_dir = f"{JobOutput(spark, output_dir, 'archive_pages').folder}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    declared_length = headers["warc-payload-length"].cast("long")
    return read_warc(spark, files.escape_glob(archive_dir)).select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, declared_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def toxicity_score(
    docs: DataFrame, labels: DataFrame, max_labelled: int | None = MAX_LABELLED
) -> Column:
    """Train a toxicity classifier on the labelled ``docs`` outside the 20% holdout and return its ``text`` score."""
    return train_toxicity_model(
        labelled_examples(docs, labels.where(f"NOT ({IS_HELD_OUT})"), max_labelled)
    ).score("text")


def toxicity_scores(
    spark: SparkSession, data_dir: DataDir, max_labelled: int | None = MAX_LABELLED
) -> DataFrame:
    """Train the toxicity classifier and score every document.

    Holds out 20% of the labels for validation and trains on at most ``max_labelled`` of the rest; 0 means no limit.
    """
    docs = read_corpus_table(spark, data_dir)
    score = toxicity_score(
        docs, read_corpus_table(spark, data_dir, "labels"), max_labelled
    )
    scored = docs.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def secret_findings(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Reruns with the same ``ledger`` table cover only new texts and changed rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f.kind, f[start_field], f.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scan_store = BlobScanStore(
        JobOutput(spark, output_dir, "secret_findings").table("ledger")
    )
    return scan_store.scan(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        format_spans(F.col("findings"), "secret_start").alias("secret_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", hex_digits("fingerprint"))


def pseudonymised_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replace PII in every document with format-preserving pseudonyms and report the replaced spans."""
    docs = pseudonymise(read_corpus_table(spark, data_dir), get_pseudonym_key(spark))
    return docs.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )


def deduplicated_passages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate passages across the corpus and report the byte ranges removed from each document."""
    return remove_duplicate_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text", "removed_bytes", "removed_spans"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: DataDir, n_components: int = 8
) -> DataFrame:
    """Whiten each embedding along the leading principal components, returning null for invalid embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = F.col("embedding")
    return embeddings.select(
        "vec_id",
        fit_whitening(embeddings, vector, n_components)
        .whiten(vector)
        .alias("whitened"),
    )


def quality_scores(
    spark: SparkSession, data_dir: DataDir, max_labelled: int | None = MAX_LABELLED
) -> DataFrame:
    """Train the quality classifier, score every document and report its highest-attention passage (1-based).

    Holds out 20% of the labels for validation and trains on at most ``max_labelled`` of the rest; 0 means no limit.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_quality_model(
        labelled_examples(
            docs, labels.where(f"NOT ({IS_HELD_OUT})"), max_labelled, "quality"
        )
    )
    return docs.select("doc_id", model.judge("text").alias("judged")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "judged.score",
        f"int(judged.score >= {QUALITY_THRESHOLD}D) AS predicted",
        "size(judged.attention) AS n_passages",
        "int(array_position(judged.attention, array_max(judged.attention))) AS key_passage",
    )


def hard_negative_triples(
    spark: SparkSession, data_dir: DataDir, anchor_every: int = 100, scale: int = 256
) -> DataFrame:
    """Pair each anchor's nearest same-label neighbours with hard negatives that score just below them.

    Anchors are the rows whose id is a multiple of ``anchor_every``. Embeddings are quantised in steps of
    ``1 / scale``, which makes all scores and ties exact.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantise("embedding", scale)
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_every == 0)
