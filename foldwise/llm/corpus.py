"""Corpus table readers, and job configuration from the Spark conf and environment variables."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.bpe import Tokenizer, Vocabulary
from foldwise.llm.examples import MAX_LABELLED
from foldwise.sources.tables import DataDir, resolve_table_path

log = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_50k.tiktoken"
PSEUDONYM_KEY_CONF = "spark.foldwise.pseudonyms.secret"
MAX_LABELS_CONF = "spark.foldwise.labels.max"
INSECURE_DEMO_KEY = "trial key that protects nothing"


def read_corpus_table(
    spark: SparkSession, data_dir: DataDir, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``documents``, ``labels``, ``pages`` or ``embeddings`` from the first directory containing it."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def files_checksum(df: DataFrame) -> int | None:
    """Checksum the paths, sizes and modification times of a freshly read table's files, without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hashes_df = df.select(
        F.xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        ).alias("file")
    )
    return file_hashes_df.distinct().select(F.bit_xor("file")).first()[0]


def get_max_labels(spark: SparkSession) -> int:
    """Return the maximum number of training labels, as set by ``MAX_LABELS_CONF``; 0 means no limit."""
    return int(spark.conf.get(MAX_LABELS_CONF, str(MAX_LABELLED)))


def default_ranks_path() -> Path:
    """Return the path to ``RANK_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


def load_tokenizer(spark: SparkSession, ranks_path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a rank file, defaulting to ``default_ranks_path``."""
    return Tokenizer(spark, Vocabulary.read(ranks_path or default_ranks_path()))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set by ``PSEUDONYM_KEY_CONF``. If unset, log a warning and fall back to the insecure demo key."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_CONF, None)):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_CONF
        )
    return key or INSECURE_DEMO_KEY
