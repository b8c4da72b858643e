"""Labelled training examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 30_000
MAX_BROADCAST_LABELS = 1_000_000


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int | None = MAX_LABELLED,
    label_col: str = "toxic",
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents whose ``label_col`` in ``labels`` is 0 or 1.

    Samples at most ``max_labelled`` labels by smallest ``doc_id`` hash; ``None`` or 0 disables the limit. If the
    limit is small enough, the labels are broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).where(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.withColumn(
        "label", F.col("label").cast("int")
    ).distinct()
    if max_labelled:
        valid_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
            max_labelled
        )
        valid_labels = (
            F.broadcast(valid_labels)
            if max_labelled <= MAX_BROADCAST_LABELS
            else valid_labels
        )
    return (
        docs.select("doc_id", "text")
        .join(valid_labels, "doc_id")
        .select("text", "label")
    )
