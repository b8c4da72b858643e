"""An attention-based multiple-instance quality classifier trained on document-level labels only.

Each text is a bag of passages. A single layer encodes each passage, gated attention assigns the passage weights,
and a logistic head scores their weighted mean (Ilse et al., 2018). A short low-quality section can therefore
determine a long text's score, and the attention weights locate it. All three components are trained jointly on
gradients aggregated by Spark.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import apply_to_texts, to_list_array
from foldwise.llm.descent import minimise
from foldwise.llm.passages import N_FEATURES, PassageBags, extract_passage_features
from foldwise.operators.sums import Vectors, aggregate_vectors
from foldwise.runtime import PARTITION_BYTES, core_count, reliable_checkpoint

log = logging.getLogger(__name__)

SLICE_BYTES = 2 * 2**20
LEAST_PARTITION_BYTES = 2 * 2**20
PASSAGE_BYTES = 4 * N_FEATURES
TOLERANCE = 0.01


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    log_odds: np.ndarray


class QualityModel(NamedTuple):
    """Weights of the passage encoder, the gated attention (two branches and a projection) and the logistic head."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_hidden: int, n_attention: int, log_odds: float, seed: int
    ) -> QualityModel:
        """Initialise a model that predicts the same ``log_odds`` for every text."""
        rng = np.random.default_rng(seed)
        shapes = [
            (N_FEATURES, n_hidden),
            (n_hidden, n_attention),
            (n_hidden, n_attention),
            (n_attention,),
        ]
        encoder, content, gate, relevance = (
            rng.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes
        )
        return cls(
            encoder,
            np.zeros(n_hidden),
            content,
            gate,
            relevance,
            np.zeros(n_hidden),
            np.array([log_odds]),
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector, with the bias last."""
        return np.concatenate([weights.ravel() for weights in self])

    def with_weights(self, flat_weights: np.ndarray) -> QualityModel:
        """Build a model of the same shape from a flat weight vector."""
        parts = np.split(flat_weights, np.cumsum([weights.size for weights in self]))
        return QualityModel(
            *(part.reshape(weights.shape) for part, weights in zip(parts, self))
        )

    def forward(self, bags: PassageBags) -> _Activations:
        """Run the forward pass on a batch of texts and return the activations."""
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        relevance = (content * gate) @ self.relevance
        exp_relevance = np.exp(
            relevance - bags.per_passage(bags.per_text(relevance, np.maximum))
        )
        attention = exp_relevance / bags.per_passage(bags.per_text(exp_relevance))
        pooled = bags.per_text(attention[:, None] * encoded)
        return _Activations(
            encoded, content, gate, attention, pooled, pooled @ self.head + self.bias
        )

    def loss_and_gradient(self, bags: PassageBags, labels: np.ndarray) -> np.ndarray:
        """Return one vector holding the batch's summed log loss, followed by its gradient in ``flat`` order."""
        encoded, content, gate, attention, pooled, log_odds = self.forward(bags)
        error = _sigmoid(log_odds) - labels
        passage_error = attention * bags.per_passage(error)
        d_relevance = passage_error * (
            encoded @ self.head - bags.per_passage(pooled @ self.head)
        )
        d_product = np.outer(d_relevance, self.relevance) * gate
        d_content = d_product * (1 - content * content)
        d_gate = d_product * content * (1 - gate)
        d_encoded = (
            np.outer(passage_error, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoder = d_encoded * (1 - encoded * encoded)
        gradient = QualityModel(
            encoder=bags.features.T @ d_encoder,
            encoder_bias=d_encoder.sum(0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            relevance=d_relevance @ (content * gate),
            head=error @ pooled,
            bias=error.sum(keepdims=True),
        )
        return np.concatenate(
            [[(np.logaddexp(0, log_odds) - labels * log_odds).sum()], gradient.flat()]
        )

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (probability of high quality) and per-passage ``attention``.

        A text that is null or has no words is treated as one empty passage. Identical texts get identical results.
        Texts are never truncated, so a worker needs roughly a dozen times a text's size in memory.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            bags = extract_passage_features(texts)
            outputs = self.forward(bags)
            fields = [
                _sigmoid(outputs.log_odds).round(12),
                to_list_array(outputs.attention.round(12), bags.sizes),
            ]
            return pa.StructArray.from_arrays(fields, ["score", "attention"])

        return apply_to_texts(
            score_texts, text, "score double, attention array<double>", SLICE_BYTES
        )


def _pack_passage_features(texts: pa.Array) -> pa.Array:
    features, sizes = extract_passage_features(texts)
    return pa.array(
        [
            bag.tobytes()
            for bag in np.split(features.astype(np.float32), np.cumsum(sizes)[:-1])
        ]
    )


def train_quality_model(
    examples: DataFrame,
    n_hidden: int = 12,
    n_attention: int = 8,
    l2_penalty: float = 0.1,
    max_passes: int = 80,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on all ``examples``, which have ``text`` and a ``label`` of 1 for good or 0 for bad.

    Minimises the summed log loss plus ``l2_penalty`` times half the squared weights. Passage features are extracted
    once and reused in every pass. Duplicate examples count once, other labels and columns are ignored, and null
    texts are treated as empty. If either class is missing, logs a warning and returns a constant model that predicts
    the fraction of good examples with add-one smoothing.
    """
    passages = apply_to_texts(
        _pack_passage_features, "text", "binary", SLICE_BYTES
    ).alias("passages")
    bags = reliable_checkpoint(
        examples.where("label IN (0, 1)")
        .select(passages, F.col("label").cast("int"))
        .distinct()
    )
    n_texts, n_good, n_bytes = bags.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(length(passages))"
    ).first()
    initial_model = QualityModel.untrained(
        n_hidden, n_attention, np.log((n_good + 1) / (n_texts - n_good + 1)), seed
    )
    if not 0 < n_good < n_texts:
        log.warning("The quality labels lack a class, so all texts get the same score.")
        return initial_model
    min_partitions = min(
        core_count(bags.sparkSession), n_bytes // LEAST_PARTITION_BYTES
    )
    n_partitions = max(-(-n_bytes // PARTITION_BYTES), min_partitions)
    bags = reliable_checkpoint(
        bags.repartition(n_partitions).sortWithinPartitions("passages", "label")
    )

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = initial_model.with_weights(weights)

        def evaluate_batch(batch: pa.RecordBatch) -> Vectors:
            packed = batch["passages"].to_pylist()
            features = (
                np.frombuffer(b"".join(packed), np.float32)
                .reshape(-1, N_FEATURES)
                .astype(float)
            )
            batch_bags = PassageBags(
                features, np.fromiter(map(len, packed), int) // PASSAGE_BYTES
            )
            yield 0, model.loss_and_gradient(batch_bags, batch["label"].to_numpy())

        total = aggregate_vectors(bags, evaluate_batch, n_partitions)[0]
        penalised = np.append(weights[:-1], 0)
        return (
            total[0] + l2_penalty * penalised @ penalised / 2,
            total[1:] + l2_penalty * penalised,
        )

    return initial_model.with_weights(
        minimise(evaluate_objective, initial_model.flat(), max_passes, TOLERANCE)
    )
