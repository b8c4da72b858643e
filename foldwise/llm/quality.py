"""Quality filtering by weak supervision: rules vote, and their accuracies are learned without labels.

Each rule labels a document good or bad, or abstains. Spark counts how often each combination of votes occurs,
and expectation-maximisation uses these counts to estimate each rule's accuracy on good and on bad documents
(Dawid and Skene 1979). A document is classified by its posterior probability of being good, so that a single
unreliable rule cannot reject it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import apply_to_texts
from foldwise.llm.words import Tokens, split_lines, mix64, split_words
from foldwise.runtime import reliable_checkpoint, collect_summary

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que qui dans pour pas par sur avec au
    el y los del se las por con no una su para es al lo
""".split()
SYMBOL_PATTERN = r"[#*$%&|<>]"
PLAIN_WORD_PATTERN = (
    r"""^["'(¿¡«„“]?[\pL\pM]+([-'’][\pL\pM]+)*[.,;:!?]?["')»”]?[.,]?$"""
)
TERMINAL_PUNCTUATION_PATTERN = r"""[.!?…。]["')»”]?\s*$"""
REPEAT_NGRAM_SIZE = 5
TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_finished_lines",
    "n_plain_words",
    "n_stop_words",
    "n_upper_words",
    "n_top_word",
    "n_distinct_words",
)

# Smoothing prior: each rule starts with this many pseudo-votes per class, at this accuracy.
PRIOR_VOTES = 4.0
PRIOR_ACCURACY = 0.75


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on the metrics. Abstains if neither holds; ``bad`` takes precedence."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "word_chars < 8 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "plain_words", "n_plain_words > 0.8 * n_words", "n_plain_words < 0.6 * n_words"
    ),
    Rule(
        "stop_words",
        "n_stop_words > 0.1 * n_words",
        "n_words >= 30 AND n_stop_words < 0.02 * n_words",
    ),
    Rule("capitals", "n_upper_words < 0.1 * n_words", "n_upper_words > 0.5 * n_words"),
    Rule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words > 3 * sqrt(n_words)",
        "n_distinct_words < sqrt(n_words)",
    ),
    Rule(
        "top_word",
        "n_top_word < 0.15 * n_words",
        "n_words >= 20 AND n_top_word > 0.3 * n_words",
    ),
    Rule(
        "finished_lines",
        "n_finished_lines > 0.7 * n_lines",
        "n_finished_lines < 0.2 * n_lines",
    ),
)


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    text_ids, hashes = words.windows(
        REPEAT_NGRAM_SIZE, mix64(np.arange(len(words.distinct)))
    )
    keys = hashes + text_ids.astype(np.uint64)
    sorted_keys = np.sort(keys)
    dup_indices = np.flatnonzero(
        pc.is_in(keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]))
    )
    is_first_in_text = np.diff(text_ids[dup_indices], prepend=-1) > 0
    n_new_words = np.where(
        is_first_in_text,
        REPEAT_NGRAM_SIZE,
        np.diff(dup_indices, prepend=0).clip(max=REPEAT_NGRAM_SIZE),
    )
    return np.bincount(text_ids[dup_indices], n_new_words, words.n_texts).astype(
        np.int64
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    text_ids, _, occurrences = words.tallies()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids, occurrences)
    metrics = {
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        "n_dup_lines": lines.counts()
        - np.bincount(lines.tallies()[0], minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.counts(),
        "n_finished_lines": lines.total(
            pc.match_substring_regex(lines.distinct, TERMINAL_PUNCTUATION_PATTERN)
        ),
        "n_plain_words": words.total(
            pc.match_substring_regex(words.distinct, PLAIN_WORD_PATTERN)
        ),
        "n_stop_words": words.total(
            pc.is_in(pc.utf8_lower(words.distinct), pa.array(STOP_WORDS))
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_top_word": top_word_counts,
        "n_distinct_words": np.bincount(text_ids, minlength=len(texts)),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in TEXT_METRICS], TEXT_METRICS
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``TEXT_METRICS`` of each full text. All metrics are 0 for null or blank text."""
    metrics = apply_to_texts(
        _compute_batch_metrics,
        "text",
        ", ".join(f"{name} long" for name in TEXT_METRICS),
    )
    return docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad ones, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good, and the log-likelihood ratios of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its text metrics."""
        prior, good_weights, bad_weights = self.evidence()
        terms = zip(self.rules, bad_weights.tolist(), good_weights.tolist())
        log_odds = sum(
            (
                F.lit([bad_weight, 0.0, good_weight])[rule.vote() + 1]
                for rule, bad_weight, good_weight in terms
            ),
            F.lit(prior),
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents.

    Only the count of each vote combination is collected to the driver, which is at most ``3 ** len(rules)`` rows.
    Rules are constrained to be no worse than chance, which prevents label switching.
    """
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    combinations = collect_summary(metrics.groupBy(votes).count().orderBy("votes"))
    vote_matrix = (
        pc.list_flatten(combinations["votes"]).to_numpy().reshape(-1, len(rules))
    )
    good_votes = vote_matrix > 0
    bad_votes = vote_matrix < 0
    counts = combinations["count"].to_numpy()

    def estimate_accuracy(doc_counts: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (doc_counts @ is_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            doc_counts @ (vote_matrix != 0) + PRIOR_VOTES
        )

    # Initialise EM from bad votes only, since a document with one defect still passes rules that target other defects.
    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(max_iterations):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        accuracy_on_good = estimate_accuracy(good_counts, good_votes)
        accuracy_on_bad = np.maximum(
            estimate_accuracy(bad_counts, bad_votes), 1 - accuracy_on_good
        )
        model = LabelModel(
            rules,
            (good_counts.sum() + 1) / (counts.sum() + 2),
            accuracy_on_good,
            accuracy_on_bad,
        )
        prior, good_weights, bad_weights = model.evidence()
        prev_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``objections``, ``quality_probability`` and ``is_good`` for each input row.

    ``objections`` lists the rules that voted against the document. The texts are read once and never shuffled.
    Duplicate rows are counted separately, and the ``min_probability`` threshold is inclusive.
    """
    metrics = reliable_checkpoint(compute_text_metrics(docs))
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote() < 0, rule.name) for rule in rules))
    )
    probability = fit_label_model(metrics, rules).probability()
    scored = metrics.withColumns(
        {"objections": failed_rules, "quality_probability": probability}
    )
    return scored.withColumn("is_good", F.col("quality_probability") >= min_probability)
