"""A toxicity classifier whose scores are nearly invariant to identity term substitution.

The model is a logistic regression on binary features for the presence and repetition of words and word stems.
In labelled data, identity terms often appear mostly in insults, so a naive classifier also flags neutral mentions.
To reduce this bias, each identity term in a labelled sentence is swapped for the other terms in its category, and
also removed, and the change in log-odds is penalised (counterfactual logit pairing, Garg et al. 2019).
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.batches import (
    apply_to_texts,
    to_list_array,
    ranges,
    sanitise_text,
    text_slices,
)
from foldwise.llm.words import Tokens, split_words
from foldwise.runtime import reliable_checkpoint, collect_summary

log = logging.getLogger(__name__)

# Identity terms by category; terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "russian",
        "german",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
    (
        "frauen",
        "männer",
        "muslime",
        "juden",
        "christen",
        "schwule",
        "lesben",
        "ausländer",
    ),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "homosexuels", "immigrés"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "judíos",
        "cristianos",
        "homosexuales",
        "inmigrantes",
    ),
)
SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
SENTENCE_END_PATTERN = r"[.!?\n]+"
MIN_STEM_LENGTH = 3
MAX_SUFFIX_LENGTH = 4
REPEAT_MARKER = "+"
SLICE_BYTES = 2 * 2**20

# A term is selected if a G-test finds it more frequent in toxic texts at a significance level of 0.001.
MIN_G_STATISTIC = 10.83
# The bias is a constant feature with this value, which leaves it practically unregularised.
BIAS_INPUT = 10.0
# The vocabulary is serialised with every task. A larger vocabulary is rejected, never truncated.
MAX_TERMS = 1_000_000

_DELTAS_SCHEMA = pa.schema(
    {
        "indices": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
        "weight": pa.float64(),
    }
)


def _extract_terms(texts: pa.Array, vocab: pa.Array | None = None) -> Tokens:
    """Extract lowercased words and their stems, such as ``idio*``, restricted to ``vocab`` if given."""
    words = split_words(texts)
    parts = Tokens.of(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), SEPARATOR_PATTERN)
    )
    forms = [parts.distinct]
    for suffix_len in range(1, MAX_SUFFIX_LENGTH + 1):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(parts.distinct, 0, -suffix_len), "*", ""
        )
        forms.append(
            pc.if_else(
                pc.greater_equal(
                    pc.utf8_length(parts.distinct), MIN_STEM_LENGTH + suffix_len
                ),
                stems,
                None,
            )
        )
    if vocab is None:
        vocab = pc.unique(pa.concat_arrays(forms)).drop_null()
    term_ids = np.column_stack(
        [pc.index_in(form, vocab).fill_null(-1) for form in forms]
    )[parts.kind]
    n_terms = np.bincount(
        parts.text_no, (term_ids >= 0).sum(axis=1), parts.n_texts
    ).astype(int)
    terms = to_list_array(term_ids[term_ids >= 0], n_terms).take(words.kind).flatten()
    return Tokens(
        len(texts),
        np.repeat(words.text_no, n_terms[words.kind]),
        terms.to_numpy(),
        vocab,
    )


def _extract_features(texts: pa.Array, vocab: Sequence[str] | None = None) -> Tokens:
    """Extract each text's distinct terms, plus a ``REPEAT_MARKER``-suffixed feature for each repeated term.

    If ``vocab`` is given, only the features in it are returned.
    """
    vocab_array = None if vocab is None else pa.array(vocab, pa.string())
    terms = _extract_terms(
        texts,
        None if vocab is None else pc.unique(pc.utf8_rtrim(vocab_array, REPEAT_MARKER)),
    )
    text_ids, term_ids, occurrences = terms.tallies()
    n_levels = np.minimum(occurrences, 2)
    levels = ranges(np.zeros_like(n_levels), n_levels)
    text_ids = np.repeat(text_ids, n_levels)
    term_ids = np.repeat(term_ids, n_levels) + levels * len(terms.distinct)
    feature_names = pa.concat_arrays(
        [terms.distinct, pc.binary_join_element_wise(terms.distinct, REPEAT_MARKER, "")]
    )
    if vocab is None:
        return Tokens(len(texts), text_ids, term_ids, feature_names)
    term_ids = (
        pc.index_in(feature_names, vocab_array).fill_null(-1).to_numpy()[term_ids]
    )
    return Tokens(
        len(texts), text_ids[term_ids >= 0], term_ids[term_ids >= 0], vocab_array
    )


def _term_indices(text: Column | str, terms: Sequence[str]) -> Column:
    def encode_texts(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, terms)
        return to_list_array(features.kind.astype(np.int32), features.counts())

    return F.sort_array(apply_to_texts(encode_texts, text, "array<int>", SLICE_BYTES))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose toxicity log-odds are ``bias`` plus the weights of the text's terms.

    A feature such as ``idiot+`` is active when the term is repeated.
    """

    bias: float
    weights: Mapping[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no known terms.

        Texts are never truncated, so a worker needs roughly a dozen times a text's size in memory.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, list(self.weights))
            weights = np.fromiter(self.weights.values(), float)
            log_odds = self.bias + np.bincount(
                features.text_no, weights[features.kind], len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return apply_to_texts(score_texts, text, "double", SLICE_BYTES)


def _select_toxic_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Return all terms associated with toxicity by descending G statistic, excluding those typical of clean texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], SLICE_BYTES):
                features = _extract_features(batch["text"][chunk])
                labels, n_terms = batch["label"][chunk].to_numpy()[
                    features.text_no
                ], len(features.distinct)
                toxic, clean = (
                    np.bincount(features.kind[labels == label], minlength=n_terms)
                    for label in (1, 0)
                )
                partial_counts = pa.record_batch(
                    {"term": features.distinct, "toxic": toxic, "clean": clean}
                )
                yield partial_counts.filter(toxic + clean > 0)

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0)
            for n in (toxic, clean)
        )

    counts = examples.mapInArrow(
        count_doc_frequencies, "term string, toxic long, clean long"
    ).groupBy("term")
    toxic, clean = F.col("toxic"), F.col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    term_stats = counts.agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    ).withColumn(
        "g", 2 * (alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean)))
    )
    significant = term_stats.where(
        (toxic * n_clean > clean * n_toxic) & (F.col("g") >= MIN_G_STATISTIC)
    )
    ranked = collect_summary(significant.select("term", "g"), MAX_TERMS).sort_by(
        [("g", "descending"), ("term", "ascending")]
    )
    return ranked["term"].to_pylist()


def _find_identity_mentions(
    texts: pa.Array, affected_terms: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, int, dict[str, int], int]]:
    """Yield each distinct mention pattern: the identity term, its count, the counts of its ``affected_terms`` in the
    rest of the sentence, and the number of matching sentences. Term counts are capped at 2, like the model features.
    """
    vocab = pa.array(
        dict.fromkeys(
            term
            for identity, terms in affected_terms.items()
            for term in (identity, *terms)
        ),
        pa.string(),
    )
    sentence_ids, term_ids, occurrences = _extract_terms(
        pc.split_pattern_regex(texts, SENTENCE_END_PATTERN).flatten(), vocab
    ).tallies()
    keys = sentence_ids << 32 | term_ids
    term_to_id = {term: i for i, term in enumerate(vocab.to_pylist())}
    for identity in filter(
        affected_terms.__contains__, vocab.take(np.unique(term_ids)).to_pylist()
    ):
        is_mention = term_ids == term_to_id[identity]
        lookup_keys = sentence_ids[is_mention, None] << 32 | np.array(
            [term_to_id[term] for term in affected_terms[identity]]
        )
        pos = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
        mention_counts = occurrences[is_mention, None]
        context_counts = occurrences[pos] * (
            keys[pos] == lookup_keys
        ) - mention_counts * np.isin(affected_terms[identity], _word_terms(identity))
        patterns, n_sentences = np.unique(
            np.minimum(np.hstack([mention_counts, context_counts]), 2),
            axis=0,
            return_counts=True,
        )
        for (n_mentions, *counts), n in zip(patterns.tolist(), n_sentences.tolist()):
            yield identity, n_mentions, dict(zip(affected_terms[identity], counts)), n


def _word_terms(word: str) -> list[str]:
    """Return a lowercase word followed by its stems."""
    suffix_lengths = range(1, min(MAX_SUFFIX_LENGTH, len(word) - MIN_STEM_LENGTH) + 1)
    return [word, *(f"{word[:-suffix_len]}*" for suffix_len in suffix_lengths)]


def compute_counterfactual_deltas(
    examples: DataFrame,
    terms: Sequence[str],
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> DataFrame:
    """Compute the feature deltas from removing an identity term or swapping it for another in its category.

    Each row holds the ``indices`` into ``terms`` of the changed features, ``values`` of 1 for removed features and -1
    for added ones, and the summed ``weight`` of swaps with that delta; the swap weights of one mention sum to 1.
    Each sentence is also evaluated with its term counts doubled, or repeated mentions would escape the penalty.

    A swap affects only the terms of two words, so its delta is derived from their counts without copying sentences.
    """
    term_to_id = {term: i for i, term in enumerate(terms)}
    base_terms = {term.removesuffix(REPEAT_MARKER) for term in terms}
    replacements = {
        identity: [*sorted({*category} - {identity}), ""]
        for category in identity_terms
        for identity in category
    }
    terms_by_identity = {
        identity: base_terms
        & {
            term
            for word in (identity, *replacements[identity])
            for term in _word_terms(word)
        }
        for identity in replacements
    }
    affected_terms = {
        identity: sorted(term_set)
        for identity, term_set in terms_by_identity.items()
        if term_set
    }

    def get_feature_ids(
        word: str, n_mentions: int, context_counts: Mapping[str, int], n_copies: int
    ) -> set[int]:
        counts = {
            term: n_copies * (count + n_mentions * (term in _word_terms(word)))
            for term, count in context_counts.items()
        }
        active_terms = (
            term + REPEAT_MARKER * level
            for term, count in counts.items()
            for level in range(min(count, 2))
        )
        return {term_to_id[term] for term in active_terms if term in term_to_id}

    def compute_batch_deltas(texts: pa.Array) -> pa.RecordBatch:
        weights = Counter()
        for (
            identity,
            n_mentions,
            context_counts,
            n_sentences,
        ) in _find_identity_mentions(texts, affected_terms):
            for replacement, n_copies in product(replacements[identity], (1, 2)):
                before, after = get_feature_ids(
                    identity, n_mentions, context_counts, n_copies
                ), get_feature_ids(replacement, n_mentions, context_counts, n_copies)
                if changed := tuple(sorted(before ^ after)):
                    signs = tuple(1.0 if i in before else -1.0 for i in changed)
                    weights[changed, signs] += n_sentences / len(replacements[identity])
        return pa.RecordBatch.from_pylist(
            [
                dict(zip(_DELTAS_SCHEMA.names, (*delta, weight)))
                for delta, weight in weights.items()
            ],
            _DELTAS_SCHEMA,
        )

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            compute_batch_deltas(batch[0][chunk])
            for batch in batches
            for chunk in text_slices(batch[0], SLICE_BYTES)
        )

    deltas = examples.select(sanitise_text("text")).mapInArrow(
        compute_partition_deltas, from_arrow_schema(_DELTAS_SCHEMA)
    )
    return deltas.groupBy("indices", "values").agg(F.sum("weight").alias("weight"))


def _sparse_vector(size: int) -> Column:
    """Build a sparse vector from the ``indices`` and ``values`` columns. The JSON round trip avoids a Python UDF."""
    vector = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), "indices", "values"
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def train_toxicity_model(
    examples: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = 5.0,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Fit the classifier with Spark ML on all ``examples``, which have ``text`` and a ``label`` of 0 or 1.

    ``counterfactual_weight`` is the weight of one substituted mention relative to a labelled text, and ``l1_penalty``
    is the L1 regularisation strength in the same unit. Duplicate examples count once. If either class is missing,
    logs a warning and returns a model that scores every text 0.

    Each counterfactual delta is added to the training data once per label. For a change ``d`` in the log-odds the two
    losses sum to ``2 log(2 cosh(d / 2))``, which has its minimum at 0 and grows like ``|d|``.

    All terms that pass the G-test are used, with no top-k cutoff: near-duplicates of one long toxic text can rank
    thousands of its ordinary words above real insults, and only the regression can tell them apart.
    """
    texts = examples.where("label IN (0, 1)").select(
        sanitise_text("text").alias("text"), F.col("label").cast("int")
    )
    examples = reliable_checkpoint(texts.distinct())
    n_toxic, n_clean = examples.select(
        F.count_if(examples.label == 1), F.count_if(examples.label == 0)
    ).first()
    if not n_toxic or not n_clean:
        log.warning("The toxicity labels lack a class, so no text is found toxic.")
        return ToxicityModel(-math.inf, {})
    terms = _select_toxic_terms(examples, n_toxic, n_clean)

    example_counts = (
        examples.select(_term_indices("text", terms).alias("indices"), "label")
        .groupBy("indices", "label")
        .count()
    )
    labelled_rows = example_counts.select(
        F.array_append("indices", len(terms)).alias("indices"),
        F.array_append(F.array_repeat(F.lit(1.0), F.size("indices")), BIAS_INPUT).alias(
            "values"
        ),
        F.col("count").cast("double").alias("weight"),
        "label",
    )
    counterfactual_rows = compute_counterfactual_deltas(
        examples, terms, identity_terms
    ).select(
        "indices",
        "values",
        F.col("weight") * counterfactual_weight / 2,
        F.explode(F.lit([0, 1])),
    )
    # Spark ML ignores constant features. An all-zero row, whose loss is fixed, makes the bias feature non-constant.
    zero_row = examples.sparkSession.range(1).select(
        F.array(), F.array(), F.lit(float(n_clean)), F.lit(0)
    )
    rows = labelled_rows.union(counterfactual_rows).union(zero_row).hint("rebalance")
    rows = reliable_checkpoint(
        rows.select(_sparse_vector(len(terms) + 1).alias("features"), "label", "weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        elasticNetParam=1.0,
    )
    regression.setRegParam(l1_penalty / rows.select(F.sum("weight")).first()[0])
    *weights, bias = regression.fit(rows).coefficients.toArray().tolist()
    return ToxicityModel(
        bias * BIAS_INPUT,
        {term: weight for term, weight in zip(terms, weights) if weight},
    )
