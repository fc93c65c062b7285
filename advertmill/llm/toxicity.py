"""Toxicity scoring with a weighted lexicon, and training that lexicon on labelled documents.

A text's evidence is the total weight of its matched terms, normalized by text length. The probability that they make
it toxic is modelled as 1 - exp(-evidence), and the score is the square of that, which discounts an isolated match.
Training adds words and stems that are far more frequent in toxic texts than in clean ones, then fits all weights to
that probability, so a word that merely co-occurs with real insults gets a near-zero weight.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    expm1,
    left,
    length,
    lit,
    log,
    split,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from advertmill.llm.arrays import slice_by_bytes, sliced
from advertmill.llm.corpus import sanitize_text
from advertmill.llm.lexicon import (
    ENGLISH,
    Lexicon,
    Matcher,
    normalize_texts,
    folding_table,
)
from advertmill.sources.workspace import stage

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_TERMS = 10_000

# Word count at which length normalization halves each term's weight.
_HALVING_WORDS = 200
_STEM_LETTERS = range(4, 9)
# Longer words are learned only through their stems, because the automaton recurses once per letter of a term.
_MAX_TERM_LENGTH = 100
# A learned term's minimum share of occurrences in toxic texts, and minimum log-likelihood ratio against the base rate.
_MIN_TOXIC_SHARE = 0.75
_MIN_SIGNIFICANCE = 10.0
# Pseudo-count that shrinks each weight toward its initial value.
_PRIOR_STRENGTH = 1.0
_NEW_TERM_WEIGHT = 0.05
_EM_STEPS = 300


def toxicity(text: Column | str, lexicon: Lexicon = ENGLISH) -> Column:
    """Score the toxicity of the whole text from 0 to 1. Null or empty texts, and those matching no term, score 0."""
    table = folding_table()
    weights = list(lexicon.weights.values())

    @arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon, table)
        for texts in batches:
            matches = (
                _compute_term_densities(matcher, doc)
                for doc in _iter_normalized_texts(texts, table)
            )
            yield pa.array(
                [
                    sum(weights[term] * density for term, density in pairs)
                    for pairs in matches
                ],
                pa.float64(),
            )

    return F.pow(expm1(-evidence(sanitize_text(text))), 2)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below the threshold, with all columns. Rows are scored independently."""
    return docs.where(toxicity("text", lexicon) < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Add up to `max_terms` terms to a lexicon and refit it on `docs` (doc_id, text) and `labels` (doc_id, toxic).

    Uses at most `max_examples` documents per label, sampled by id hash. Null labels and null ids are ignored, and
    conflicting labels resolve to toxic. Returns `base_lexicon` if there are no toxic examples.
    """
    table = folding_table()

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(_iter_normalized_texts(texts, table), pa.string())

    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(_sample_examples(labels, max_examples)), "doc_id"
    )
    examples = stage(
        sampled_docs.select("doc_id", "toxic", normalize(sanitize_text()).alias("text"))
    )
    new_terms = dict.fromkeys(
        _select_discriminative_terms(examples, max_terms), _NEW_TERM_WEIGHT
    )
    candidates = Lexicon(
        new_terms | dict(base_lexicon.weights), base_lexicon.exceptions
    )

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(candidates, table)
        for batch in sliced(batches):
            matches = [
                _compute_term_densities(matcher, text)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "found", pa.array(matches, pa.map_(pa.int32(), pa.float64()))
            )

    matched = examples.mapInArrow(
        match_terms, "doc_id long, toxic boolean, found map<int, double>"
    )
    features = stage(matched.dropDuplicates(["doc_id"]))
    toxic_docs = (
        features.where("toxic")
        .select("doc_id", "found")
        .toArrow()
        .sort_by("doc_id")["found"]
        .combine_chunks()
    )
    if not len(toxic_docs):
        return base_lexicon
    exposures = np.zeros(len(candidates.weights))
    for term, total in (
        features.select(explode("found")).groupBy("key").sum("value").collect()
    ):
        exposures[term] = total
    weights = _fit_weights(
        np.array(list(candidates.weights.values())),
        toxic_docs,
        exposures,
        features.count(),
    )
    return Lexicon(
        dict(zip(candidates.weights, weights.round(6).tolist(), strict=True)),
        base_lexicon.exceptions,
    )


def _iter_normalized_texts(texts: pa.Array, table: np.ndarray) -> Iterator[str]:
    return (
        text
        for chunk in slice_by_bytes(texts)
        for text in normalize_texts(texts[chunk].to_pylist(), table)
    )


def _compute_term_densities(
    matcher: Matcher, normalized_text: str
) -> list[tuple[int, float]]:
    length_norm = 1 + (normalized_text.count(" ") - 1) / _HALVING_WORDS
    return [
        (term, count / length_norm)
        for term, count in matcher.count(normalized_text).items()
    ]


def _sample_examples(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (
        resolved_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (True, False)
    )
    return toxic.union(clean)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the words and stems most indicative of toxicity. Words count once per text; stems sum their words' counts."""
    words = examples.select(
        "toxic", explode(array_distinct(split(trim("text"), " "))).alias("word")
    )
    word_counts = stage(
        words.groupBy("word").agg(
            count_if("toxic").alias("n_toxic"), F.count("*").alias("n")
        )
    )
    base_rate = word_counts.agg(try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    word = col("word")
    stems = (
        when(length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in _STEM_LETTERS
    )
    whole_word = when(length(word).between(1, _MAX_TERM_LENGTH), word)
    terms = (
        word_counts.withColumn(
            "term", explode(array_compact(array(whole_word, *stems)))
        )
        .groupBy("term")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    )
    share = col("n_toxic") / col("n")
    n_clean = col("n") - col("n_toxic")
    significance = col("n_toxic") * log(share / base_rate) + zeroifnull(
        n_clean * log((1 - share) / (1 - base_rate))
    )
    significant_terms = terms.where(
        (share >= max(_MIN_TOXIC_SHARE, base_rate))
        & (significance >= _MIN_SIGNIFICANCE)
    )
    return [
        row.term
        for row in significant_terms.orderBy(significance.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit_weights(
    priors: np.ndarray, toxic_docs: pa.MapArray, exposures: np.ndarray, n_examples: int
) -> np.ndarray:
    """Fit term weights by expectation-maximisation.

    Each toxic label is attributed to the text's terms and a background rate in proportion to their evidence.
    Clean texts contribute only through `exposures`, each term's total density over all examples.
    """
    doc_indices = np.repeat(np.arange(len(toxic_docs)), np.diff(toxic_docs.offsets))
    terms = toxic_docs.keys.to_numpy()
    densities = toxic_docs.items.to_numpy()
    weights = priors
    background_rate = len(toxic_docs) / n_examples
    for _ in range(_EM_STEPS):
        inv_probs = -1 / np.expm1(
            -background_rate
            - np.bincount(doc_indices, weights[terms] * densities, len(toxic_docs))
        )
        expected_counts = weights * np.bincount(
            terms, inv_probs[doc_indices] * densities, len(priors)
        )
        weights = (expected_counts + _PRIOR_STRENGTH * priors) / (
            exposures + _PRIOR_STRENGTH
        )
        background_rate = (background_rate * inv_probs.sum() + 1) / (n_examples + 1)
    return weights
