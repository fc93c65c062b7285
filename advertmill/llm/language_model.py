"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The weights are bucketed by the longest context seen in training and by that context's frequency on a log2 scale.
They are fitted by expectation-maximisation (EM) on leave-one-out counts: each training document in turn is removed
from the counts and predicted from the rest.

Every n-gram in the corpus is counted, keyed by a 64-bit hash. The counts remain distributed across the cluster.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from advertmill.llm.arrays import mix_hash64
from advertmill.llm.corpus import encode_utf8
from advertmill.llm.packs import (
    KeyQuery,
    exchange,
    pack,
    read_responses,
    sum_metrics,
    map_packs,
)
from advertmill.sources.workspace import stage

ORDER = 3

_START, _END = 0, 1
_BUCKETS_PER_ORDER = 64
# Held-out tokens are grouped by their probability estimates, each quantized to one byte in quarter-bit steps.
_LEVELS_PER_BIT = 4
_ZERO_PROBABILITY_LEVEL = 255
_EM_STEPS = 200
_EM_TOLERANCE = 1e-5


class ScoringResult(NamedTuple):
    """Document scores and fitted weights. `weights` has one row per bucket: the uniform weight, then one per order."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _NgramModel:
    order: int
    n_tokens: int
    n_words: int

    @property
    def uniform(self) -> float:
        """Uniform probability over the vocabulary, with one extra entry for all out-of-vocabulary words."""
        return 1 / (self.n_words + 1)


def score_documents(
    docs: DataFrame, training: Column, order: int = ORDER
) -> ScoringResult:
    """Train on the (doc_id, text) rows where `training` is true, then score every row.

    Texts are tokenized into ASCII-lowercased words plus an end token, which is added even to empty texts. The output
    has doc_id, training, n_tokens, n_known (seen in training), train_tokens, and two log10 probabilities: `score` from
    this model and `base_score` from an add-one smoothed unigram baseline. Duplicate rows are each counted and scored.
    With no training rows, every token is out of vocabulary and both scores are 0.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    is_training = coalesce(training, lit(False)).alias("training")
    texts = docs.select(
        col("doc_id").cast("long"), is_training, encode_utf8().alias("text")
    )
    packs = pack(texts, _tokenize, bucketed=True)
    queries = {
        n: KeyQuery(partial(_count_ngrams, n), [np.add], _with_totals)
        for n in range(order, 0, -1)
    }
    counts_by_order = {n: exchange(packs, query) for n, query in queries.items()}
    model = _NgramModel(order, *sum_metrics(counts_by_order[1], 2))
    counts = reduce(
        DataFrame.union,
        (totals.withColumn("order", lit(n)) for n, totals in counts_by_order.items()),
    )

    held_out = map_packs(
        packs,
        counts,
        partial(_count_held_out_tokens, model),
        "bucket long, cell long, n long",
    )
    weights = _fit_interpolation_weights(
        model, held_out.groupBy("bucket", "cell").agg(F.sum("n").alias("n"))
    )
    schema = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    scores = map_packs(packs, counts, partial(_score_pack, model, weights), schema)
    return ScoringResult(
        scores.withColumn("train_tokens", lit(model.n_tokens).cast("long")), weights
    )


def _tokenize(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Replace each text with its tokens, dictionary-encoded against the hashes of the pack's distinct words."""
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(rows["text"].cast(pa.string(), safe=False))
    )
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    ends = np.cumsum(
        np.bincount(
            pc.list_parent_indices(parts).filter(is_word).to_numpy(),
            minlength=len(rows),
        )
    )
    hashes = np.uint64(
        [
            *map(
                xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()
            ),
            _END,
        ]
    )
    tokens = pa.DictionaryArray.from_arrays(
        np.insert(words.indices.to_numpy(), ends, len(hashes) - 1), hashes
    )
    offsets = np.append(0, ends) + np.arange(len(rows) + 1)
    return rows.drop_columns("text").append_column(
        "tokens", pa.ListArray.from_arrays(offsets, tokens)
    ), len(tokens)


class _Tokens:
    """A pack's tokens, flattened into one sequence."""

    def __init__(self, rows: pa.RecordBatch):
        offsets = rows["tokens"].offsets.to_numpy()
        self.hashes = rows["tokens"].values.dictionary_decode().to_numpy()
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets).astype(np.int64)
        self.training = self.spread(rows["training"].to_numpy(zero_copy_only=False))

    def spread(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def total(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, self.starts)

    def previous(self, token_values: np.ndarray, at_start: int) -> np.ndarray:
        shifted = np.roll(token_values, 1)
        shifted[self.starts] = at_start
        return shifted

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys and the index of the n-gram ending at each token."""
        keys = self.hashes
        for _ in range(order - 1):
            keys = mix_hash64(mix_hash64(self.previous(keys, _START)) + self.hashes)
        return np.unique(keys, return_inverse=True)


def _count_ngrams(
    order: int, _pack: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(rows)
    keys, ngram_idx = tokens.grams(order)
    return keys, np.bincount(ngram_idx[tokens.training], minlength=len(keys))


def _with_totals(counts: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    return [counts], [counts.sum(), np.count_nonzero(counts)]


def _estimate_probabilities(
    model: _NgramModel, tokens: _Tokens, messages: pa.Table, delete_own: bool
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each token's bucket, probability estimate per order, and unigram count."""
    doc_idx = tokens.spread(np.arange(len(tokens.starts), dtype=np.int32))
    context_counts = model.n_tokens - delete_own * tokens.spread(tokens.lengths)
    buckets = np.zeros(len(doc_idx), np.int16)
    estimates = []
    for order in range(1, model.order + 1):
        _, ngram_idx = tokens.grams(order)
        counts = read_responses(messages.filter(pc.equal(messages["order"], order)), 1)[
            0
        ].view(np.int64)[ngram_idx]
        if delete_own:
            _, inverse, in_doc_counts = np.unique(
                ngram_idx << 32 | doc_idx, return_inverse=True, return_counts=True
            )
            counts -= in_doc_counts[inverse]
        if order == 1:
            unigram_counts = counts
        is_seen = context_counts > 0
        np.copyto(
            buckets,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            where=is_seen,
        )
        estimates.append(
            np.divide(counts, context_counts, out=np.zeros(len(counts)), where=is_seen)
        )
        # Each n-gram is the next token's context. The start-of-text count equals the end token's count.
        context_counts = tokens.previous(counts, at_start=unigram_counts[-1])
    return buckets, estimates, unigram_counts


def _count_held_out_tokens(
    model: _NgramModel, _pack: int, rows: pa.RecordBatch, messages: pa.Table
) -> pa.Table:
    """Count training tokens per cell, a bit-packed key of the bucket followed by one byte per quantized estimate."""
    tokens = _Tokens(rows)
    buckets, estimates, _ = _estimate_probabilities(
        model, tokens, messages, delete_own=True
    )
    cells = buckets[tokens.training].astype(np.int64)
    for estimate in estimates:
        min_prob = 2 ** (-_ZERO_PROBABILITY_LEVEL / _LEVELS_PER_BIT)
        levels = np.rint(
            -np.log2(np.maximum(estimate[tokens.training], min_prob)) * _LEVELS_PER_BIT
        )
        cells = cells << 8 | levels.astype(np.uint8)
    cells, n = np.unique(cells, return_counts=True)
    return pa.table({"bucket": cells >> 8 * model.order, "cell": cells, "n": n})


def _fit_interpolation_weights(model: _NgramModel, held_out: DataFrame) -> np.ndarray:
    """Fit each bucket's weights in a task. Buckets with no held-out tokens use the nearest bucket of the same order."""

    def fit_bucket(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("cell")
        bucket = counts["bucket"][0].as_py()
        cells = counts["cell"].to_numpy()
        n = counts["n"].to_numpy()
        levels = (
            cells[:, None]
            >> 8 * (model.order - 1 - np.arange(bucket // _BUCKETS_PER_ORDER))
            & 0xFF
        )
        estimates = np.where(
            levels == _ZERO_PROBABILITY_LEVEL, 0, 2.0 ** (-levels / _LEVELS_PER_BIT)
        )
        components = np.column_stack([np.full(len(n), model.uniform), estimates])
        mixture = np.full(components.shape[1], 1 / components.shape[1])
        for _ in range(_EM_STEPS):
            # A pseudocount of 1 per component keeps every weight positive.
            expected_counts = mixture * (n / (components @ mixture) @ components) + 1
            mixture, prev_mixture = expected_counts / expected_counts.sum(), mixture
            if np.abs(mixture - prev_mixture).max() < _EM_TOLERANCE:
                break
        return pa.table({"bucket": [bucket], "mixture": [mixture]})

    fitted = stage(
        held_out.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket long, mixture array<double>"
        )
    )
    mixtures = dict(sorted(map(tuple, fitted.collect())))
    weights = np.zeros(((model.order + 1) * _BUCKETS_PER_ORDER, model.order + 1))
    for bucket, row in enumerate(weights):
        n_components = bucket // _BUCKETS_PER_ORDER + 1
        nearest = sorted(
            (abs(other - bucket), other)
            for other, mixture in mixtures.items()
            if len(mixture) == n_components
        )
        row[:n_components] = mixtures[nearest[0][1]] if nearest else 1 / n_components
    return weights


def _score_pack(
    model: _NgramModel,
    weights: np.ndarray,
    _pack: int,
    rows: pa.RecordBatch,
    messages: pa.Table,
) -> pa.Table:
    tokens = _Tokens(rows)
    buckets, estimates, counts = _estimate_probabilities(
        model, tokens, messages, delete_own=False
    )
    token_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, [model.uniform, *estimates])
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "training": rows["training"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.total(counts > 0),
            "base_score": tokens.total(
                np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            ),
            "score": tokens.total(np.log10(token_probs)),
        }
    )
