"""Span-level language identification for texts that may mix languages.

A word is a run of letters in one script. Its candidate languages are those written in that script, and each is
scored by a naive Bayes model over the word and its character n-grams. Viterbi decoding then finds the best
language sequence for the whole text, with a penalty for each language switch.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from advertmill.llm.arrays import (
    SLICE_BYTES,
    to_code_points,
    slice_by_bytes,
    find_run_starts,
)
from advertmill.llm.corpus import sanitize_text

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0

# Unicode ranges for the letters of each script. All other letters share one fallback script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPTS) + 2
# A language counts as written in a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Maximum number of cells in the hashed feature table, regardless of the number of languages.
_MODEL_CELLS = 1 << 23
_N_FEATURES = 1 << 18
_POOLED_SHARE = 0.1
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "doc_id long, lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature log-odds, relative to the cross-language average, and the scripts each language uses."""

    languages: tuple[str, ...]
    log_odds: np.ndarray
    written_in: np.ndarray


def train_language_identifier(docs: DataFrame) -> LanguageModel:
    """Train a model on the (text, lang) rows with a non-null lang. Duplicate rows are each counted."""
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    languages = tuple(
        sorted(row.lang for row in labelled.select("lang").distinct().collect())
    )
    n_bits = min(_N_FEATURES, _MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
    script_table = _build_script_table()
    shape = (len(languages), _N_SCRIPTS + 2**n_bits)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                lang_idx = languages.index(language.as_py())
                for chunk in slice_by_bytes(texts):
                    counts[lang_idx] += _WordFeatures(
                        texts[chunk], script_table, n_bits
                    ).counts()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    cell_counts = (
        labelled.mapInArrow(count_features, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape, np.float32)
    totals.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    script_shares, feature_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(totals, [_N_SCRIPTS])
    )
    # Smooth toward the cross-language average, so features unseen in training favour no language.
    pooled_probs = feature_probs.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(
        feature_probs,
        pooled_probs,
        out=np.ones_like(feature_probs),
        where=pooled_probs > 0,
    )
    log_odds = np.log((1 - _POOLED_SHARE) * ratios + _POOLED_SHARE)
    return LanguageModel(
        languages, log_odds, written_in=script_shares >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return doc_id, lang, score and `spans` (start, end, lang) for each (doc_id, text) row.

    Span offsets are in characters. `lang` is the language covering the most letters, with ties broken by name.
    `score` is its fraction of the letters multiplied by its probability given those words. If a text has no letters
    or the model has no languages, the result is `und` with score 0 and no spans. Rows are classified independently.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        (sanitize_text() if model.languages else lit("")).alias("text"),
    )
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 2), np.float32),
            np.zeros((1, _N_SCRIPTS), bool),
        )
    script_table = _build_script_table()
    n_bits = model.log_odds.shape[1].bit_length() - 1
    slice_bytes = SLICE_BYTES * 32 // max(len(model.languages), 32)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sort by length: texts in a slice are decoded in lockstep, which is fastest when lengths are similar.
            batch = batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            for chunk in slice_by_bytes(batch["text"], slice_bytes):
                words = _WordFeatures(batch["text"][chunk], script_table, n_bits)
                scores = words.scores(model)
                labels = viterbi(
                    scores,
                    np.bincount(words.owners, minlength=words.n_texts),
                    switch_penalty,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        **_summarize_predictions(words, scores, labels, model),
                    }
                )

    return texts.mapInArrow(predict_batches, _RESULT_SCHEMA)


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best-path state for each row of `scores`, which holds concatenated sequences of the given lengths."""
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max())
    ).tolist()
    # The trellis holds the score of the best path into each state, relative to the best path overall.
    trellis = np.empty_like(scores)
    step_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, n in enumerate(n_active):
        rows = starts[:n] + step
        step_scores = np.maximum(step_scores[:n], -switch_penalty) + scores[rows]
        trellis[rows] = step_scores = step_scores - step_scores.max(
            axis=1, keepdims=True
        )
    states = trellis.argmax(axis=1)
    keeps_state = trellis >= -switch_penalty
    for step in range(len(n_active) - 1, 0, -1):
        prev_rows = starts[: n_active[step]] + step - 1
        next_states = states[prev_rows + 1]
        states[prev_rows] = np.where(
            keeps_state[prev_rows, next_states], next_states, states[prev_rows]
        )
    return states


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with 0 for non-letters."""
    table = np.full(sys.maxunicode + 1, _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPTS.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))


class _WordFeatures:
    """Hashed features for each word in a batch of texts: the whole word and its character 1-, 2- and 3-grams."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray, n_bits: int):
        code_points, text_starts = to_code_points(pc.utf8_lower(texts).to_pylist())
        scripts = script_table.take(code_points)
        run_starts = find_run_starts(scripts)
        is_word = scripts[run_starts] > 0
        is_letter = scripts > 0
        word_starts = run_starts[is_word]
        self.lengths = np.diff(run_starts, append=len(code_points))[is_word]
        self.n_texts = len(texts)
        self.n_bits = n_bits
        self.scripts = scripts[word_starts]
        self.owners = np.searchsorted(text_starts, word_starts, "right") - 1
        self.starts = word_starts - text_starts[self.owners]
        self.offsets = np.cumsum(self.lengths) - self.lengths

        letters = code_points * is_letter
        unigrams = _mix_hash32(letters[is_letter])
        bigrams = _mix_hash32(unigrams + np.roll(letters, -1)[is_letter])
        trigrams = _mix_hash32(bigrams + np.roll(letters, 1)[is_letter])
        word_hashes = _mix_hash32(
            np.add.reduceat(trigrams, self.offsets, dtype=np.uint32)
        )
        features = (word_hashes, unigrams, bigrams, trigrams)
        self.wholes, *self.grams = (
            (hashes >> (32 - n_bits)).astype(np.intp) for hashes in features
        )

    def counts(self) -> np.ndarray:
        """Return the letter counts per script, followed by the counts per feature."""
        feature_counts = sum(
            np.bincount(indices, minlength=2**self.n_bits)
            for indices in (self.wholes, *self.grams)
        )
        return np.append(
            np.bincount(self.scripts, self.lengths, _N_SCRIPTS).astype(np.int64),
            feature_counts,
        )

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Score each word for each language. Words in a script that no language uses score 0 for all languages."""
        scores = np.zeros((len(self.starts), len(model.languages)), np.float32)
        is_candidate = model.written_in.T[self.scripts]
        for lang_idx in np.flatnonzero(is_candidate.any(axis=0)):
            log_odds = model.log_odds[lang_idx]
            letter_scores = sum(map(log_odds.take, self.grams)) / len(self.grams)
            scores[:, lang_idx] = np.add.reduceat(
                letter_scores, self.offsets
            ) + log_odds.take(self.wholes)
        is_known_script = model.written_in.any(axis=0)[self.scripts, None]
        return np.where(
            is_candidate,
            np.maximum(scores, _EXCLUDED_SCORE / 2),
            np.float32(_EXCLUDED_SCORE) * is_known_script,
        )


def _mix_hash32(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 15) * np.uint32(0x9E3779B1)


def _summarize_predictions(
    words: _WordFeatures, scores: np.ndarray, labels: np.ndarray, model: LanguageModel
) -> dict:
    n_texts = words.n_texts
    n_languages = len(model.languages)
    letter_counts = np.bincount(
        words.owners * n_languages + labels, words.lengths, n_texts * n_languages
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages)
    dominant_langs = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)
    is_dominant = labels == dominant_langs[words.owners]
    logits = np.column_stack(
        [
            np.bincount(words.owners, lang_scores * is_dominant, n_texts)
            for lang_scores in scores.T
        ]
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(n_texts), dominant_langs] / odds.sum(axis=1)

    names = pa.array([*model.languages, UNDETERMINED])
    run_starts = find_run_starts(words.owners, labels)
    ends = np.maximum.reduceat(words.starts + words.lengths, run_starts)
    spans = pa.StructArray.from_arrays(
        [words.starts[run_starts], ends, names.take(labels[run_starts])],
        ["start", "end", "lang"],
    )
    return {
        "lang": names.take(np.where(n_letters > 0, dominant_langs, n_languages)),
        "score": letter_counts.max(axis=1) / np.maximum(n_letters, 1) * confidence,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(words.owners[run_starts], np.arange(n_texts + 1)), spans
        ),
    }
