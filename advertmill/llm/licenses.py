"""License notice detection using patience alignment, as in patience diff.

A window of text is aligned with a template on the words that occur exactly once in both. The longest increasing
subsequence of those words provides the anchors, and the gaps between anchors are aligned recursively. Coverage is the
fraction of the template's words that are matched. Case, punctuation and line breaks are ignored.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
)

from advertmill.llm.corpus import sanitize_text
from advertmill.llm.license_templates import TEMPLATES

MIN_COVERAGE = 0.8

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NOTICE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "coverage": pa.float64(),
    }
)
# Penalty for each word inside a notice that is not in its template. A matched word scores 1.
_INSERTION_COST = 0.5


class _Notice(NamedTuple):
    merit: float
    license: str
    coverage: float
    first_word: int
    last_word: int


def license_notices(
    text: Column | str,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return all license notices in a text, in order, with start and end character offsets, license and coverage.

    Null text yields an empty array. When notices overlap, the one with the most matched and the fewest differing
    words is kept, with ties broken by license name.
    """
    compiled_templates = [
        _Template(name, template_text, min_coverage)
        for name, template_text in templates
    ]
    cue_words = sorted(
        {
            template.words[pos]
            for template in compiled_templates
            for pos in template.cues
        }
    )
    cue_pattern = f"(?:^|[^a-z0-9])(?:{'|'.join(cue_words)})(?:$|[^a-z0-9])"

    @arrow_udf(
        "array<struct<start: long, end: long, license: string, coverage: double>>"
    )
    def notices(texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        cue_mask = pc.match_substring_regex(normalized, cue_pattern).to_pylist()
        matches = [
            _find_notices(doc.as_py(), compiled_templates) if has_cue else []
            for doc, has_cue in zip(normalized, cue_mask, strict=True)
        ]
        return pa.array(matches, pa.list_(_NOTICE_TYPE))

    return notices(sanitize_text(text))


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return doc_id, `notices`, and the best notice's license and coverage for each (doc_id, text) row.

    The best notice has the highest coverage, with ties going to the earliest. Rows without a notice get a null
    license and a coverage of 0. Each row is scanned independently.
    """
    notices_df = docs.select(
        "doc_id", license_notices("text", templates, min_coverage).alias("notices")
    )
    coverage_df = notices_df.withColumn(
        "coverage", coalesce(array_max("notices.coverage"), lit(0.0))
    )
    best_index = array_position("notices.coverage", col("coverage")).cast("int") - 1
    return coverage_df.withColumn("license", get("notices.license", best_index))


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the sorted (text position, template position) pairs of matched words."""
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (left, top), (right, bottom) = gap_start, gap_end = gaps.pop()
        if right - left == 1 or bottom - top == 1:
            continue
        # Equal words next to an anchor match even if they are not unique.
        if top >= 0 and text[left + 1] == template[top + 1]:
            anchors = [(left + 1, top + 1)]
        elif bottom < len(template) and text[right - 1] == template[bottom - 1]:
            anchors = [(right - 1, bottom - 1)]
        else:
            text_index, template_index = _index_unique_words(
                text, left + 1, right
            ), _index_unique_words(template, top + 1, bottom)
            candidates = [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
            anchors = _longest_increasing_subsequence(candidates)
        if anchors:
            pairs += anchors
            gaps += pairwise([gap_start, *anchors, gap_end])
    return sorted(pairs)


def _index_unique_words(words: Sequence[str], start: int, end: int) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the subsequence by patience sorting on template position. Each node links to the previous pile's top."""
    pile_tops = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda node: node[0][1])
        pile_tops[pile : pile + 1] = [(pair, pile_tops[pile - 1] if pile else None)]
    subsequence, node = [], pile_tops[-1] if pile_tops else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


class _Template:
    """A tokenized license template. A match must cover all `required` word positions and at least one of `cues`."""

    def __init__(self, name: str, template_text: str, min_coverage: float):
        self.name = name
        self.words = []
        self.required = set()
        for i, part in enumerate(
            re.split(r"[{}]", _normalize_texts(pa.scalar(template_text)).as_py())
        ):
            start = len(self.words)
            self.words += _WORD_PATTERN.findall(part)
            self.required.update(range(start, len(self.words)) if i % 2 else ())
        self.n_needed = max(math.ceil(min_coverage * len(self.words)), 1)
        longest_first = sorted(
            self.required or range(len(self.words)),
            key=lambda pos: -len(self.words[pos]),
        )
        self.cues = longest_first[
            : 1 if self.required else len(self.words) - self.n_needed + 1
        ]

    def find(
        self, words: list[str], word_positions: dict[str, list[int]]
    ) -> Iterator[_Notice]:
        """Yield matches by aligning a window around each cue word, padded by a quarter of the template on each side."""
        if not self._may_lie_in(word_positions):
            return
        padding = len(self.words) // 4 + 1
        for offset in sorted(
            {
                pos - cue
                for cue in self.cues
                for pos in word_positions.get(self.words[cue], ())
            }
        ):
            start = max(offset - padding, 0)
            window = words[start : offset + len(self.words) + padding]
            pairs = (
                _trim_alignment(patience_alignment(window, self.words))
                if self._may_lie_in(set(window))
                else []
            )
            if len(pairs) >= self.n_needed and self.required <= {
                pos for _, pos in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                n_missing = len(self.words) - len(pairs)
                n_inserted = last - first + 1 - len(pairs)
                score = len(pairs) - n_missing - _INSERTION_COST * n_inserted
                yield _Notice(
                    score, self.name, len(pairs) / len(self.words), first, last
                )

    def _may_lie_in(self, vocabulary: set[str] | dict[str, list[int]]) -> bool:
        return sum(map(vocabulary.__contains__, self.words)) >= self.n_needed


def _trim_alignment(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the highest-scoring segment of an alignment, dropping spurious matches in the surrounding text."""
    best, score, start = (0.0, 0, 0), 0.0, 0
    for i, (text_pos, _) in enumerate(pairs):
        score -= _INSERTION_COST * (text_pos - pairs[i - 1][0] - 1) if i else 0
        if score < 0:
            score, start = 0.0, i
        score += 1
        best = max(best, (score, start, i + 1))
    return pairs[best[1] : best[2]]


def _normalize_texts(texts: pa.Array | pa.Scalar) -> pa.Array | pa.Scalar:
    """Lowercase the texts and standardize the spelling of "license", preserving character offsets."""
    return pc.replace_substring(pc.utf8_lower(texts), "licenc", "licens")


def _find_notices(
    text: str, templates: Sequence[_Template]
) -> list[tuple[int, int, str, float]]:
    words = _WORD_PATTERN.findall(text)
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    candidates = [
        notice
        for template in templates
        for notice in template.find(words, word_positions)
    ]
    spans = (
        [match.span() for match in _WORD_PATTERN.finditer(text)] if candidates else []
    )
    selected, used_positions = [], set()
    for notice in sorted(
        candidates,
        key=lambda notice: (-notice.merit, notice.license, notice.first_word),
    ):
        if used_positions.isdisjoint(
            word_range := range(notice.first_word, notice.last_word + 1)
        ):
            used_positions.update(word_range)
            selected.append(
                (
                    spans[notice.first_word][0],
                    spans[notice.last_word][1],
                    notice.license,
                    notice.coverage,
                )
            )
    return sorted(selected)
