"""A weighted lexicon of abusive terms, with text normalization to handle common obfuscations."""

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np

from advertmill.llm.arrays import to_code_points, ranges_to_mask, find_true_runs


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and an allowlist of harmless phrases within which matches are ignored.

    Terms and phrases match whole words. An entry ending in `*` matches as a word prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Common English insults, split into those that are almost always abusive and those that also have a harmless meaning.
_UNAMBIGUOUS_TERMS = "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, idiot*, imbecile*, kill yourself, moron*, scumbag*"
_AMBIGUOUS_TERMS = "clown, disgusting, dumb, freak, garbage, jerk, loser, pathetic, scum, shut up, stupid, trash, worthless"
# Harmless phrases that contain one of the terms above.
_EXCEPTIONS = (
    "circus clown, clown fish, dumb luck, freak accident, garbage can, garbage collect*, idiot proof, jerk chicken, "
    "knee jerk, pond scum, soap scum, trash bag*, trash bin*, trash can*"
)
ENGLISH = Lexicon(
    dict.fromkeys(_UNAMBIGUOUS_TERMS.split(", "), 1.5)
    | dict.fromkeys(_AMBIGUOUS_TERMS.split(", "), 0.5),
    tuple(_EXCEPTIONS.split(", ")),
)

# Digit, Cyrillic and Greek homoglyphs of each Latin letter. The digit 1 can stand for either i or l, so all three
# are normalized to i.
_HOMOGLYPHS = {
    "a": "4аАαΑ",
    "b": "8ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9",
    "h": "һНΗ",
    "i": "1lLıіІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
}
# Symbols treated as letters inside a word and as punctuation elsewhere.
_SYMBOLS = {"!": "i", "$": "s", "@": "a"}
_INVISIBLE = 0
_BREAK = ord("\n")
_SPACE = ord(" ")


@cache
def folding_table() -> np.ndarray:
    """Build a lookup table mapping each code point to a normalized lowercase letter, a space, or a deletion marker."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(
        np.char.isalnum(code_points.view("U1")), code_points, _SPACE
    ).astype(np.uint32)
    to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }
    to_latin = {glyph.lower(): letter for glyph, letter in to_latin.items()} | to_latin
    # There are no cased letters or Latin homoglyphs beyond the first two Unicode planes.
    for character in map(chr, range(0x20000)):
        if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
            table[ord(character)] = _INVISIBLE
        elif (
            len(normalized := unicodedata.normalize("NFKC", character)) == 1
            and normalized.isalnum()
        ):
            lowered = normalized.lower()[0]
            table[ord(character)] = ord(
                to_latin.get(normalized) or to_latin.get(lowered, lowered)
            )
    return table


def normalize_texts(texts: Sequence[str], table: np.ndarray) -> list[str]:
    """Normalize each text to folded words separated by single spaces, with one leading and one trailing space."""
    code_points, text_starts = to_code_points(
        [f" {unicodedata.normalize('NFC', text)} " for text in texts]
    )
    folded = table[code_points]
    run_starts, run_ends = find_true_runs(
        np.logical_or.reduce([code_points == ord(symbol) for symbol in _SYMBOLS])
    )
    can_start_word = (run_ends - run_starts == 1) & (
        code_points[run_starts] == ord("$")
    )
    in_word = (folded[run_ends] != _SPACE) & (
        (folded[run_starts - 1] != _SPACE) | can_start_word
    )
    symbol_positions = np.flatnonzero(
        ranges_to_mask(len(code_points), run_starts[in_word], run_ends[in_word])
    )
    for symbol, letter in _SYMBOLS.items():
        folded[symbol_positions[code_points[symbol_positions] == ord(symbol)]] = ord(
            letter
        )
    folded[text_starts - 1] = _BREAK
    folded = folded[folded != _INVISIBLE]
    is_space = folded == _SPACE
    return (
        folded[~(is_space & np.roll(is_space, 1))]
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[1:]
    )


class Matcher:
    """An Aho-Corasick automaton over a lexicon's normalized terms and exceptions."""

    def __init__(self, lexicon: Lexicon, table: np.ndarray):
        self.automaton = ahocorasick.Automaton()
        for term_idx, pattern in enumerate(_build_patterns(lexicon.weights, table)):
            self.automaton.add_word(pattern, (term_idx, len(pattern)))
        for pattern in _build_patterns(lexicon.exceptions, table):
            self.automaton.add_word(pattern, (None, len(pattern)))
        self.automaton.make_automaton()

    def count(self, normalized_text: str) -> Counter[int]:
        """Count matches by lexicon term index, ignoring those that start inside an exception phrase."""
        matches = self.automaton.iter(normalized_text) if len(self.automaton) else ()
        spans = [
            (term_idx, end - length + 1, end) for end, (term_idx, length) in matches
        ]
        exception_positions = {
            pos
            for term_idx, start, end in spans
            if term_idx is None
            for pos in range(start, end)
        }
        return Counter(
            term_idx for term_idx, start, _ in spans if start not in exception_positions
        )


def _build_patterns(entries: Iterable[str], table: np.ndarray) -> Iterator[str]:
    entries = list(entries)
    for entry, normalized in zip(entries, normalize_texts(entries, table), strict=True):
        if not normalized.strip():
            raise ValueError(f"the lexicon entry {entry!r} has no letter")
        yield normalized[:-1] if entry.endswith("*") else normalized
