"""Unicode-aware text helpers."""

import operator
import unicodedata
from collections.abc import Callable, Sequence
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
)

# Unicode whitespace characters, including the no-break space.
_SPACES = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)

# Unicode character classes for Java regexes, where \s and \w match only ASCII.
WHITE_SPACE = r"[\t-\r\x85\p{Z}]"
WORD_CHARACTER = r"[\p{L}\p{N}]"

# Java lookbehinds operate on whole code points only if the pattern contains a supplementary (non-BMP) character.
# U+10400 is a supplementary letter, so including it does not change the character class.
WORD_START = "(?<![\\p{L}\\p{N}\U00010400])"
WORD_END = f"(?!{WORD_CHARACTER})"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it.

    Spark's subexpression elimination does not apply across conditional branches or inside lambdas.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_SPACES))


def split_trimmed_lines(text: Column) -> Column:
    """Split the text on line feeds only and trim each line. Null yields a single empty line."""
    return transform(split(coalesce(text, lit("")), "\n"), strip)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | text.rlike(rf"\A{WHITE_SPACE}*+\z")


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases as a case-insensitive substring. Never returns null."""

    def search(lower_text: Column) -> Column:
        conditions = (lower_text.contains(phrase.lower()) for phrase in phrases)
        return lower_text.isNotNull() & reduce(operator.or_, conditions, lit(False))

    return bind(lower(text), search)


def words(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric words, in order. Null yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(f"{WORD_CHARACTER}+"), 0
    )


def slug(text: Column) -> Column:
    """Lowercase the text and replace each space with an underscore."""
    return translate(lower(text), " ", "_")


def escape_regex(text: Column) -> Column:
    """Escape punctuation so that the text matches literally in a regex."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def apply_replacements(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) regex rules in order."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def fill_template(template: str) -> Column:
    """Replace each `{name}` placeholder with the value of that column. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(col(name).cast("string"))
    return concat_ws("", *parts)
