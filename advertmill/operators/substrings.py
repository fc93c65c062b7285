"""Substring matching implemented as an equi-join, so that both inputs can be large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract_all,
    when,
)

_PREFIX_LENGTHS = (32, 16, 8, 4, 2, 1)


def join_on_substring(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return every (text, term) pair where the term is a literal substring of the text. Each input has one column.

    A term's join key is its longest prefix with a length in `_PREFIX_LENGTHS`. Each text is exploded into its
    substrings of those lengths, so it is only compared with terms whose prefix it contains. The empty term
    matches every non-null text.
    """
    text = col(texts.columns[0])
    term = col(terms.columns[0])
    prefixes = (
        when(F.length(term) >= length, left(term, lit(length)))
        for length in _PREFIX_LENGTHS
    )
    keyed_terms = terms.distinct().withColumn("_prefix", coalesce(*prefixes, lit("")))
    substrings = concat(
        array(lit("")),
        *(_extract_substrings(text, length) for length in _PREFIX_LENGTHS),
    )
    keyed_texts = texts.distinct().withColumn(
        "_prefix", explode(array_distinct(substrings))
    )
    return (
        keyed_texts.join(keyed_terms, "_prefix")
        .where(text.contains(term))
        .drop("_prefix")
    )


def _extract_substrings(text: Column, length: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
