"""Mask all company names in a description, not just the listed employer's full name.

Three kinds of name are masked:

- The listing's employer: its full name, any sequence of its words, and its initials. These are derived from the
  listing alone, so other listings can never cause them to be left unmasked.
- Other companies in the feed, using a lookup built from the feed itself: with or without their legal suffix, and by
  any word that the feed uses mostly in company names.
- Companies outside the feed: capitalized phrases that end in a legal suffix or follow a cue such as "our client".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from advertmill.functions.formatting import hide_names
from advertmill.functions.text import (
    WORD_END,
    empty_to_null,
    escape_regex,
    strip,
    words,
)
from advertmill.operators.keyed import lookup
from advertmill.operators.substrings import join_on_substring
from advertmill.sources.workspace import stage

# Legal entity suffixes, abbreviated and spelled out.
LEGAL_SUFFIXES = "Co Company Corp Corporation GmbH Holdings Inc Incorporated Limited LLC LLP Ltd PLC".split()

# Generic words common in company names. On their own, they count as a name only as the subject of a sentence.
GENERIC_WORDS = """
    advanced american associates bank best black blue bright brothers business capital care center central city
    community consulting creative daughters digital direct east energy engineering enterprises express family financial
    first foods fresh general global golden good grand great green group health healthcare home industries insurance
    international labs logistics management medical mountain national network new north pacific partners premier prime
    quality red retail royal service services smart solutions sons south staffing star start systems team tech
    technologies technology transport united valley west white works world
""".split()

# Suffixes that turn a company name into a term for its employees, which also identifies the company.
EMPLOYEE_SUFFIXES = ("ers", "rs", "ians", "ites")

# Stop words that appear before or inside a company name but never identify it.
STOP_WORDS = """
    a about an and are ask at by call contact for from in is join meet of on or our s see the this to visit we why with
    your
""".split()

# A capitalized phrase that follows one of these cues is treated as a company name.
COMPANY_CUE_PHRASES = (
    "acquired by",
    "division of",
    "on behalf of",
    "our client",
    "our partner",
    "owned by",
    "partner with",
    "partnered with",
    "subsidiary of",
)

_LEGAL_SUFFIX = f"(?:{'|'.join(LEGAL_SUFFIXES)}){WORD_END}"
_STOP_WORD = f"(?:{'|'.join(STOP_WORDS)}){WORD_END}"
_EMPLOYEE_SUFFIX = f"(?:{'|'.join(EMPLOYEE_SUFFIXES)})?"
_CAPITALIZED = r"(?-i:\p{Lu})[\p{L}\p{N}'’-]*+"
_NOT_IN_LOWER_CASE = r"(?-i:(?!\p{Ll}++(?!\p{L})))"
# A bare number or a single letter is not a company name.
_NAME_LIKE_WORD = r"\p{L}.|.\p{L}"
_NAME_SEPARATOR = r"(?: (?:& |and |of )?|, |-)"
_VERB_LOOKAHEAD = r"(?= (?:is|has|needs|offers|seeks|was)\b)"
_DOMAIN_LOOKAHEAD = r"(?=[\p{L}\p{N}-]*+\.\p{L}{2})"
_PROPER_NOUN = rf"(?!{_STOP_WORD}){_CAPITALIZED}(?: (?:& )?(?!{_STOP_WORD}|{_LEGAL_SUFFIX}){_CAPITALIZED})*+"
# Exclude false positives: the state code CO, and the first word of phrases like "Company Car" and "Limited Term".
_TRAILING_LEGAL_SUFFIX = rf"(?:,| &)? {_NOT_IN_LOWER_CASE}(?-i:(?!CO\b|(?i:company|limited) \p{{Lu}})){_LEGAL_SUFFIX}(?!-)"
_AFTER_CUE = rf"(?<=(?:{'|'.join(COMPANY_CUE_PHRASES)}),? )"
# Match a sequence of capitalized words from its first word only, instead of retrying from each later word.
_PROPER_NOUN_START = (
    rf"(?={_CAPITALIZED})(?<![\p{{L}}\p{{N}}'’-])"
    rf"(?:(?<!(?-i:\p{{Lu}})[\p{{L}}\p{{N}}'’-]{{0,30}} )|(?<=\b(?:{'|'.join(STOP_WORDS + LEGAL_SUFFIXES)}) ))"
)
_NAME_WITH_LEGAL_SUFFIX = rf"{_PROPER_NOUN_START}{_PROPER_NOUN}{_TRAILING_LEGAL_SUFFIX}"
_UNKNOWN_COMPANY = (
    rf"{_NAME_WITH_LEGAL_SUFFIX}|(?={_CAPITALIZED}){_AFTER_CUE}{_PROPER_NOUN}"
)

# A capitalized word plus anything that could continue a name: more capitalized words, or words after a symbol.
_NAME_LIKE_PHRASE = rf"{_CAPITALIZED}(?:[^\p{{L}}\n]++(?:(?:and|for|of|the) )?{_CAPITALIZED}| ?[^\s\p{{L}}]++\p{{L}}++)*+"


def mask_company_names(listings: DataFrame) -> DataFrame:
    """Mask company names in current listings. Return id, the `masked` description and the match count `n_masked`."""
    lowercase_words = regexp_extract_all(
        "description", lit(r"\s(\p{Ll}++)(?![\p{L}@/]|\.\p{L})"), 1
    )
    legal_names = regexp_extract_all(
        coalesce("description", lit("")), lit(f"(?iu){_NAME_WITH_LEGAL_SUFFIX}"), 0
    )
    listings = stage(
        listings.select(
            "id",
            "company",
            "description",
            words(_strip_legal_suffix(col("company"))).alias("own"),
            array_distinct(transform(legal_names, lambda name: words(name)[0])).alias(
                "introduced"
            ),
            array_distinct(coalesce(lowercase_words, array())).alias("in_lower_case"),
            words(concat_ws(" ", "title", "location")).alias("in_heading"),
            array_distinct(
                regexp_extract_all("description", lit(_NAME_LIKE_PHRASE), 0)
            ).alias("phrases"),
        )
    )
    mentions = listings.select("id", explode("phrases").alias("phrase"))
    phrase_matches = _match_company_names(
        mentions.select("phrase").distinct(), stage(_build_company_lookup(listings))
    )
    # Collect only the names that occur in each listing's own description.
    names_by_listing = (
        lookup(mentions, phrase_matches, "phrase", "inner")
        .groupBy("id")
        .agg(collect_set(struct("name", "any_case")).alias("names"))
    )
    return (
        listings.join(names_by_listing, "id", "left")
        .select(
            "id",
            hide_names(col("description"), _build_company_pattern()).alias("hidden"),
        )
        .select(
            "id",
            col("hidden.text").alias("masked"),
            col("hidden.n_replaced").alias("n_masked"),
        )
    )


def _build_company_pattern() -> Column:
    """Build a per-listing regex for all three kinds of name. Matches extend over a name's remaining capitalized words."""

    def build_name_pattern(name: Column) -> Column:
        return concat_ws(
            "", when(~name["any_case"], _NOT_IN_LOWER_CASE), escape_regex(name["name"])
        )

    distinctive_words = array_except("own", lit(STOP_WORDS + GENERIC_WORDS))
    employer = _normalize_company_name(col("company"))
    full_names = transform(
        F.filter(
            array(employer, _strip_legal_suffix(employer)),
            lambda name: size(words(name)) > 1,
        ),
        lambda name: struct(
            name.alias("name"), (size(distinctive_words) > 0).alias("any_case")
        ),
    )
    other_names = F.filter(
        "names", lambda name: size(array_except(words(name["name"]), "own")) > 0
    )
    # Descending order puts each name before its prefixes, so the alternation prefers the longest match.
    name_patterns = transform(
        sort_array(coalesce(concat(other_names, full_names), full_names), asc=False),
        build_name_pattern,
    )
    continuation_pattern = _build_alternation(
        array_union(array_except("own", lit(STOP_WORDS)), lit(GENERIC_WORDS))
    )
    return format_string(
        rf"(?:%s){_EMPLOYEE_SUFFIX}{WORD_END}(?:(?!,){_NAME_SEPARATOR}{_NOT_IN_LOWER_CASE}%s{WORD_END}|{_TRAILING_LEGAL_SUFFIX})*+",
        concat_ws(
            "|",
            name_patterns,
            lit(_UNKNOWN_COMPANY),
            _build_employer_alias_pattern(distinctive_words),
        ),
        continuation_pattern,
    )


def _build_employer_alias_pattern(distinctive_words: Column) -> Column:
    """Build a regex for the single-word aliases and initials of a listing's employer.

    It also matches the first word of any other company mentioned with a legal suffix. A word that the listing also
    uses in lowercase, or in its title or location, is treated as ambiguous, like a generic word.
    """
    employer_words = array_except("own", lit(STOP_WORDS))
    is_single_word_name = size("own") == 1
    mentioned_first_words = array_except("introduced", lit(GENERIC_WORDS))
    unambiguous_words = array_except(
        concat(distinctive_words, mentioned_first_words),
        concat("in_lower_case", "in_heading"),
    )
    aliases = F.filter(unambiguous_words, lambda word: word.rlike(_NAME_LIKE_WORD))
    initials = when(
        size(employer_words) > 2,
        upper(
            array_join(transform(employer_words, lambda word: word.substr(1, 1)), "")
        ),
    )
    exact_name_pattern = escape_regex(empty_to_null(strip(col("company"))))
    return format_string(
        rf"{_NOT_IN_LOWER_CASE}(?:%1$s|%2$s(?:{_VERB_LOOKAHEAD}|(?={_NAME_SEPARATOR}{_NOT_IN_LOWER_CASE}%2$s{WORD_END}))"
        rf"|(?=%3$s)(?<=\b(?:at|join|about) )%3$s)|%3$s{_DOMAIN_LOOKAHEAD}|(?-i:%4$s)",
        _build_alternation(
            when(is_single_word_name, array_union(employer_words, aliases)).otherwise(
                aliases
            )
        ),
        _build_alternation(employer_words),
        _build_alternation(distinctive_words),
        _build_alternation(array_compact(array(exact_name_pattern, initials))),
    )


def _build_company_lookup(listings: DataFrame) -> DataFrame:
    """Build a lookup of every lowercased `name` that identifies a company from the feed in other descriptions.

    `any_case` is true if one of the name's words is used only in company names. Single common words are excluded.
    """
    # An employer's use of its own name is not evidence of common usage. Lowercase occurrences are weighted double,
    # because they are stronger evidence than headings, which may also contain company names.
    lowercase_words, heading_words = (
        array_except(column, "own") for column in ("in_lower_case", "in_heading")
    )
    name_words = array_except("own", lit(STOP_WORDS + GENERIC_WORDS))
    words_by_usage = array(
        concat(lowercase_words, lowercase_words, heading_words), name_words
    )
    aliases = (
        listings.select(posexplode(words_by_usage).alias("in_name", "words"))
        .select("in_name", explode("words").alias("word"))
        .groupBy("word")
        .agg(avg("in_name").alias("name_share"))
        .where((col("name_share") >= 0.5) & col("word").rlike(_NAME_LIKE_WORD))
    )
    company_words = listings.select(
        _normalize_company_name(col("company")).alias("firm"),
        explode("own").alias("word"),
    ).distinct()
    name_variants = array(
        "firm",
        _strip_legal_suffix(col("firm")),
        when(col("name_share").isNotNull(), col("word")),
    )
    return (
        lookup(company_words, aliases, "word")
        .withColumn("name", explode(array_compact(name_variants)))
        .groupBy("name")
        .agg(F.max("name_share").alias("name_share"))
        .where(col("name_share").isNotNull() | (size(words(col("name"))) > 1))
        .select("name", col("name_share").eqNullSafe(1).alias("any_case"))
    )


def _match_company_names(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """Join each `phrase` to the company names it contains as consecutive words."""
    suffix = explode(lit(["", *EMPLOYEE_SUFFIXES]))
    names = names.withColumn("ending", suffix).withColumn(
        "name_key", _build_word_match_key(concat("name", "ending"))
    )
    phrases = phrases.withColumn("phrase_key", _build_word_match_key(col("phrase")))
    matches = join_on_substring(phrases.select("phrase_key"), names.select("name_key"))
    return (
        phrases.join(matches, "phrase_key")
        .join(names, "name_key")
        .select("phrase", "name", "any_case")
    )


def _build_alternation(patterns: Column) -> Column:
    return format_string("(?:%s)", concat_ws("|", patterns, lit("(?!)")))


def _normalize_company_name(company: Column) -> Column:
    return empty_to_null(lower(strip(company)))


def _strip_legal_suffix(company: Column) -> Column:
    return empty_to_null(
        regexp_replace(strip(company), rf"(?i)(?:(?: &|,)? {_LEGAL_SUFFIX}\.?)++\z", "")
    )


def _build_word_match_key(text: Column) -> Column:
    """Join and pad the words of `text` with spaces, so substring matches between keys align on word boundaries."""
    return concat(lit(" "), array_join(words(text), " "), lit(" "))
