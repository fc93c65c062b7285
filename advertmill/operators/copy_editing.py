"""Correcting spelling, grammar and punctuation without changing a description's meaning.

Spelling corrections come from a list of known misspellings and from word frequencies in the feed. Being one edit
away from a more frequent word is never enough to change a word, since it may be correct: "martial arts" is not a
typo for "marital arts". A word is replaced only if the candidate is more frequent next to both of its neighbours and
the word has a character trigram found in no other word of the feed. With less evidence the change is only suggested.
The rules are deliberately conservative. They preserve numbers, addresses, unknown capitalized words and line structure.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    initcap,
    inline,
    least,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from advertmill.functions.text import bind, apply_replacements
from advertmill.operators.keyed import lookup
from advertmill.sources.tables import create_literal_table
from advertmill.sources.workspace import stage

# Common misspellings in job adverts, mapped to their corrections.
MISSPELLINGS = {
    "accomodate": "accommodate",
    "acheive": "achieve",
    "adress": "address",
    "assistent": "assistant",
    "begining": "beginning",
    "benifits": "benefits",
    "buisness": "business",
    "collegues": "colleagues",
    "commited": "committed",
    "competative": "competitive",
    "comunication": "communication",
    "definately": "definitely",
    "developement": "development",
    "doesnt": "doesn't",
    "dont": "don't",
    "enviroment": "environment",
    "equiptment": "equipment",
    "excellant": "excellent",
    "experiance": "experience",
    "experianced": "experienced",
    "flexable": "flexible",
    "immediatly": "immediately",
    "independant": "independent",
    "isnt": "isn't",
    "knowlege": "knowledge",
    "liason": "liaison",
    "maintainance": "maintenance",
    "managment": "management",
    "neccessary": "necessary",
    "occassionally": "occasionally",
    "oppurtunity": "opportunity",
    "prefered": "preferred",
    "proffesional": "professional",
    "recieve": "receive",
    "relevent": "relevant",
    "requirments": "requirements",
    "responsable": "responsible",
    "resturant": "restaurant",
    "seperate": "separate",
    "succesful": "successful",
    "untill": "until",
    "youll": "you'll",
    "youre": "you're",
}

# Common advert words for which transposing, doubling or deleting an inner letter never produces another valid word.
ADVERT_WORDS = """
    ability applicants application available benefits candidate candidates communication competitive customer customers
    environment equipment excellent experience experienced insurance knowledge maintenance management opportunity
    position professional qualifications required requirements responsibilities responsible schedule shipping training
""".split()

# Common advert verbs, which take no -s after "we", "you" and "they".
VERBS = """
    believe bring build deliver enjoy expect get give help hire know like look love make need offer pay provide require
    seek serve support take value want welcome work
""".split()

# Match only words delimited by whitespace or ordinary punctuation, to skip those inside addresses or codes.
_BEFORE_WORD = r"""(?<![^\s("“*])"""
_AFTER_WORD = r"""(?=[,;:!?.)"”*]*+(?:\s|\z))"""
_TOKEN = rf"""{_BEFORE_WORD}\p{{L}}++{_AFTER_WORD}|[,;:!?.()"“”*\n]|\S++"""
_LABELLED = "band|category|class|grade|level|plan|series|tier|type|vitamin"
_NOT_AFTER_AN = r"(?:and|are|as|at|if|in|is|of|on|or)\b|eu|ewe|on[ce]"
_SUBJECT = r"((?:\A|[\s*])(?:We|we|You|They|they))"

_GRAMMAR_RULES = (
    # Spacing: no space before closing punctuation, one after a comma between words, and one between words.
    (r" (?<=[\p{L})] ) *+(,(?!\d)|[;!?.](?=\s|\z))", "$1"),
    (r",(?<=(?:\s|\A)\p{L}{2,30},),*+(?=\p{L}{2}| ) ?", ", "),
    (r"  (?<=[\p{L},;]  ) *+(?=\p{L})", " "),
    # Collapse repeated short words.
    (r" (a|an|and|for|of|or|the|to|with)(?: \1(?= ))++", " $1"),
    # Fix "a"/"an" only where the spelling makes the sound unambiguous and "a" is not a label, as in "grade a".
    (rf" a (?<!(?i:{_LABELLED}) a )(?!{_NOT_AFTER_AN})(?=[aeio]\p{{Ll}}{{2}})", " an "),
    (r" an (?=[bcdfgjklmnpqrstvwz][hlr]?[aeiou]\p{Ll}{2})", " a "),
    # Common grammar mistakes.
    (r" (could|should|would) of (?!course)", " $1 have "),
    (r" (better|fewer|less|more|rather) then (?=\d|an? |the )", " $1 than "),
    (rf"{_SUBJECT} is(?= )", "$1 are"),
    (rf"{_SUBJECT} has(?= )", "$1 have"),
    (rf"{_SUBJECT} was(?= )", "$1 were"),
    (rf"{_SUBJECT} (?:({'|'.join(VERBS)})|(do)e)s(?= )", "$1 $2$3"),
    (
        r"( an? (?!(?:company|couple|crew|dozen|family|few|group|staff|team) )\p{Ll}++ who) have(?= )",
        "$1 has",
    ),
)


def copy_edit(
    listings: DataFrame, misspellings: Mapping[str, str] = MISSPELLINGS
) -> DataFrame:
    """Copy-edit current listings, returning id, the `edited` description and a `changed` flag.

    `respelled` lists each corrected word as "wrong>right", so that an editor can review the corrections.
    `suggestions` uses the same format for possible typos that were left unchanged.
    """
    texts = stage(
        listings.select(
            "id",
            "description",
            _extract_word_contexts(col("description")).alias("uses"),
        )
    )
    occurrences = texts.select("id", inline("uses"))
    contexts = stage(occurrences.groupBy("before", "word", "after").count())
    corrections = stage(spelling_corrections(contexts, misspellings))
    # Collect only the corrections for each listing's own words, keeping the best-supported one per word.
    matched = lookup(occurrences, corrections, ["before", "word", "after"], "inner")
    best_fixes = matched.groupBy("id", "word").agg(F.max("fix").alias("fix"))
    fix_struct = struct("word", "fix.correction")
    fixes = best_fixes.groupBy("id").agg(
        sort_array(collect_list(when(col("fix.is_sure"), fix_struct))).alias("sure"),
        sort_array(collect_list(when(~col("fix.is_sure"), fix_struct))).alias(
            "doubtful"
        ),
    )

    def apply_fix(text: Column, fix: Column) -> Column:
        return regexp_replace(
            text,
            concat(lit(_BEFORE_WORD), fix["word"], lit(_AFTER_WORD)),
            fix["correction"],
        )

    def format_fixes(col_name: str) -> Column:
        return concat_ws(
            ",",
            transform(
                col_name, lambda fix: concat_ws(">", fix["word"], fix["correction"])
            ),
        )

    corrected_text = coalesce(
        aggregate("sure", col("description"), apply_fix), "description"
    )
    edited = texts.join(fixes, "id", "left").withColumn(
        "edited", apply_replacements(corrected_text, _GRAMMAR_RULES)
    )
    changed = ~col("edited").eqNullSafe(col("description"))
    report_cols = format_fixes("sure").alias("respelled"), format_fixes(
        "doubtful"
    ).alias("suggestions")
    return edited.select("id", "edited", changed.alias("changed"), *report_cols)


def spelling_corrections(
    contexts: DataFrame, misspellings: Mapping[str, str]
) -> DataFrame:
    """Return each candidate `fix` (is_sure, support, correction) for `contexts` (before, word, after, count)."""
    word = col("word")
    context_cols = ["before", "word", "after"]
    # Generated typos apply only to lowercase words, since a capitalized match may be a proper name.
    typos = {
        typo: (correct, False)
        for correct in ADVERT_WORDS
        for typo in _generate_typos(correct)
        if typo != correct
    }
    entries = typos | {typo: (correct, True) for typo, correct in misspellings.items()}
    rows = [(typo, *entry) for typo, entry in entries.items()]
    known_typos = create_literal_table(
        contexts.sparkSession, rows, "lowered STRING, known STRING, in_any_case BOOLEAN"
    )
    known_fix = when(col("in_any_case") | (word == col("lowered")), col("known"))
    contexts = lookup(
        contexts.withColumn("lowered", lower(word)), known_typos, "lowered"
    ).withColumn("known", known_fix)
    case_matched_fix = (
        when(word == upper(word), upper("known"))
        .when(word != lower(word), initcap("known"))
        .otherwise(col("known"))
    )
    dictionary_fixes = contexts.where(col("known").isNotNull()).select(
        *context_cols, _build_fix_struct(lit(True), col("count"), case_matched_fix)
    )

    unmatched = contexts.where(col("known").isNull())
    vocabulary = stage(
        unmatched.groupBy(col("lowered").alias("word")).agg(
            F.sum("count").alias("count")
        )
    )
    candidates = lookup(
        unmatched.select(*context_cols),
        stage(_find_correction_candidates(vocabulary)),
        "word",
        "inner",
    )
    for side in ("before", "after"):
        bigram_counts = stage(unmatched.groupBy(side, "lowered").sum("count"))
        for col_name in ("word", "correction"):
            candidates = lookup(
                candidates,
                bigram_counts.toDF(side, col_name, f"{col_name}_{side}"),
                [side, col_name],
            )
    gain_before, gain_after = (
        zeroifnull(f"correction_{side}") - col(f"word_{side}")
        for side in ("before", "after")
    )
    is_confident = (gain_before > 0) & (gain_after > 0) & col("is_odd")
    supported = candidates.where((gain_before > 0) | (gain_after > 0))
    return dictionary_fixes.union(
        supported.select(
            *context_cols,
            _build_fix_struct(
                is_confident, gain_before + gain_after, col("correction")
            ),
        )
    )


def _generate_typos(word: str) -> Iterator[str]:
    for pos in range(2, len(word) - 2):
        prefix = word[:pos]
        letter = word[pos]
        suffix = word[pos + 1 :]
        yield from (
            prefix + suffix,
            prefix + 2 * letter + suffix,
            prefix[:-1] + letter + prefix[-1] + suffix,
        )


def _build_fix_struct(
    is_confident: Column, support: Column, correction: Column
) -> Column:
    return struct(
        is_confident.alias("is_sure"),
        support.alias("support"),
        correction.alias("correction"),
    ).alias("fix")


def _extract_word_contexts(text: Column) -> Column:
    """Extract each prose word with the lowercased tokens (words or punctuation) `before` and `after` it."""

    def build_contexts(tokens: Column) -> Column:
        def build_context(token: Column, pos: Column) -> Column:
            before, after = (
                coalesce(lower(get(tokens, pos + offset)), lit("\n"))
                for offset in (-1, 1)
            )
            is_word = token.rlike(r"\A\p{L}++\z")
            return when(
                is_word,
                struct(
                    before.alias("before"), token.alias("word"), after.alias("after")
                ),
            )

        return array_compact(transform(tokens, build_context))

    return bind(regexp_extract_all(text, lit(_TOKEN), 0), build_contexts)


def _find_correction_candidates(vocabulary: DataFrame) -> DataFrame:
    """Pair each word with every more frequent `correction` one inner-letter transposition, insertion or deletion away.

    Uses symmetric deletion: two such words match after deleting at most one letter from each, so an equi-join finds
    them. `is_odd` flags words containing a character trigram that appears in no other word.
    """
    word = col("word")

    def char_at(pos: Column) -> Column:
        return substr(word, pos, lit(1))

    def build_deletion_variant(pos: Column) -> Column:
        variant_hash = xxhash64(overlay(word, lit(""), pos, lit(1)))
        return struct(
            variant_hash.alias("rest"), pos.alias("place"), char_at(pos).alias("letter")
        )

    # Each word explodes to one row per letter, so identify it by its hash to keep rows small. Deleting any letter in
    # a run of identical letters gives the same variant.
    hashed = vocabulary.withColumn("id", xxhash64(word))
    size = length(word)
    positions = F.filter(
        sequence(lit(1), size),
        lambda i: i.between(2, size - 1) & (char_at(i) != char_at(i - 1)),
    )
    variant_cols = inline(
        transform(array_append(positions, size + 1), build_deletion_variant)
    )
    variants = stage(
        hashed.where(word.rlike(r"\A\p{Ll}++\z")).select("id", "count", variant_cols)
    )
    other_variants = variants.toDF(
        "other_id", "other_count", "rest", "other_place", "other_letter"
    )
    is_swap = (col("letter") == col("other_letter")) & (
        F.abs(col("place") - col("other_place")) == 1
    )
    is_candidate = (col("other_count") > col("count")) & (
        is_swap | (least("letter", "other_letter") == "")
    )
    candidate_pairs = (
        variants.join(other_variants, "rest")
        .where(is_candidate)
        .select("id", "other_id")
        .distinct()
    )

    trigrams = array_distinct(
        regexp_extract_all(concat(lit(" "), word, lit(" ")), lit("(?=(...))."), 1)
    )
    word_trigrams = hashed.select("id", explode(trigrams).alias("run"))
    unique_trigrams = (
        word_trigrams.groupBy("run")
        .agg(when(count("*") == 1, F.min("id")).alias("id"))
        .dropna()
    )
    flagged_words = unique_trigrams.select("id", lit(True).alias("is_odd")).distinct()
    corrections = lookup(
        candidate_pairs,
        hashed.select("id", word).toDF("other_id", "correction"),
        "other_id",
    )
    candidates = (
        corrections.join(hashed, "id")
        .join(flagged_words, "id", "left")
        .fillna({"is_odd": False})
    )
    return candidates.select("word", "correction", "is_odd")
