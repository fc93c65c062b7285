"""Validate the formatting model's replies against its instructions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    try_divide,
    when,
)

from advertmill import settings
from advertmill.functions.formatting import COMPANY_PLACEHOLDER
from advertmill.functions.text import (
    WHITE_SPACE,
    empty_to_null,
    apply_replacements,
    strip,
    words,
)

_FIRST_MESSAGE = '<p id="treat0"'

# Unclosed comments and tags are preserved. They are matched to the end and reinserted, so no text is scanned twice.
_COMMENT_REPLACEMENTS = ((r"(?s)<!--.*?-->|(<!--.*)", "$1"),)
_MARKUP_REPLACEMENTS = ((r"(?s)<[^>]*+>|(<.*)", " $1"), (r"&#?[A-Za-z0-9]++;", " "))


def audit_replies(replies: DataFrame) -> DataFrame:
    """Validate each `reply`, adding a column per formatting rule, the names of `failed_checks`, and a `passes` flag.

    A reply must be a bare HTML fragment that starts with the header, contains each arm's element exactly once, has
    the messages directly after a list, and does not mention the row's `company`.
    """
    reply = col("_reply")
    lowercase_reply = col("_lowered")
    normalized = replies.withColumn("_reply", coalesce("reply", lit(""))).withColumns(
        {
            "_company": lower(strip(col("company"))),
            "_lowered": lower(reply),
            "_arms": regexp_extract_all(reply, lit('id="treat([0-9])"'), 1),
        }
    )

    def occurs_once(arm: int) -> Column:
        return (size("_arms") - size(array_remove("_arms", str(arm))) == 1).cast("int")

    before_messages = apply_replacements(
        substring_index(reply, _FIRST_MESSAGE, 1), _COMMENT_REPLACEMENTS
    )
    mentions_company = replace(lowercase_reply, lit("&amp;"), lit("&")).contains(
        col("_company")
    )
    flagged = normalized.select(
        *replies.columns,
        reply.contains("```").alias("has_fence"),
        lowercase_reply.rlike("<(?:!doctype|html|body)").alias("has_wrapper"),
        lowercase_reply.rlike(rf"\A{WHITE_SPACE}*+<h2").alias("has_header"),
        sum(map(occurs_once, range(len(settings.ARM_SHARES)))).alias("n_arms"),
        (
            reply.contains(_FIRST_MESSAGE)
            & before_messages.rlike(rf"</(?i:ul)>{WHITE_SPACE}*+\z")
        ).alias("under_list"),
        coalesce((col("_company") != "") & mentions_company, lit(False)).alias(
            "company_leak"
        ),
    )
    failure_conditions = {
        "has_fence": col("has_fence"),
        "has_wrapper": col("has_wrapper"),
        "has_header": ~col("has_header"),
        "n_arms": col("n_arms") != len(settings.ARM_SHARES),
        "under_list": ~col("under_list"),
        "company_leak": col("company_leak"),
    }
    failed_checks = empty_to_null(
        concat_ws(
            ",",
            *(when(condition, name) for name, condition in failure_conditions.items()),
        )
    )
    return flagged.withColumn("failed_checks", failed_checks).withColumn(
        "passes", col("failed_checks").isNull()
    )


def compute_word_drift(adverts: DataFrame, treatments: DataFrame) -> DataFrame:
    """Count the distinct words that each listing's `job_html` dropped from or added to its description.

    Words in the company name do not count as dropped. Words in the title, location, treatment messages and company
    placeholder do not count as added.
    """

    def build_vocabulary(*columns: str | Column) -> Column:
        return array_distinct(words(concat_ws(" ", *columns)))

    message_words = treatments.select(explode(words(col("message"))).alias("word")).agg(
        collect_set("word")
    )
    tokenized = adverts.withColumn("_in_messages", message_words.scalar()).select(
        "id",
        build_vocabulary("description").alias("given"),
        build_vocabulary("company").alias("company"),
        concat(
            build_vocabulary("title", "location", lit(COMPANY_PLACEHOLDER)),
            "_in_messages",
        ).alias("allowed"),
        build_vocabulary(
            apply_replacements(col("job_html"), _MARKUP_REPLACEMENTS)
        ).alias("returned"),
    )
    source_words = array_except("given", "company")
    word_counts = tokenized.select(
        "id",
        size(source_words).alias("n_source"),
        size(array_except(source_words, "returned")).alias("n_lost"),
        size(array_except("returned", concat("given", "allowed"))).alias("n_added"),
    )
    return word_counts.withColumn("lost_share", try_divide("n_lost", "n_source"))
