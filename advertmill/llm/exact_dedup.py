"""Exact deduplication with skew-resistant aggregation, using only DataFrame operations.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space. Duplicates are
aggregated in three steps. Each step groups by the full text, so the digest only partitions rows and never determines
equality:

1. Each input task combines its own duplicates map-side, in the partial phase of the first aggregation.
2. Partial results are merged by digest and salt. Hot digests get one salt per shuffle partition; others get just one.
3. The per-salt results are merged for each digest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from advertmill.llm.corpus import SPACE, id_from_row_key, filter_by_row_keys, row_key
from advertmill.operators.keyed import find_hot_keys, lookup, salted_lookup
from advertmill.sources.workspace import stage

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = rf"{SPACE}{{2,}}|[\x09-\x0D]"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return sha2(content, 256)


def group_exact_duplicates(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, the text `digest` and the row `key` for each (doc_id, text) row.

    keep_id is the smallest id in the duplicate group, and is null only if all its ids are null. Duplicate rows
    count toward group_size and get the same result.
    """
    content = regexp_replace(coalesce("text", lit("")), _IRREGULAR_SPACE, " ")
    rows = docs.select(row_key().alias("key"), content.alias("content")).withColumn(
        "digest", hash_fn(col("content"))
    )
    row_digests = stage(rows.drop("content"))
    hot_digests = find_hot_keys(row_digests, "digest")
    groups = stage(_aggregate_by_content(rows, hot_digests))

    # A digest is a safe join key only if it maps to one distinct text. On a hash collision, join on content instead.
    collisions = (
        groups.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    if collisions.isEmpty():
        grouped = salted_lookup(
            row_digests, groups, "digest", hot_digests, row_id="key"
        )
    else:
        collision_free = lookup(
            row_digests,
            lookup(groups, collisions, "digest", "left_anti"),
            "digest",
            "inner",
        )
        grouped = collision_free.unionByName(
            _join_on_content(lookup(rows, collisions, "digest", "left_semi"))
        )
    is_canonical = id_from_row_key("key").eqNullSafe(col("keep_id"))
    return grouped.select(
        id_from_row_key("key").alias("doc_id"),
        "keep_id",
        "group_size",
        is_canonical.alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per duplicate group, with all columns unchanged, even if whole rows are duplicated."""
    canonical_keys = (
        group_exact_duplicates(docs)
        .where("kept")
        .groupBy("digest", "keep_id")
        .agg(F.min("key").alias("key"))
    )
    return filter_by_row_keys(docs, stage(canonical_keys.select("key")))


def _aggregate_by_content(rows: DataFrame, hot_digests: list) -> DataFrame:
    """Return digest, keep_id and group_size for each distinct content value."""
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = when(col("digest").isin(*hot_digests), spark_partition_id() % n_salts)
    partials = (
        rows.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(*_group_aggregates())
    )
    # Unsalted groups are already fully aggregated, so their text does not need to be shuffled again.
    is_salted = col("salt").isNotNull()
    group_keys = [
        when(is_salted, col("content")),
        when(~is_salted, struct("keep_id", xxhash64("content"))),
    ]
    merged = partials.groupBy("digest", *group_keys).agg(
        F.min("keep_id").alias("first"), F.sum("group_size").alias("n")
    )
    return merged.select(
        "digest", col("first").alias("keep_id"), col("n").alias("group_size")
    )


def _join_on_content(rows: DataFrame) -> DataFrame:
    return lookup(
        rows, rows.groupBy("content").agg(*_group_aggregates()), "content"
    ).drop("content")


def _group_aggregates() -> list[Column]:
    return [
        F.min(id_from_row_key("key")).alias("keep_id"),
        count("*").alias("group_size"),
    ]
