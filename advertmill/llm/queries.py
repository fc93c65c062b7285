"""Queries that apply each operator to a full table in an input directory, returning one summary row per input row."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    col,
    format_string,
    lit,
    size,
)

from advertmill.llm.bpe import Vocabulary, decode, encode
from advertmill.llm.corpus import in_fold, read_corpus
from advertmill.llm.embedding_dedup import cluster_embeddings
from advertmill.llm.exact_dedup import group_exact_duplicates, sha256
from advertmill.llm.language_id import identify_languages, train_language_identifier
from advertmill.llm.language_model import score_documents
from advertmill.llm.lexicon import Lexicon
from advertmill.llm.licenses import scan_licenses
from advertmill.llm.mixing import assign_round_robin_weights, plan_mix
from advertmill.llm.repeats import remove_duplicate_substrings
from advertmill.llm.simhash import cluster_by_simhash
from advertmill.llm.toxicity import THRESHOLD, train_lexicon, toxicity
from advertmill.sources.tables import spread

RANKS_FILE = "byte_bpe_50k.tiktoken"


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    clusters = cluster_by_simhash(spread(read_corpus(spark, input_dir)))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, its cluster, and whether it is retained."""
    return cluster_embeddings(read_corpus(spark, input_dir, "embeddings"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix with round-robin source weights of 1, 2 and 3."""
    docs = read_corpus(spark, input_dir)
    plan = plan_mix(docs, assign_round_robin_weights(docs))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    scores = score_documents(
        spread(read_corpus(spark, input_dir)), training=~in_fold(7, 2)
    ).scores
    held_out = (~col("training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


# DuckDB SQL equivalent of `exact_dedup`.
EXACT_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the smallest id and the size of each document's duplicate group, comparing whitespace-normalized text."""
    groups = group_exact_duplicates(read_corpus(spark, input_dir))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def detect_document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's primary language and span count, using a model trained on three quarters of the corpus."""
    docs = spread(read_corpus(spark, input_dir))
    predictions = identify_languages(
        docs, train_language_identifier(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out(),
        col("lang").alias("lang_pred"),
        "score",
        _array_size("spans").alias("n_spans"),
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and all licenses detected in it."""
    notices_df = scan_licenses(spread(read_corpus(spark, input_dir)))
    licenses = array_join(array_sort(array_distinct("notices.license")), " ").alias(
        "licenses"
    )
    return notices_df.select(
        "doc_id",
        "license",
        "coverage",
        _array_size("notices").alias("n_notices"),
        licenses,
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    vocabulary = load_default_vocabulary(tokenizer_dir)
    return encode(spread(read_corpus(spark, input_dir)), vocabulary).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha256(decode("ids", vocabulary)).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how many bytes of each document are in previously seen 100-byte substrings, and a digest of the rest."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(spread(read_corpus(spark, input_dir))).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha256(col("kept")).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score, using a lexicon trained on three quarters of the labels."""
    score = toxicity("text", train_lexicon_from_corpus(spark, input_dir))
    scored_df = spread(read_corpus(spark, input_dir)).select(
        "doc_id", _is_held_out(), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def train_lexicon_from_corpus(spark: SparkSession, input_dir: str) -> Lexicon:
    """Train a lexicon on the labels in `input_dir`, excluding the held-out quarter."""
    labels = read_corpus(spark, input_dir, "labels").where(~_is_held_out())
    return train_lexicon(spread(read_corpus(spark, input_dir)), labels)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def _is_held_out() -> Column:
    return in_fold(4, 2).alias("held_out")


def _array_size(column_name: str) -> Column:
    return size(column_name).cast("long")
