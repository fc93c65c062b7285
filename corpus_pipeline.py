"""From raw documents to the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the input directory. Its result is
materialized as Parquet in shared storage before the next stage reads it, so losing an executor recomputes only
part of one stage. All stages except the last preserve their input columns, regardless of column names.

Run it as `spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from advertmill.llm.bpe import decode, encode
from advertmill.llm.corpus import read_corpus
from advertmill.llm.exact_dedup import drop_exact_duplicates, sha256
from advertmill.llm.mixing import assign_round_robin_weights, apply_mix, plan_mix
from advertmill.llm.queries import load_default_vocabulary, train_lexicon_from_corpus
from advertmill.llm.simhash import drop_near_duplicates
from advertmill.llm.toxicity import drop_toxic
from advertmill.session import build_session
from advertmill.sources.tables import spread
from advertmill.sources.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.3, using a lexicon trained on the input labels. Empty documents are kept."""
    return drop_toxic(docs, train_lexicon_from_corpus(spark, input_dir))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id. Null equals empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Two texts are connected if the SimHashes of their three-word shingles are within Hamming distance 2.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Resample documents, with zero to three copies each, to match round-robin source weights of 1, 2 and 3.

    The null source is ordered last, and texts without words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, assign_round_robin_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return doc_id, n_tokens, ids and the decoded text's SHA-256."""
    vocabulary = load_default_vocabulary()
    decoded_hash = sha256(decode("ids", vocabulary)).alias("decoded_sha256")
    return encode(docs, vocabulary).select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", decoded_hash
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `input_dir`."""
    docs = spread(read_corpus(spark, input_dir))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, input_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir).write.parquet(arguments.output_dir)
