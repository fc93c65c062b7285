"""Corpus tables and the definitions shared by all operators: words, held-out folds and row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

# Words are delimited by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Sentinel that makes null ids sort last.
MAX_ID = 2**63 - 1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_corpus(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<table>.parquet`. Embeddings have no declared schema and keep their stored precision.

    A task holds several copies of each Arrow batch it sends to Python. If the session has no batch size limit
    configured, this sets one suitable for long texts.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{input_dir}/{table}.parquet")


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make the text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a row belongs to `fold`, based on the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a key that sorts by id and uses a content hash to distinguish rows with null or duplicate ids."""
    sort_id = coalesce(col(id_column).cast("long"), lit(MAX_ID))
    return struct(sort_id.alias("id"), xxhash64(content_column).alias("hash"))


def id_from_row_key(key_column: str) -> Column:
    """Extract the original id from a `row_key`."""
    return nullif(col(key_column)["id"], lit(MAX_ID))


def deduplicate_rows(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Deduplicate by `row_key` and `extra_keys`, returning id, hash, the extra keys and a `row` struct of all columns.

    Joining on all of these key columns reuses the deduplication shuffle; joining on a struct of them would not.
    """
    key_columns = (row_key()[name].alias(name) for name in ("id", "hash"))
    keyed_df = docs.select(*key_columns, *extra_keys, struct("*").alias("row"))
    return keyed_df.dropDuplicates(keyed_df.columns[:-1])


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `row_key` is in the single-column `keys_df`, keeping all columns."""
    return (
        deduplicate_rows(docs)
        .join(keys_df.toDF("key").select("key.*"), ["id", "hash"], "left_semi")
        .select("row.*")
    )
