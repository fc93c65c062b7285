"""Small synthetic corpora and brute-force helpers for verifying results."""

import random
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from advertmill.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One\ttwo",
    "  padded   words\x0b\x0cand\r\nbreaks ",
    "no\u00a0break\u2003spaces\x1cstay\x85inside",
    "ÉCOLE İstanbul straße 漢字かな 🙂🙂 e\u0301",
    "nul\x00byte 1234 !!!",
    "a" * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "node",
    "size",
    "digest",
    "content",
    "fingerprint",
    "score",
    "pack",
    "origin",
    "a.b",
]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame from the rows."""
    return create_literal_table(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def read_sample_rows(input_dir, table="documents"):
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def find_connected_components(values_by_id, has_edge):
    """Return two dicts keyed by id: the smallest id in each node's connected component, and each node's degree."""
    components = {node: {node} for node in values_by_id}
    degrees = dict.fromkeys(values_by_id, 0)
    for left, right in combinations(values_by_id, 2):
        if has_edge(values_by_id[left], values_by_id[right]):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}, degrees
