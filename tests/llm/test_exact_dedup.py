import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import substring

from advertmill.llm import queries
from advertmill.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    sha256,
)
from tests.helpers import recording_plans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "One two",
    "One \n two",
    "one two",
    " one",
    generate_text(0, 200_000),
    *["hot copy"] * 300,
]
ROWS = list(enumerate(TEXTS + [generate_text(n % 250, 3) for n in range(400)]))


def normalise_whitespace(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: substring(sha256(content), 1, 2)],
    ids=["sha", "weak"],
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[normalise_whitespace(text)].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    actual_df = group_exact_duplicates(documents(spark, ROWS), digest).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_digest_is_sha256_of_normalised_text(spark):
    actual = (
        group_exact_duplicates(documents(spark, enumerate(EDGE_CASE_TEXTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.digest for row in actual] == [
        hashlib.sha256(normalise_whitespace(t).encode()).hexdigest()
        for t in EDGE_CASE_TEXTS
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (1, "a  b"),
        (1, "a  b"),
        (2, "a b"),
        (1, "other"),
        (None, "a b"),
        (None, "alone"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(1, "a  b"), (1, "other"), (None, "alone")]
    )


def test_skewed_digest_is_salted_and_plans_have_no_python_operators(spark):
    docs = documents(spark, [(n, "hot") for n in range(30)])
    with recording_plans(spark) as plans:
        assert drop_exact_duplicates(docs).collect() == [(0, "hot")]
    assert hashlib.sha256(b"hot").hexdigest() in "".join(plans)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries.EXACT_GROUPS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_dedup(spark, sample_dir).collect())
    ) == sorted(expected)
