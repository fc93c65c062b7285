from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from advertmill.llm.bpe import decode
from advertmill.llm.corpus import SCHEMAS
from advertmill.llm.queries import load_default_vocabulary
from advertmill.sources.workspace import stage
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

LONG_TEXT = generate_text(0, 9000)
EDGE_CASE_ROWS = [
    (100, LONG_TEXT, "a"),
    (100, LONG_TEXT, "a"),
    (101, LONG_TEXT.replace(" ", "\n"), "b"),
    (102, LONG_TEXT + " postscript", "b"),
    # Synthetic insult to trigger the toxicity filter.
    (103, "what a stupid 1d10t", "a"),
    (104, None, None),
    (105, "", "b"),
    (None, generate_text(1000, 50), None),
]
ROWS = [
    (doc_id, text, None, source, text and len(text) or None)
    for doc_id, text, source in [
        *((n, generate_text(n, 300), "ab"[n % 2]) for n in range(1, 31)),
        *EDGE_CASE_ROWS,
    ]
]


def write_input_folder(spark, input_dir, rows):
    documents(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [(1, 1, 0), (2, None, None), (103, 0, 1)]
    documents(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    input_dir = write_input_folder(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    stage_dfs = [
        with_conflicting_columns(spark.read.parquet(f"{input_dir}/documents.parquet"))
    ]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], input_dir)))
    return stage_dfs


def test_each_filter_drops_only_expected_documents(results):
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in results[:4]]
    dropped_ids = [
        sorted((before - after).elements()) for before, after in pairwise(id_counts)
    ]
    assert dropped_ids == [[103], [100, 101, 105], [102]]


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_mixed_output_meets_source_targets_and_round_trips_through_bpe(results):
    mixed_rows = results[4].collect()
    words_by_source = Counter()
    for row in mixed_rows:
        words_by_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert words_by_source == pytest.approx(
        {"a": 17_900 / 3, "b": 2 * 17_900 / 3, None: 150}, abs=3
    )
    decoded_rows = (
        results[5]
        .select("doc_id", decode("ids", load_default_vocabulary()).cast("string"))
        .collect()
    )
    assert Counter(map(tuple, decoded_rows)) == Counter(row[:2] for row in mixed_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    actual_df = corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, []))
    assert (actual_df.columns, actual_df.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        0,
    )
