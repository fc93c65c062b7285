from collections import Counter

import pytest

from advertmill.llm import queries
from advertmill.llm.mixing import assign_round_robin_weights, apply_mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
# Sources are skewed: one dominates, two are small enough to hit their upsampling caps, and one has no words.
SOURCES = (
    ["a"] * 120
    + ["B"] * 40
    + ["é"] * 2
    + ["\U0001f642"] * 17
    + ["ｚ"] * 30
    + [None] * 25
)
ROWS = [
    (n, generate_text(n, 40 + 37 * n % 300), source) for n, source in enumerate(SOURCES)
]
ROWS += [(500 + n, text, "B") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
    (600, None, ""),
    (601, generate_text(0, 9000), "a"),
]


def n_words(text):
    return len((text or "").encode().split())


def compute_reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += n_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        words_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped_targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(actual, rows, block_words):
    sizes, targets = compute_reference_targets(rows)
    assert sorted((row.doc_id, row.size) for row in actual) == sorted(
        (row[0], n_words(row[1])) for row in rows
    )
    sampled_words = Counter()
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= block_words / 2
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, ROWS, SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_round_robin_weights(docs), blocks_per_shard=500)


def test_each_source_is_within_half_a_block_of_capped_target(mix):
    assert mix.block_words > 1
    assert_meets_targets(mix.documents.collect(), ROWS, mix.block_words)


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    targets = dict(
        map(
            tuple,
            mix.documents.select("source", "target")
            .distinct()
            .orderBy("source")
            .collect(),
        )
    )
    quotas = {(row.shard, row.source): row.n_blocks for row in mix.quotas.collect()}
    allocated_blocks, expected = Counter(), Counter()
    for block_idx in range(sum(quotas.values())):
        next_source = max(
            targets,
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected[block_idx // 500, next_source] += 1
    assert quotas == expected


def test_blocks_have_equal_size_except_last_block_of_exhausted_source(mix):
    size_counts = Counter(
        row[1] for row in mix.spans.groupBy("place").sum("n_words").collect()
    )
    assert (
        max(size_counts) == mix.block_words
        and size_counts.total() - size_counts[mix.block_words] <= 2
    )


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    baseline = sorted(mix.documents.collect())
    weights = assign_round_robin_weights(docs)
    assert (
        sorted(plan_mix(docs.repartition(5), weights).documents.collect()) == baseline
    )
    assert sorted(plan_mix(docs, weights, seed=1).documents.collect()) != baseline


def test_apply_mix_matches_planned_word_counts_and_truncates_few_documents(docs, mix):
    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    sampled_words = Counter()
    n_truncated = 0
    for row in mixed_df.collect():
        sampled_words[row.doc_id] += n_words(row.text)
        n_truncated += row.text != original_texts[row.doc_id]
    assert sampled_words == Counter(
        {row.doc_id: row.taken for row in mix.documents.collect()}
    )
    assert 0 < n_truncated <= 4 * len(set(SOURCES))


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (None, "d", "x"),
        (2, "unweighted", "y"),
    ]
    docs = documents(spark, rows, SCHEMA)
    mix = plan_mix(
        docs, documents(spark, [("x", 1)], "source string, weight int"), share=10
    )
    assert Counter(map(tuple, apply_mix(docs, mix).collect())) == Counter(rows[:4] * 3)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], SCHEMA)
    mix = plan_mix(docs, assign_round_robin_weights(docs))
    assert mix.documents.count() == apply_mix(docs, mix).count() == 0


def test_query_meets_source_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(sample_dir)
    ]
    assert_meets_targets(
        queries.source_mix(spark, sample_dir).collect(), rows, block_words=20
    )
