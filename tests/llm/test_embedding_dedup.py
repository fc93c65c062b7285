import math
from collections import Counter

import numpy as np

from advertmill.llm import queries
from advertmill.llm.embedding_dedup import Calibration, cluster_embeddings
from tests.llm.corpora import (
    find_connected_components,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vector(vector):
    return np.asarray(vector, float) / np.linalg.norm(np.asarray(vector, float))


def make_vector_with_similarity(vector, cosine, rng):
    noise = rng.standard_normal(len(vector))
    return cosine * vector + math.sqrt(1 - cosine**2) * normalize_vector(
        noise - (noise @ vector) * vector
    )


def brute_force_dedup(vectors):
    components, degrees = find_connected_components(
        {vec_id: normalize_vector(vector) for vec_id, vector in vectors},
        lambda a, b: a @ b >= 0.9,
    )
    return sorted(
        (vec_id, degrees[vec_id], components[vec_id], vec_id == components[vec_id])
        for vec_id in components
    )


def run(spark, vectors, **options):
    rows = [(vec_id, list(vector)) for vec_id, vector in enumerate(vectors)]
    return sorted(
        map(
            tuple,
            cluster_embeddings(documents(spark, rows, SCHEMA), **options).collect(),
        )
    )


def test_dense_cluster_duplicates_and_chain_match_brute_force_across_cells_and_blocks(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = [normalize_vector(rng.standard_normal(24)) for _ in range(250)]
    vectors += [
        make_vector_with_similarity(vectors[0], 0.985, rng) * rng.uniform(0.1, 9)
        for _ in range(150)
    ] + [vectors[1]] * 30
    for _ in range(20):
        vectors.append(make_vector_with_similarity(vectors[-1], 0.93, rng))
    assert run(spark, vectors, cell_size=32) == brute_force_dedup(enumerate(vectors))


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = [normalize_vector(rng.standard_normal(64)) for _ in range(1200)]
    neighbors = [
        make_vector_with_similarity(vector, 0.9001 if n < 1000 else 0.8999, rng)
        for n, vector in enumerate(originals)
    ]
    degrees = [
        row[1] for row in run(spark, originals + neighbors, recall=0.99, cell_size=200)
    ]
    assert sum(degrees[:1000]) >= 980
    assert sum(degrees[1000:1200]) == 0


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_match_by_direction(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(30, [-1.0, 0.0]), (30, [-1.0, 0.0]), (None, [-2.0, -0.0]), (None, [5.0])]
    actual = cluster_embeddings(
        with_conflicting_columns(documents(spark, rows, SCHEMA))
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert run(spark, []) == []


def test_layout_count_grows_sublinearly_with_vector_count():
    small, large = (Calibration.of(n, 0.9, 0.999, 1024, seed=0) for n in (10**6, 10**9))
    assert large.n_layouts < 6 * small.n_layouts
    assert (
        Calibration.of(10**6, 0.9, 0.9, 1024, seed=0).min_collisions
        > small.min_collisions
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(sample_dir, "embeddings")
    )
    assert (
        sorted(map(tuple, queries.embedding_near_dedup(spark, sample_dir).collect()))
        == expected
    )
