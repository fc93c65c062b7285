import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from advertmill.operators.duplicates import cluster_vacancies
from advertmill.operators.graphs import connected_components, resolve_chains
from advertmill.operators.substrings import join_on_substring
from advertmill.sources.tables import create_literal_table
from tests.helpers import collect_sorted_rows


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = list(pairwise(range(71)))
    cycles = [
        (100, 101),
        (101, 100),
        (110, 111),
        (111, 112),
        (112, 110),
        (120, 121),
        (121, 110),
    ]
    resolved = resolve_chains(
        create_literal_table(spark, chain + cycles, "node INT, target INT")
    )
    assert collect_sorted_rows(resolved) == [
        (node, 70, 70 - node) for node, _ in chain
    ] + [(node, None, None) for node, _ in cycles]


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((199, leaf) for leaf in range(100, 130)),
        (100, 199),
        (300, 300),
    ]
    components = connected_components(
        create_literal_table(spark, edges, "a INT, b INT")
    )
    expected_star = [(node, 100) for node in (*range(101, 130), 199)]
    assert (
        collect_sorted_rows(components)
        == [(node, 0) for node in range(1, 60)] + expected_star
    )


def test_listings_are_not_clustered_by_generic_careers_url(spark):
    listings = [
        (f"{name}-{i:02}", "indeed", f"https://{name}.example", None, "Baker", "Elmby")
        for name, count in (("vacancy", 20), ("careers", 21))
        for i in range(count)
    ]
    schema = "id STRING, site STRING, job_url_direct STRING, company STRING, title STRING, location STRING"
    clusters = cluster_vacancies(create_literal_table(spark, listings, schema))
    assert collect_sorted_rows(clusters.groupBy("cluster_size").count()) == [
        (1, 21),
        (20, 20),
    ]


@given(
    st.lists(st.text("ab😀\n%", max_size=45), min_size=30, max_size=30),
    st.lists(st.text("ab😀\n%", max_size=4), min_size=15, max_size=15),
)
def test_substring_join_matches_brute_force(spark, texts, short_terms):
    texts = [*texts, "ab" * 30]
    terms = short_terms + [text[1:] for text in texts]
    texts_with_null = create_literal_table(spark, zip([*texts, None]), "text STRING")
    pairs = join_on_substring(
        texts_with_null, create_literal_table(spark, zip(terms), "term STRING")
    )
    assert collect_sorted_rows(pairs) == sorted(
        {(text, term) for text in texts for term in terms if term in text}
    )
