"""Detect duplicate jobs among listings and among posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    forall,
    lower,
    min_by,
    struct,
    when,
)

from advertmill.functions.text import bind, strip
from advertmill.functions.urls import is_http_url
from advertmill.operators.expiry import PUBLISHED, flatten_post_links
from advertmill.operators.graphs import connected_components
from advertmill.operators.keyed import lookup
from advertmill.sources.workspace import checkpoint

# A link shared by more listings than this is treated as a generic careers page rather than a single vacancy.
MAX_LISTINGS_PER_VACANCY_LINK = 20


def cluster_vacancies(
    listings: DataFrame, max_per_link: int = MAX_LISTINGS_PER_VACANCY_LINK
) -> DataFrame:
    """Cluster current listings transitively by a shared link or by matching company, title and location.

    Returns id, cluster_id (the cluster's smallest id), cluster_size and n_sites. Listings with matching fields
    are first merged into one node. Nodes sharing a link are then connected to the smallest of them, so there are
    never more edges than listings.
    """
    fields = array(*(strip(lower(name)) for name in ("company", "title", "location")))
    match_key = bind(
        fields,
        lambda values: when(
            forall(values, lambda field: field != ""), values
        ).otherwise(array("id")),
    )
    link = when(is_http_url(col("job_url_direct")), col("job_url_direct"))
    keyed = listings.select(
        "id", "site", link.alias("link"), match_key.alias("wording")
    )
    nodes = keyed.groupBy("wording").agg(F.min("id").alias("node"))
    listing_nodes = checkpoint(lookup(keyed, nodes, "wording").drop("wording"))

    linked = listing_nodes.where(col("link").isNotNull())
    link_groups = linked.groupBy("link").agg(
        F.min("node").alias("hub"), count("*").alias("n_listings")
    )
    edges = lookup(
        linked,
        link_groups.where(col("n_listings").between(2, max_per_link)),
        "link",
        "inner",
    )
    components = connected_components(
        edges.select(col("node").alias("a"), col("hub").alias("b"))
    )

    clustered = lookup(listing_nodes, components, "node").select(
        "id", "site", coalesce("component", "node").alias("cluster_id")
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        count_distinct("site").cast("int").alias("n_sites"),
    )
    return lookup(clustered, cluster_stats, "cluster_id").drop("site")


def find_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Return published and draft posts that duplicate another's employer link and title, with the post id to keep.

    The retained post is the published one with the lowest id, or the lowest id overall if none is published.
    """
    # Wrap the title in a struct so that null titles compare as equal.
    candidates = flatten_post_links(
        posts, struct("title.rendered").alias("title")
    ).where(col("status").isin(PUBLISHED, "draft") & is_http_url(col("footnote")))
    sort_key = struct(col("status") != PUBLISHED, "post_id")
    groups = candidates.groupBy("footnote", "title").agg(
        min_by("post_id", sort_key).alias("keep_post_id"), count("*").alias("n_copies")
    )
    duplicates = lookup(
        candidates, groups.where(col("n_copies") > 1), ["footnote", "title"], "inner"
    )
    return duplicates.where(col("post_id") != col("keep_post_id")).drop("title")
