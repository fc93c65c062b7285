"""Near-duplicate embedding detection using collision-counting LSH.

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors collide in a
projection when one falls in a window centred on the other. Pairs with enough collisions are verified by exact cosine
similarity; the collision threshold is derived from the binomial distribution and the target recall.

Collisions are counted within cells (LSH buckets) of about a thousand vectors, which keeps the cost well below
quadratic. Random hyperplanes define the cells, using as many independent layouts (hash tables) as the target recall
requires. Oversized cells are split into blocks, and each block pair is compared in its own task, so no pair is skipped.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from advertmill.llm.arrays import merge_components
from advertmill.llm.corpus import id_from_row_key, row_key
from advertmill.operators.graphs import connected_components
from advertmill.operators.keyed import lookup
from advertmill.sources.workspace import stage

MIN_COSINE = 0.9
RECALL = 0.999
CELL_SIZE = 1024

_N_PROJECTIONS = 40
# Half-width of the collision window, as a multiple of the distance between two unit vectors at the cosine threshold.
_REACH = 1.5
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve the target recall for a pair exactly at the cosine threshold."""

    min_cosine: float
    half_window: float
    min_collisions: int
    n_planes: int
    n_layouts: int
    seed: int

    @classmethod
    def of(
        cls, n_vectors: int, min_cosine: float, recall: float, cell_size: int, seed: int
    ) -> Self:
        """Derive the parameters, splitting the false-negative budget evenly between bucketing and collision counting."""
        miss_budget = (1 - recall) / 2
        p_hit = math.erf(_REACH / math.sqrt(2))
        pmf = [
            math.comb(_N_PROJECTIONS, n)
            * p_hit**n
            * (1 - p_hit) ** (_N_PROJECTIONS - n)
            for n in range(_N_PROJECTIONS + 1)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_budget))
        n_planes = math.ceil(math.log2(max(n_vectors / cell_size, 1)))
        p_split = 1 - (1 - math.acos(min_cosine) / math.pi) ** n_planes
        n_layouts = (
            math.ceil(math.log(miss_budget) / math.log(p_split)) if p_split else 1
        )
        half_window = _REACH * math.sqrt(2 - 2 * min_cosine + np.finfo(float).eps)
        return cls(min_cosine, half_window, min_collisions, n_planes, n_layouts, seed)

    def lines(self, dimension: int) -> np.ndarray:
        """Return the random projection directions used for collision counting."""
        return np.random.default_rng([self.seed, 0]).standard_normal(
            (dimension, _N_PROJECTIONS)
        )

    def planes(self, dimension: int) -> np.ndarray:
        """Return the hyperplane normals for all layouts."""
        return np.random.default_rng([self.seed, 1]).standard_normal(
            (dimension, self.n_layouts * self.n_planes)
        )


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    cell_size: int = CELL_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows by similarity, returning vec_id, n_links, component_id and kept for each.

    Pairs below `min_cosine` are never linked. Pairs at the threshold are linked with probability `recall`, and more
    similar pairs with higher probability. Identical vectors, including duplicate rows, are always linked. Vectors
    that are null, zero, or contain a null or non-finite value are never linked, nor are vectors of different
    dimensions. component_id is the smallest id in the connected component, and is null only if all its ids are null.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = coalesce(
        is_finite & exists(embedding, lambda value: value != 0), lit(False)
    )
    rows = vectors.select(row_key("vec_id", "embedding").alias("key"), embedding)

    nodes = stage(
        rows.where(is_valid)
        .groupBy(embedding)
        .agg(F.min("key").alias("node"), count("*").alias("copies"))
    )
    links = stage(
        _link_similar_vectors(
            nodes,
            Calibration.of(nodes.count(), min_cosine, recall, cell_size, seed),
            cell_size,
        )
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    assignments = lookup(lookup(nodes, degrees, "node"), components, "node").select(
        embedding,
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    clustered = lookup(rows, assignments, "embedding").withColumn(
        "component", coalesce("component", "key")
    )
    return clustered.select(
        id_from_row_key("key").alias("vec_id"),
        zeroifnull("n_links").alias("n_links"),
        id_from_row_key("component").alias("component_id"),
        (col("key.id") == col("component.id")).alias("kept"),
    )


def _link_similar_vectors(
    nodes: DataFrame, calibration: Calibration, cell_size: int
) -> DataFrame:
    """Return one row per linked vector per task: node, n_links and the `root` of its task-local component."""
    with_cells = stage(
        nodes.withColumn("cells", _assign_cells(col("embedding"), calibration))
    )
    cell_members = with_cells.select(
        "*", posexplode("cells").alias("layout", "code")
    ).select(
        "node",
        "copies",
        "embedding",
        F.slice("cells", 1, col("layout")).alias("earlier_cells"),
        struct(size("embedding").alias("dimension"), "layout", "code").alias("cell"),
    )
    block_counts = cell_members.groupBy("cell").agg(
        ceil(count("*") / (2 * cell_size)).alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block_pair_rows = (
        lookup(cell_members, stage(block_counts.where(col("n_blocks") > 1)), "cell")
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("n_blocks", "partner")
    )

    def link_group(group: pa.Table) -> pa.Table:
        return _link_blocks(group, calibration)

    node_type = nodes.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, n_links long, root {node_type}"
    return block_pair_rows.groupBy("cell", "low", "high").applyInArrow(
        link_group, schema
    )


def _assign_cells(embedding: Column, calibration: Calibration) -> Column:
    """Return a vector's cell in each layout, encoded as an integer with one sign bit per hyperplane."""

    @arrow_udf("array<long>")
    def compute_cell_codes(embeddings: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(embeddings).to_numpy()
        codes = np.zeros((len(embeddings), calibration.n_layouts), np.int64)
        for dimension in np.unique(dimensions):
            has_dimension = dimensions == dimension
            sign_bits = (
                _rescale_vectors(_to_matrix(embeddings.filter(has_dimension)))
                @ calibration.planes(dimension)
                > 0
            )
            bits_by_layout = sign_bits.reshape(
                len(sign_bits), calibration.n_layouts, calibration.n_planes
            )
            codes[has_dimension] = bits_by_layout @ (
                1 << np.arange(calibration.n_planes)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * calibration.n_layouts, codes.ravel()
        )

    return compute_cell_codes(embedding)


def _link_blocks(group: pa.Table, calibration: Calibration) -> pa.Table:
    """Find and verify candidate pairs between a group's two blocks, or within its single block."""
    vectors = _rescale_vectors(_to_matrix(group["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    projections = vectors @ calibration.lines(vectors.shape[1]) / norms[:, None]
    low = group["low"][0].as_py()
    high = group["high"][0].as_py()
    queries, targets = (
        np.flatnonzero(group["block"].to_numpy() == block) for block in (low, high)
    )

    collisions = _count_collisions(
        projections[queries], projections[targets], calibration.half_window
    )
    is_candidate = collisions >= calibration.min_collisions
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    left, right = queries[left], targets[right]
    # Keep a pair only in the first layout where it shares a cell, to avoid double-counting links.
    for codes in _to_matrix(group["earlier_cells"]).T:
        is_new = codes[left] != codes[right]
        left, right = left[is_new], right[is_new]
    is_similar = (
        _dot_products(vectors, left, right) / (norms[left] * norms[right])
        >= calibration.min_cosine
    )
    left, right = left[is_similar], right[is_similar]

    copies = group["copies"].to_numpy()
    n_rows = len(group)
    n_links = (
        np.bincount(left, copies[right], n_rows)
        + np.bincount(right, copies[left], n_rows)
    ).astype(np.int64)
    roots = merge_components(np.arange(n_rows), left, right)
    return pa.table(
        {"node": group["node"], "n_links": n_links, "root": group["node"].take(roots)}
    ).filter(n_links > 0)


def _count_collisions(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """For each (query, target) pair, count the projections where the target falls in the query's window."""
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    rank_dtype = np.min_scalar_type(len(targets))
    for centres, projection in zip(queries.T, targets.T, strict=True):
        order = np.argsort(projection)
        ranks = np.argsort(order).astype(rank_dtype)
        starts = np.searchsorted(
            projection[order], centres - half_window, "left"
        ).astype(rank_dtype)[:, None]
        ends = np.searchsorted(
            projection[order], centres + half_window, "right"
        ).astype(rank_dtype)[:, None]
        # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
        counts += (ranks - starts < ends - starts).view(np.uint8)
    return counts


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_batches = len(left) * vectors.shape[1] // _VALUES_PER_BATCH + 1
    batches = zip(
        np.array_split(left, n_batches), np.array_split(right, n_batches), strict=True
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
