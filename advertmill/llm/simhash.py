"""Near-duplicate detection using SimHash fingerprints and a self-join of their binary trie.

The distinct fingerprints are the leaves of a trie. The join traverses pairs of nodes, accumulating the Hamming
distance between their paths, and prunes a pair as soon as it exceeds the maximum distance. Spark expands the top of
the trie until every remaining pair covers few leaves, then individual tasks traverse those pairs down to the leaves.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
)

from advertmill.llm.arrays import SLICE_BYTES, merge_components, find_run_starts
from advertmill.llm.corpus import (
    id_from_row_key,
    filter_by_row_keys,
    row_key,
    encode_utf8,
)
from advertmill.operators.graphs import connected_components
from advertmill.operators.keyed import lookup
from advertmill.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
LEAVES_PER_TASK = 1 << 16

_BITS = 64
_STRIDE = 4
_PAIRS_PER_BATCH = 1 << 17
_WHOLE_WORDS = re.compile(rb"(?s).{1,%d}\S*" % SLICE_BYTES)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased. A text shorter than a shingle is hashed as one shingle; one without words yields 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    leaves_per_task: int = LEAVES_PER_TASK,
) -> DataFrame:
    """Cluster (doc_id, text) rows, returning doc_id, fingerprint, component_id and `component` (that id's row key).

    Fingerprints within Hamming distance `max_distance` are linked. component_id is the smallest id in the connected
    component, and is null only if all its ids are null. Texts without words share fingerprint 0 and so one cluster.
    Duplicate rows get the same result.
    """
    hashes = stage(
        docs.select(
            row_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    leaves = stage(hashes.groupBy("fingerprint").agg(F.min("key").alias("node")))
    clustered = lookup(
        leaves,
        connected_components(trie_self_join(leaves, max_distance, leaves_per_task)),
        "node",
    )
    components = clustered.select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    return lookup(hashes, components, "fingerprint").select(
        id_from_row_key("key").alias("doc_id"),
        "fingerprint",
        id_from_row_key("component").alias("component_id"),
        "component",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the row with the smallest id and all its columns."""
    return filter_by_row_keys(
        docs,
        stage(
            cluster_by_simhash(docs, shingle_words, max_distance)
            .select("component")
            .distinct()
        ),
    )


def trie_self_join(
    leaves: DataFrame, max_distance: int, leaves_per_task: int = LEAVES_PER_TASK
) -> DataFrame:
    """Return edges (a, b) connecting the nodes of all `leaves` (fingerprint, node) within `max_distance` of each other.

    Fingerprints must be distinct. Each task emits only a spanning forest of its matches, so a dense cluster produces
    at most one edge per leaf per task.
    """

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(fingerprints)
        pair = group["pair"][0].as_py()
        roots = np.arange(len(order))
        for left, right in _find_close_pairs(
            fingerprints[order], pair["depth"], pair["flips"] != 0, max_distance
        ):
            roots = merge_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(order)))
        return pa.table(
            {
                "a": group["node"].take(order[non_roots]),
                "b": group["node"].take(order[roots[non_roots]]),
            }
        )

    node_type = leaves.schema["node"].dataType.simpleString()
    pairs = _partition_trie(leaves, max_distance, leaves_per_task)
    return pairs.groupBy("pair").applyInArrow(
        build_spanning_forest, f"a {node_type}, b {node_type}"
    )


def _partition_trie(
    leaves: DataFrame, max_distance: int, leaves_per_task: int
) -> DataFrame:
    """Replicate each leaf to every node `pair` covering it that is within `max_distance` and fits in one task."""
    depth = max(
        _STRIDE, math.ceil(math.log2(4 * max(leaves.count(), 1) / leaves_per_task))
    )
    members = _descend(
        leaves.withColumn("pair", struct(lit(0).alias("flips"))), 0, depth, max_distance
    )
    finalized = []
    while depth < _BITS:
        oversized = stage(
            members.groupBy("pair")
            .count()
            .where(col("count") > leaves_per_task)
            .select("pair")
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup(members, oversized, "pair", "left_anti"))
        next_depth = min(depth + _STRIDE, _BITS)
        members = _descend(
            stage(lookup(members, oversized, "pair", "left_semi")),
            depth,
            next_depth,
            max_distance,
        )
        depth = next_depth
    return reduce(DataFrame.unionByName, finalized, members)


def _descend(
    members: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Expand node pairs to `next_depth`. A pair is keyed by its smaller path and the XOR of its two paths."""
    bits = [1 << (_BITS - 1 - level) for level in range(depth, next_depth)]
    flip_masks = [
        _to_signed_int64(sum(subset))
        for n in range(max_distance + 1)
        for subset in combinations(bits, n)
    ]
    flips = col("pair.flips").bitwiseOR(col("choice"))
    path = col("fingerprint").bitwiseAND(lit(-1 << (_BITS - next_depth)).cast("long"))
    pair = struct(
        least(path, path.bitwiseXOR(flips)).alias("path"),
        flips.alias("flips"),
        lit(next_depth).alias("depth"),
    )
    return (
        members.withColumn("choice", explode(lit(flip_masks).cast("array<long>")))
        .where(bit_count(flips) <= max_distance)
        .withColumn("pair", pair)
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _find_close_pairs(
    leaves: np.ndarray, depth: int, has_distinct_nodes: bool, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within `max_distance` among the sorted leaves under one node pair at `depth`."""
    first_prefix, last_prefix = (
        int(leaf) >> (_BITS - depth) for leaf in leaves[[0, -1]]
    )
    if has_distinct_nodes and first_prefix == last_prefix:
        return
    levels = [_get_child_indices(leaves, level) for level in range(depth, _BITS)]
    stack = [
        (
            0,
            np.array([0]),
            np.array([int(has_distinct_nodes)]),
            np.int8([(first_prefix ^ last_prefix).bit_count()]),
        )
    ]
    while stack:
        level, left, right, distances = stack.pop()
        if level == len(levels):
            yield left, right
            continue
        left = levels[level][left][:, [0, 0, 1, 1]]
        right = levels[level][right][:, [0, 1, 0, 1]]
        distances = distances[:, None] + np.int8([0, 1, 1, 0])
        is_candidate = (left >= 0) & (left <= right) & (distances <= max_distance)
        candidates = left[is_candidate], right[is_candidate], distances[is_candidate]
        for start in range(0, len(candidates[0]), _PAIRS_PER_BATCH):
            stack.append(
                (
                    level + 1,
                    *(
                        column[start : start + _PAIRS_PER_BATCH]
                        for column in candidates
                    ),
                )
            )


def _get_child_indices(leaves: np.ndarray, level: int) -> np.ndarray:
    """Return the child indices for bit 0 and bit 1 of each node at `level`, with -1 for a missing child."""
    paths = leaves >> np.uint64(_BITS - 1 - level)
    paths = paths[find_run_starts(paths)]
    parents = np.cumsum(np.diff(paths >> 1, prepend=paths[:1] >> 1) != 0)
    children = np.full((parents[-1] + 1, 2), -1, np.int32)
    children[parents, paths & 1] = np.arange(len(paths))
    return children


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for chunk in _WHOLE_WORDS.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    if words and not n_shingles:
        return _to_signed_int64(xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED))
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
