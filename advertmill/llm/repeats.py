"""Exact substring deduplication across a corpus, using run-length suffix indexes.

A *window* is a substring of `min_bytes` bytes within a document, and it is a duplicate if it also occurs earlier. The
corpus is too large for a single index, so windows are partitioned such that identical ones are always compared:

1. A window's *anchor* (its minimizer) is its short substring with the smallest hash, so identical windows have the
   same anchor. Anchors are counted across the corpus, and a window with a unique anchor cannot be a duplicate.
2. The remaining windows are sharded by the location of their anchor's first occurrence. This keeps adjacent windows
   together as passages, and co-locates each passage with all its copies.
3. Each shard builds a `RunIndex` of its passages, streams their matching statistics, and marks the long matches.

An anchor that is too frequent for one shard is salted across several. Each of those shards emits one candidate per
distinct salted window, and a final aggregation selects the global first occurrence.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from advertmill.llm.arrays import (
    ranges_to_mask,
    find_run_starts,
    mix_hash64,
    find_true_runs,
)
from advertmill.llm.corpus import MAX_ID, encode_utf8
from advertmill.llm.packs import (
    KeyQuery,
    exchange,
    pack,
    read_responses,
    sum_metrics,
    map_packs,
)
from advertmill.llm.run_index import LANE, RunIndex
from advertmill.sources.workspace import stage

MIN_BYTES = 100
COPIES_PER_SHARD = 4096

_WINDOWS_PER_BATCH = 1 << 15
_PASSAGE_WINDOWS = 480
_SHARD_BITS = 18


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    copies_per_shard: int = COPIES_PER_SHARD,
) -> DataFrame:
    """Return doc_id, n_bytes, the removed byte `spans` (start, end) and the `kept` bytes for each (doc_id, text) row.

    A byte is removed if it is part of a `min_bytes` substring that also occurs in a document with a smaller id, or
    earlier in the same document. Duplicates are detected on the original input, and spans are maximal. A span
    boundary may split a UTF-8 character. Null ids sort last, and ties between rows with the same id are broken
    arbitrarily.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    windows_per_anchor = max((min_bytes - _anchor_bytes(min_bytes)) // 2, 1)
    texts = docs.select(col("doc_id").cast("long"), encode_utf8().alias("text"))
    packs = pack(texts, lambda rows: (rows, rows.nbytes // windows_per_anchor))
    anchor_stats = exchange(
        packs,
        KeyQuery(
            partial(_count_anchors, min_bytes),
            [np.add, np.minimum],
            _report_shared_anchors,
        ),
    )

    (n_shared,) = sum_metrics(anchor_stats, 1)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        math.ceil(n_shared * windows_per_anchor / 2**_SHARD_BITS), n_partitions
    )
    passages = map_packs(
        packs,
        anchor_stats,
        partial(_extract_shared_passages, min_bytes, copies_per_shard, n_shards),
        "shard long, rank long, pack long, start long, salted boolean, bytes binary",
    )
    marked_windows = stage(
        passages.groupBy("shard").applyInArrow(
            lambda shard: _mark_duplicate_windows(min_bytes, shard),
            "rank long, pack long, start long, end long, window binary",
        )
    )

    is_candidate = col("window").isNotNull()
    first_occurrences = (
        marked_windows.where(is_candidate)
        .groupBy("window")
        .agg(F.min(struct("rank", "pack", "start")).alias("first"))
    )
    decisions = marked_windows.where(~is_candidate).select("pack", "start", "end")
    decisions = decisions.unionByName(
        first_occurrences.select("first.pack", "first.start"), allowMissingColumns=True
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_packs(packs, decisions, partial(_remove_marked_spans, min_bytes), schema)


def _anchor_bytes(min_bytes: int) -> int:
    return 1 << (max(min_bytes // 3, 1).bit_length() - 1)


def _concat_texts(rows: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    """Return a pack's concatenated texts and their boundary offsets. Positions in a pack index into this buffer."""
    texts = rows["text"].to_pylist()
    return b"".join(texts), np.cumsum([0, *map(len, texts)])


def _find_anchor_runs(
    text: bytes, doc_offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start and end of each run of windows that share the same anchor occurrence."""
    anchor_bytes = _anchor_bytes(min_bytes)
    byte_hashes = mix_hash64(np.arange(1, 257)) | 1
    n_candidates = min_bytes - anchor_bytes + 1
    runs = [(np.uint64([]), np.int64([]), np.int64([]), np.int64([]))]
    for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_BATCH):
        hashes = byte_hashes.take(
            np.frombuffer(
                text[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1], np.uint8
            )
        )
        for power in range(anchor_bytes.bit_length() - 1):
            hashes = hashes[: -(1 << power)] * byte_hashes[power] + hashes[1 << power :]
        # Store the position in the low 32 bits so that the sliding minimum also gives the argmin.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = find_run_starts(minima)
        anchors = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
        runs.append(
            (
                hashes[anchors],
                anchors + offset,
                starts + offset,
                np.append(starts[1:], len(minima)) + offset,
            )
        )
    keys, anchors, starts, ends = map(np.concatenate, zip(*runs, strict=True))
    next_docs = np.searchsorted(doc_offsets, anchors, "right")
    starts = np.maximum(starts, doc_offsets[next_docs - 1])
    ends = np.minimum(ends, doc_offsets[next_docs] - min_bytes + 1)
    is_nonempty = starts < ends
    # Rehash to avoid skew: anchors are selected for their low hashes, which would all map to the first shard.
    return mix_hash64(keys[is_nonempty]), starts[is_nonempty], ends[is_nonempty]


def _locality_keys(pack_id: int, positions: np.ndarray) -> np.ndarray:
    """Return keys that preserve locality within a pack. They are only used to route passages and need not be unique."""
    return mix_hash64(np.array([pack_id])) << 32 | positions.astype(np.uint64)


def _count_anchors(
    min_bytes: int, pack_id: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    keys, starts, _ = _find_anchor_runs(*_concat_texts(rows), min_bytes)
    keys, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    return keys, counts, _locality_keys(pack_id, starts[first_indices])


def _report_shared_anchors(
    counts: np.ndarray, first_places: np.ndarray
) -> tuple[list[np.ndarray], list[int]]:
    is_shared = counts > 1
    return [counts, first_places * is_shared], [counts[is_shared].sum()]


def _extract_shared_passages(
    min_bytes: int,
    copies_per_shard: int,
    n_shards: int,
    pack_id: int,
    rows: pa.RecordBatch,
    messages: pa.Table,
) -> pa.Table:
    """Merge the pack's windows with non-unique anchors into passages, and assign each passage to a shard."""
    text, doc_offsets = _concat_texts(rows)
    keys, starts, ends = _find_anchor_runs(text, doc_offsets, min_bytes)
    anchor_stats = read_responses(messages, 2)[
        :, np.unique(keys, return_inverse=True)[1]
    ]
    is_shared = anchor_stats[0] > 1
    (counts, first_locations), starts, ends = (
        anchor_stats[:, is_shared],
        starts[is_shared],
        ends[is_shared],
    )

    # Passages with more copies are split into shorter chunks to limit the load on each shard.
    count_bits = np.frexp(counts - 1)[1].astype(np.int64)
    chunk_bits = np.maximum(_SHARD_BITS - count_bits, 0).astype(np.uint64)
    n_salts = np.maximum((1 << count_bits) // copies_per_shard, 1).astype(np.uint64)
    salts = mix_hash64(_locality_keys(pack_id, starts // _PASSAGE_WINDOWS)) % n_salts
    shard_keys = mix_hash64(first_locations >> chunk_bits) + (salts << 8) + chunk_bits
    shards = (mix_hash64(shard_keys) % n_shards).astype(np.int64)
    salted = n_salts > 1

    n_gaps = np.cumsum(starts != np.roll(ends, 1))
    group_starts = find_run_starts(shards, salted, n_gaps, starts // _PASSAGE_WINDOWS)
    starts, ends = (
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts) + min_bytes - 1,
    )
    return pa.table(
        {
            "shard": shards[group_starts],
            "rank": rows["doc_id"]
            .fill_null(MAX_ID)
            .take(np.searchsorted(doc_offsets, starts, "right") - 1),
            "pack": np.full(len(group_starts), pack_id),
            "start": starts,
            "salted": salted[group_starts],
            "bytes": pa.array(
                [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                pa.binary(),
            ),
        }
    )


def _mark_duplicate_windows(min_bytes: int, passages: pa.Table) -> pa.Table:
    """Return a shard's runs of duplicate or salted windows, then the local first occurrence of each salted `window`."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("rank", "pack", "start")]
    )
    # Terminate each passage with an invalid UTF-8 byte and its index, so matches cannot cross passage boundaries.
    parts = [
        part + b"\xff" + i.to_bytes(3)
        for i, part in enumerate(passages["bytes"].to_pylist())
    ]
    offsets = np.cumsum([0, *map(len, parts)])
    text = b"".join(parts) + bytes(-offsets[-1] % LANE)
    starts = offsets[:-1]
    ends = offsets[1:] - 4 - min_bytes + 1
    salted = passages["salted"].to_numpy()
    is_window = ranges_to_mask(len(text), starts, ends)
    is_salted = ranges_to_mask(len(text), starts[salted], ends[salted])

    is_duplicate = _find_duplicate_windows(
        np.frombuffer(text, np.uint8), is_window, min_bytes
    )
    run_starts, run_ends = find_true_runs(is_duplicate | is_salted)
    candidates = np.flatnonzero(is_salted & ~is_duplicate)
    windows = [None] * len(run_starts) + [
        text[start : start + min_bytes] for start in candidates.tolist()
    ]
    range_starts = np.append(run_starts, candidates)
    range_ends = np.append(run_ends, candidates + 1)
    passage_indices = np.searchsorted(offsets, range_starts, "right") - 1
    shifts = (passages["start"].to_numpy() - starts)[passage_indices]
    id_columns = {
        name: passages[name].take(passage_indices) for name in ("rank", "pack")
    }
    range_columns = {"start": range_starts + shifts, "end": range_ends + shifts}
    return pa.table(
        {**id_columns, **range_columns, "window": pa.array(windows, pa.binary())}
    )


def _find_duplicate_windows(
    text: np.ndarray, is_window: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of duplicate windows. Long matches link identical windows, and all but the first are flagged."""
    pointers, lengths = RunIndex.of(text, min_bytes).matching_statistics()
    positions = np.arange(len(text), dtype=np.int32)
    parents = np.where(lengths >= min_bytes, pointers, positions)
    while ((grandparents := parents.take(parents)) != parents).any():
        parents = grandparents
    first_positions = np.full_like(positions, len(text))
    np.minimum.at(first_positions, parents[is_window], positions[is_window])
    return is_window & (first_positions.take(parents) < positions)


def _remove_marked_spans(
    min_bytes: int, _pack: int, rows: pa.RecordBatch, verdicts: pa.Table
) -> pa.Table:
    """Remove the window runs in `verdicts`. A null end marks a salted window's first occurrence, which is exempt."""
    text, doc_offsets = _concat_texts(rows)
    runs = verdicts.drop_null()
    first_occurrences = verdicts.filter(verdicts["end"].is_null())
    is_duplicate = ranges_to_mask(
        len(text), runs["start"].to_numpy(), runs["end"].to_numpy()
    )
    is_duplicate[first_occurrences["start"].to_numpy()] = False
    starts, ends = find_true_runs(is_duplicate)
    ends = ends + min_bytes - 1

    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    group_starts = find_run_starts(doc_indices, np.cumsum(starts > np.roll(ends, 1)))
    doc_indices = doc_indices[group_starts]
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(doc_offsets)))
    deduped_text = np.frombuffer(text, np.uint8)[
        ~ranges_to_mask(len(text), starts, ends)
    ].tobytes()
    deduped_offsets = doc_offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(doc_offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": [
                deduped_text[start:end]
                for start, end in zip(deduped_offsets[:-1], deduped_offsets[1:])
            ],
        }
    )
