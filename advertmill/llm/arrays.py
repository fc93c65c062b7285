"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Array code needs a multiple of its text in memory, so a task works on this much text at a time.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 16


def slice_by_bytes(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices that hold at most `most_bytes` of text besides their last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = find_run_starts((np.cumsum(sizes) - sizes) // most_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def sliced(
    batches: Iterable[pa.RecordBatch], most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their column `text`."""
    return (
        batch[cut]
        for batch in batches
        for cut in slice_by_bytes(batch["text"], most_bytes)
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, with a line break before and after each, and where each text starts."""
    joined = "\n".join(["", *texts, ""])
    spans = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(spans) - spans + 1,
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for values in columns:
        begins[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the exclusive end of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The inverse of `true_runs`, for ranges that are not empty and do not overlap."""
    steps = np.zeros(size + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one."""
    # The shifts and multipliers are those of the SplitMix64 generator.
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Join the groups of linked items. `roots` names the first item of each item's group, and so does the result."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((onward := roots[roots]) != roots).any():
            roots = onward
    return roots
