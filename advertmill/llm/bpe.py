"""Byte-level BPE encoding and decoding, using overlapping chunks to encode long texts.

Long texts are split into overlapping chunks, which are pre-tokenized in parallel. A chunk may start in the middle
of a pre-token, but once it shares a boundary with the preceding text, all of its later boundaries are correct.
Chunks are merged at such a boundary, and the pre-tokens (pieces) are then encoded individually. Texts that fit in
a single chunk need no merging and are never shuffled.
"""

import base64
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    zeroifnull,
)

from advertmill.llm.arrays import find_run_starts, sliced, find_true_runs
from advertmill.llm.corpus import sanitize_text
from advertmill.sources.workspace import stage

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_MATCH_ALL_PATTERN = r"[\s\S]+"
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64
# A chunk boundary can truncate the last piece and split a contraction into two pieces.
_UNSTABLE_BOUNDARY_PIECES = 2


@dataclass(frozen=True)
class Vocabulary:
    """BPE ranks keyed by token bytes, and a split pattern that must match every character and use no lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a `.tiktoken` file. The ranks are serialized with the tasks, so executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenize each (doc_id, text) row, returning doc_id and token `ids`. The result is independent of chunking.

    Special tokens are treated as ordinary text, and null text yields an empty array. Duplicate rows and rows with a
    null id are encoded like any other. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    splitter = _Splitter(vocabulary.pattern, _find_unsupported_char_ranges())

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _PieceEncoder(vocabulary)
        for batch in sliced(batches):
            yield encoder.rows(
                batch["doc_id"], map(splitter.pieces, batch["text"].to_pylist())
            )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            chunks = [
                [
                    text[start : start + chunk_chars + overlap_chars]
                    for start in range(0, len(text), chunk_chars)
                ]
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "chunks": chunks})

    def pre_tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            lengths = [
                list(map(len, splitter.pieces(text)))
                for text in batch["text"].to_pylist()
            ]
            yield batch.append_column(
                "lengths", pa.array(lengths, pa.list_(pa.int32()))
            )

    def encode_long_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _PieceEncoder(vocabulary)
        for chunks in _group_by_document(batches):
            yield encoder.rows(
                chunks["doc_id"].chunk(0)[:1],
                [_merge_chunks(chunks, chunk_chars, splitter)],
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    is_long = zeroifnull(octet_length("text")) > chunk_chars
    short_df, long_df = (
        texts_df.where(cond).withColumn("text", sanitize_text())
        for cond in (~is_long, is_long)
    )
    # doc_id may not be unique, so each long text gets a surrogate key. Staging keeps it stable for later steps.
    chunk_arrays_df = long_df.mapInArrow(
        split_into_chunks, "doc_id long, chunks array<string>"
    )
    keyed_df = chunk_arrays_df.withColumn("serial", monotonically_increasing_id())
    chunks_df = stage(
        keyed_df.select("doc_id", "serial", posexplode("chunks").alias("place", "text"))
    )
    pre_tokenized_df = chunks_df.repartition("serial", "place").mapInArrow(
        pre_tokenize,
        "doc_id long, serial long, place int, text string, lengths array<int>",
    )
    encoded_long_df = (
        pre_tokenized_df.repartition("serial")
        .sortWithinPartitions("serial", "place")
        .mapInArrow(encode_long_docs, _ENCODED_SCHEMA)
    )
    return short_df.mapInArrow(encode_short_docs, _ENCODED_SCHEMA).union(
        encoded_long_df
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated raw bytes. Null ids yield null, and an out-of-range id raises an error."""
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)], pa.binary()
    )

    @arrow_udf("binary")
    def concatenate(batch: pa.Array) -> pa.Array:
        token_lists = pa.ListArray.from_arrays(
            batch.offsets.to_numpy(), tokens.take(batch.values), mask=batch.is_null()
        )
        return pc.binary_join(token_lists, b"")

    return concatenate(ids)


def _build_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@cache
def _find_unsupported_char_ranges() -> str:
    """Return regex ranges for the recently added Unicode letters and digits that tiktoken treats as symbols."""
    alnum_pattern = r"[\p{L}\p{N}]"
    alnum_chars = regex.findall(
        alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    probe = _build_encoding(
        Vocabulary({bytes([byte]): byte for byte in range(256)}, alnum_pattern)
    )
    is_unsupported = np.zeros(sys.maxunicode + 1, bool)
    is_unsupported[list(map(ord, alnum_chars))] = True
    is_unsupported[
        list(map(ord, probe.decode(probe.encode_ordinary("".join(alnum_chars)))))
    ] = False
    return "".join(
        f"{chr(start)}-{chr(end - 1)}"
        for start, end in zip(*find_true_runs(is_unsupported), strict=True)
    )


class _Splitter:
    """Pre-tokenizer matching tiktoken's letter and digit classes. The slower pattern for this is rarely needed."""

    def __init__(self, pattern: str, unsupported_ranges: str):
        unsupported_ranges = unsupported_ranges or chr(sys.maxunicode)
        self.has_newer = regex.compile(
            f"[{unsupported_ranges[0]}-{chr(sys.maxunicode)}](?<=[{unsupported_ranges}])"
        )
        self.usual = regex.compile(pattern)
        self.careful = regex.compile(
            regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{unsupported_ranges}]]", pattern),
            regex.V1,
        )

    def pattern_for(self, text: str) -> "regex.Pattern":
        return (
            self.careful
            if not text.isascii() and self.has_newer.search(text)
            else self.usual
        )

    def pieces(self, text: str) -> list[str]:
        return self.pattern_for(text).findall(text)


class _PieceEncoder(dict):
    """Encoder that maps each piece to its token ids as packed int32 bytes, caching recent pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = _build_encoding(Vocabulary(vocabulary.ranks, _MATCH_ALL_PATTERN))

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merges.encode_ordinary(piece), np.int32).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def rows(
        self, doc_ids: pa.Array, documents: Iterable[Iterable[str]]
    ) -> pa.RecordBatch:
        encoded = [b"".join(map(self.__getitem__, pieces)) for pieces in documents]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )
        return pa.record_batch({"doc_id": doc_ids, "ids": ids})


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table of chunks per document. The batches must be sorted by `serial`."""
    buffer = []
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch["serial"].to_numpy()), len(batch)]
        ):
            if buffer and buffer[0]["serial"][0] != batch["serial"][start]:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_chunks(
    chunks: pa.Table, chunk_chars: int, splitter: _Splitter
) -> Iterator[str]:
    """Yield a document's pieces. If an overlap has no shared boundary, pre-tokenize sequentially until one is found."""
    text = "".join(chunk[:chunk_chars] for chunk in chunks["text"].to_pylist())
    pattern, position = splitter.pattern_for(text), 0
    for chunk_index, lengths in enumerate(chunks["lengths"]):
        stable_lengths = lengths.values.to_numpy()[:-_UNSTABLE_BOUNDARY_PIECES].tolist()
        for start, end in pairwise(
            accumulate(stable_lengths, initial=chunk_index * chunk_chars)
        ):
            while position < start:
                yield (piece := pattern.match(text, position)[0])
                position += len(piece)
            if position == start:
                yield text[start:end]
                position = end
    yield from pattern.findall(text, position)
