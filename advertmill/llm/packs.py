"""Corpus-wide aggregation over keys whose cardinality is too high for one row per key, such as all n-grams.

Documents are stored in *packs* of a few megabytes. Each pack pre-aggregates its records by key and sends them, as
arrays, to range-partitioned shards. Each shard reduces all records for its keys and returns the results to the
requesting packs. When there are too many shards to address directly, intermediate relays first combine the records of
many packs, so messages stay large and no task receives a hot key more than about a thousand times.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from advertmill.llm.arrays import find_run_starts, sliced
from advertmill.sources.workspace import stage, stage_in_buckets

PACK_BYTES = 3 << 20
SHARD_BYTES = 8 << 20
FAN_OUT = 1024

_REQUEST_SCHEMA = "pack long, shard long, values binary"
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, figures array<long>"


@dataclass(frozen=True)
class KeyQuery:
    """A per-key aggregation across all packs. Keys, values and results are unsigned 64-bit integers.

    - `ask(pack, rows)` returns a pack's distinct, uniformly distributed keys in ascending order, then its value arrays.
    - `reducers` combine two records with the same key, using one reducer per value array.
    - `answer(*values)` maps a shard's reduced value arrays to as many result arrays, plus metrics for `sum_metrics`.
    """

    ask: Callable[[int, pa.RecordBatch], Sequence[np.ndarray]]
    reducers: Sequence[np.ufunc]
    answer: Callable[..., tuple[Sequence[np.ndarray], Sequence[int]]]


def pack(
    docs: DataFrame,
    prepare: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, int]],
    *,
    bucketed: bool = False,
) -> DataFrame:
    """Stage documents as packs, each with a unique `pack` id and the `rows` and estimated `n_keys` from `prepare`.

    If `bucketed` is set, `map_packs` reads the packs in place and shuffles only the messages.
    """

    def serialize_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, n_keys in map(prepare, sliced(batches, PACK_BYTES)):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write(rows)
            yield pa.record_batch(
                {"rows": [sink.getvalue().to_pybytes()], "n_keys": [n_keys]}
            )

    packs = docs.mapInArrow(serialize_packs, "rows binary, n_keys long").withColumn(
        "pack", monotonically_increasing_id()
    )
    return stage_in_buckets(packs, "pack") if bucketed else stage(packs)


def exchange(packs: DataFrame, query: KeyQuery, fan_out: int = FAN_OUT) -> DataFrame:
    """Run a query across all packs and stage the response messages."""
    n_bytes = (
        packs.agg(zeroifnull(F.sum("n_keys"))).first()[0]
        * 8
        * (1 + len(query.reducers))
    )
    n_partitions = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(math.ceil(n_bytes / SHARD_BYTES), min(n_partitions, fan_out))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack_id, rows in zip(
                batch["pack"].to_pylist(), batch["rows"], strict=True
            ):
                records = _stack_columns(query.ask(pack_id, _deserialize_batch(rows)))
                yield from _route_to_shards(
                    pack_id, records, min(n_shards, fan_out)
                ).to_batches()

    requests = packs.select("pack", "rows").mapInArrow(build_requests, _REQUEST_SCHEMA)
    return stage(
        _resolve_requests(requests, query, min(n_shards, fan_out), n_shards, fan_out)
    )


def sum_metrics(messages: DataFrame, n_metrics: int) -> tuple[int, ...]:
    """Sum the metrics of an exchange (the `figures` column) across its shards."""
    return tuple(
        messages.agg(
            *(zeroifnull(F.sum(get("figures", i))) for i in range(n_metrics))
        ).first()
    )


def read_responses(messages: pa.Table, n_columns: int) -> np.ndarray:
    """Return a pack's query results in key order."""
    return _deserialize_messages(messages.sort_by("shard"), n_columns)[0]


def map_packs(
    packs: DataFrame,
    messages: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func(pack, rows, messages)` for every pack, with the messages addressed to it."""

    def process_pack(pack_table: pa.Table, pack_messages: pa.Table) -> pa.Table:
        return func(
            pack_table["pack"][0].as_py(),
            _deserialize_batch(pack_table["rows"][0]),
            pack_messages,
        )

    return (
        packs.groupBy("pack")
        .cogroup(messages.groupBy("pack"))
        .applyInArrow(process_pack, schema)
    )


def _resolve_requests(
    requests: DataFrame, query: KeyQuery, n_ranges: int, n_shards: int, fan_out: int
) -> DataFrame:
    """Resolve requests partitioned into `n_ranges` key ranges. The next hop treats each relay as a pack."""

    def resolve_shard(messages: pa.Table) -> pa.Table:
        reduced, key_indices = _reduce_by_key(messages, query)
        results, metrics = query.answer(*reduced[1:])
        return _build_responses(
            messages, _stack_columns(results), key_indices, [list(map(int, metrics))]
        )

    def relay_requests(messages: pa.Table) -> pa.Table:
        return _route_to_shards(
            messages["relay"][0].as_py(),
            _reduce_by_key(messages, query)[0],
            n_next_ranges,
        )

    def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        results = read_responses(responses, len(query.reducers))
        metrics = responses["figures"].drop_null().to_pylist()
        return _build_responses(
            messages, results, _reduce_by_key(messages, query)[1], metrics
        )

    if n_ranges == n_shards:
        return requests.groupBy("shard").applyInArrow(resolve_shard, _RESPONSE_SCHEMA)
    n_next_ranges = min(n_ranges * fan_out, n_shards)
    n_relays = math.ceil(n_shards / n_ranges)
    staged_requests = stage(
        requests.withColumn(
            "relay", col("shard") * n_relays + pmod(xxhash64("pack"), lit(n_relays))
        )
    )
    relayed_requests = staged_requests.groupBy("relay").applyInArrow(
        relay_requests, _REQUEST_SCHEMA
    )
    responses = stage(
        _resolve_requests(relayed_requests, query, n_next_ranges, n_shards, fan_out)
    )
    return (
        staged_requests.groupBy("relay")
        .cogroup(responses.groupBy("pack"))
        .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )


def _route_to_shards(sender_id: int, records: np.ndarray, n_ranges: int) -> pa.Table:
    shards = (((records[0] >> 32) * n_ranges) >> 32).astype(np.int64)
    starts = find_run_starts(shards)
    parts = np.hsplit(records, starts)[1:]
    return pa.table(
        {
            "pack": np.full(len(parts), sender_id),
            "shard": shards[starts],
            "values": _write(parts),
        }
    )


def _reduce_by_key(
    messages: pa.Table, query: KeyQuery
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return one reduced record per key, sorted by key, and each message's indices into those records."""
    (keys, *values), ends = _deserialize_messages(messages, 1 + len(query.reducers))
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    key_indices = np.empty_like(order)
    key_indices[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    reduced = (
        reducer.reduceat(column[order], starts)
        for reducer, column in zip(query.reducers, values, strict=True)
    )
    return _stack_columns([keys[order[starts]], *reduced]), np.split(
        key_indices, ends[:-1]
    )


def _build_responses(
    messages: pa.Table,
    results: np.ndarray,
    key_indices: list[np.ndarray],
    figures: list[list[int]],
) -> pa.Table:
    metrics = pa.array(
        [np.sum(figures, axis=0) if figures else None]
        + [None] * (len(key_indices) - 1),
        pa.list_(pa.int64()),
    )
    values = _write(results[:, indices] for indices in key_indices)
    return pa.table(
        {
            "pack": messages["pack"],
            "shard": messages["shard"],
            "values": values,
            "figures": metrics,
        }
    )


def _stack_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(columns, dtype=np.uint64, casting="unsafe")


def _write(parts: Iterable[np.ndarray]) -> pa.Array:
    """Byte-shuffle and compress each matrix. Grouping bytes by significance helps because high bytes rarely vary."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(part.ravel().view(np.uint8).reshape(-1, 8).T.tobytes())
            for part in parts
        ],
        pa.binary(),
    )


def _deserialize_messages(
    messages: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the message matrices concatenated horizontally, and the end offset of each."""
    buffers = map(
        zstandard.ZstdDecompressor().decompress, messages["values"].to_pylist()
    )
    arrays = (
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.copy().view(np.uint64)
        for buffer in buffers
    )
    parts = [array.reshape(n_columns, -1) for array in arrays]
    return np.hstack([np.empty((n_columns, 0), np.uint64), *parts]), np.cumsum(
        [part.shape[1] for part in parts]
    )


def _deserialize_batch(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
