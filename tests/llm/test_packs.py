from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from advertmill.llm import packs
from advertmill.llm.arrays import mix_hash64
from advertmill.llm.packs import (
    KeyQuery,
    exchange,
    pack,
    read_responses,
    sum_metrics,
    map_packs,
)
from tests.llm.corpora import documents


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["direct", "through two relays"])
def test_exchange_returns_global_count_and_min_id_per_key(spark, monkeypatch, fan_out):
    monkeypatch.setattr(packs, "SHARD_BYTES", 700)
    numbers = [0 if doc_id % 3 == 1 else doc_id % 190 for doc_id in range(600)]
    rows = [(doc_id, number, "") for doc_id, number in enumerate(numbers)]
    docs = (
        documents(spark, rows, "doc_id long, number long, text string")
        .repartition(7)
        .sortWithinPartitions("doc_id")
    )

    def build_requests(_, batch):
        keys, first_indices, counts = np.unique(
            mix_hash64(batch["number"].to_numpy()),
            return_index=True,
            return_counts=True,
        )
        return keys, counts, batch["doc_id"].to_numpy()[first_indices]

    def join_responses(_, batch, messages):
        counts, first_ids = read_responses(messages, 2).astype(np.int64)
        key_indices = np.unique(
            mix_hash64(batch["number"].to_numpy()), return_inverse=True
        )[1]
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n": counts[key_indices],
                "first_id": first_ids[key_indices],
            }
        )

    packed = pack(docs, lambda batch: (batch, len(batch)))
    key_query = KeyQuery(
        build_requests,
        [np.add, np.minimum],
        lambda *values: (values, [len(values[0]), values[0].sum()]),
    )
    messages = exchange(packed, key_query, fan_out)
    actual_df = map_packs(
        packed, messages, join_responses, "doc_id long, n long, first_id long"
    )
    counts = Counter(numbers)
    assert sum_metrics(messages, 2) == (len(counts), len(numbers))
    assert sorted(map(tuple, actual_df.collect())) == [
        (doc_id, counts[key], numbers.index(key)) for doc_id, key in enumerate(numbers)
    ]
