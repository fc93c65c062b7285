"""Mix data sources to target weights using Sainte-Laguë apportionment.

Each source's documents are shuffled with a seed and concatenated, once per allowed epoch, and the resulting stream is
split into blocks with a fixed word count. A source with target t has the quotients t/1, t/3, t/5 and so on, and the
blocks of the mix are allocated to the highest quotients across all sources. Each shard takes a contiguous range of
that ranking, so it has a whole number of blocks from every source, in the target proportions. The seed only determines
which blocks fill these quotas.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from advertmill.llm.corpus import (
    SPACE,
    WORD,
    deduplicate_rows,
    id_from_row_key,
    row_key,
)
from advertmill.operators.keyed import lookup
from advertmill.operators.ordered import OrderedGroups, add_row_numbers, sum_before
from advertmill.sources.workspace import stage

MAX_EPOCHS = 3
BLOCK_WORDS = 512
BLOCKS_PER_SHARD = 4096

# The block size is reduced if the average source would otherwise get fewer blocks than this.
_BLOCKS_PER_SOURCE = 1000
_SLOTS_PER_ROW = 1 << 14


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    - `documents`: doc_id, source, size, source_size, target and `taken` (words sampled), for every input row.
    - `quotas`: shard, source and n_blocks.
    - `spans`: the contents of each block: shard, `place` (position in the mix), doc_id, epoch, first_word and n_words.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to sources sorted by code point, nulls last."""
    sources = stage(docs.select(isnull("source").alias("is_null"), "source").distinct())
    weight = get(
        lit([float(value) for value in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return add_row_numbers(sources, ["is_null", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, text, source) by `weights` (source, weight), sized to `share` of the total words.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the other sources
    by weight. Every source ends up within half a block of its target. A null source is treated like any other.
    Sources without a weight and texts without words contribute nothing. Duplicate rows count as separate documents,
    and ties between quotients are broken by source.
    """
    source_key = struct("source").alias("origin")
    word_count = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    doc_sizes = stage(
        docs.select(row_key().alias("key"), source_key, word_count.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted_sources = lookup(
        source_sizes, weights.select(source_key, col("weight").cast("double")), "origin"
    )
    sources = stage(
        weighted_sources.fillna({"weight": 0.0}).withColumn(
            "cap", col("source_size") * max_epochs
        )
    )

    n_sources, n_words = sources.agg(
        count("*"), zeroifnull(F.sum("source_size"))
    ).first()
    budget = share * n_words
    block_words = max(
        min(block_words, int(budget / max(n_sources, 1) / _BLOCKS_PER_SOURCE)), 1
    )
    sources = sources.withColumn("target", _capped_target(sources, budget))
    slots = _apportion_blocks(sources, block_words).withColumn(
        "shard", _integer_divide(col("place"), blocks_per_shard)
    )
    blocks = slots.select(
        "origin", _select_block(block_words, seed).alias("block"), "shard", "place"
    )

    shuffled = OrderedGroups.of(
        doc_sizes.withColumn("draw", xxhash64(lit(seed), "key")),
        "origin",
        ["draw", "key"],
    )
    doc_offsets = stage(
        lookup(shuffled.scan(offset=sum_before(col("size"))).rows, sources, "origin")
    )
    # Force a sort-merge join: Spark would estimate the size of `blocks` from its few pre-explode rows and broadcast it.
    spans = stage(
        _split_into_blocks(doc_offsets, block_words, max_epochs).join(
            blocks.hint("merge"), ["origin", "block"]
        )
    )
    sampled_counts = spans.groupBy("origin", "offset", "size").agg(
        F.sum("n_words").alias("taken")
    )
    documents = lookup(
        doc_offsets, sampled_counts, ["origin", "offset", "size"]
    ).fillna({"taken": 0})
    return MixPlan(
        documents.select(
            id_from_row_key("key").alias("doc_id"),
            "origin.source",
            "size",
            "source_size",
            "target",
            "taken",
        ),
        slots.groupBy("shard", "origin.source").agg(count("*").alias("n_blocks")),
        spans.withColumn("doc_id", id_from_row_key("key")),
        block_words,
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply a mix plan, returning each row of `docs` with all its columns once per epoch in which it is sampled.

    A source's blocks are contiguous, so only the few documents at the range boundaries are partially sampled. Their
    text is trimmed to the sampled words, and the n_chars column, if present, is updated to match.
    """
    parts = sort_array(collect_list(struct("first_word", "n_words")))
    doc_epochs = plan.spans.groupBy("key", "origin", "offset", "size", "epoch").agg(
        when(F.sum("n_words") < col("size"), parts).alias("parts")
    )
    sampled_keys = doc_epochs.select(
        "key.*", xxhash64("origin.source").alias("source"), "parts"
    )
    sampled_df = deduplicate_rows(docs, xxhash64("source").alias("source")).join(
        sampled_keys, ["id", "hash", "source"]
    )

    is_partial = col("parts").isNotNull()
    words = when(is_partial, regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0))
    word_slices = transform(
        "parts", lambda part: F.slice("words", part["first_word"] + 1, part["n_words"])
    )
    trimmed_df = sampled_df.withColumn("words", words).withColumn(
        "text", array_join(flatten(word_slices), "")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return trimmed_df.select(
        when(is_partial, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _capped_target(sources: DataFrame, budget: float) -> Column:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > col("cap")
        stats = sources.agg(
            count_if(is_capped).alias("n"),
            zeroifnull(F.sum(when(is_capped, col("cap")))).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("other_weight"),
        ).first()
        if not stats.other_weight or stats.n == n_capped:
            return least(col("weight") * words_per_weight, col("cap").cast("double"))
        words_per_weight = max(
            (budget - stats.words) / stats.other_weight, words_per_weight
        )
        n_capped = stats.n


def _apportion_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block slot, with its source, index within that source (`seat`) and global rank (`place`).

    Every quotient of at least half a block gets a slot, which gives the mix size that best matches the targets.
    """
    n_slots = floor(col("target") / block_words + 0.5)
    last_slot = least(col("first") + _SLOTS_PER_ROW, n_slots) - 1
    slots = (
        sources.where(n_slots > 0)
        .withColumn(
            "first", explode(sequence(lit(0), n_slots - 1, lit(_SLOTS_PER_ROW)))
        )
        .repartition("origin", "first")
        .withColumn("seat", explode(sequence("first", last_slot)))
    )
    negated_quotient = -col("target") / (2 * col("seat") + 1)
    prioritized_slots = slots.select(
        "origin", "source_size", "cap", "seat", negated_quotient.alias("priority")
    )
    return add_row_numbers(prioritized_slots, ["priority", "origin"], "place")


def _select_block(block_words: int, seed: int) -> Column:
    """Return the block index for a slot. Epochs are consumed in order, each starting at a seeded random block."""
    slot = col("seat")
    source_size = col("source_size")
    epoch = _integer_divide(slot * block_words, source_size)
    start, end = (
        _integer_divide((epoch + step) * source_size + block_words - 1, block_words)
        for step in (0, 1)
    )
    # The final block of the stream may be incomplete, so it is reserved for the last slot.
    end = least(end, _integer_divide(col("cap"), block_words))
    offset = pmod(xxhash64(lit(seed), "origin", epoch), end - start)
    return when(slot < end, start + (slot - start + offset) % (end - start)).otherwise(
        slot
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return the word span that each document would contribute to each block of its source's stream."""
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = doc_start + col("size")
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    return (
        doc_offsets.where(col("size") > 0)
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn(
            "block",
            explode(
                sequence(
                    _integer_divide(doc_start, block_words),
                    _integer_divide(doc_end - 1, block_words),
                )
            ),
        )
        .withColumns(
            {
                "first_word": span_start - doc_start,
                "n_words": least(doc_end, block_start + block_words) - span_start,
            }
        )
        .select(
            "key", "origin", "offset", "size", "epoch", "block", "first_word", "n_words"
        )
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
