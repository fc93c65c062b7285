"""Skew-tolerant deduplication by key and lookup joins."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from advertmill.sources.tables import coalesce_to_cores

# A key is considered hot if it accounts for at least this fraction of a log's rows.
HOT_KEY_SHARE = 0.005

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def get_latest_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by `order_by`, with any `aggregates` over all its rows. Ties must be duplicates.

    Partial aggregation emits one row per key from each input task, so hot keys are reduced before the
    shuffle. Columns are aggregated separately, so column pruning can skip the unused ones.
    """
    return _select_row_per_key(max_by, df, key, order_by, aggregates)


def get_earliest_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's earliest row by `order_by`; see `get_latest_by_key`."""
    return _select_row_per_key(min_by, df, key, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    agg_exprs = {
        name: agg_func(f"`{name}`", sort_key) for name in df.columns if name != key
    } | aggregates
    return df.groupBy(key).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame whose keys may be heavily skewed to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed
    partitions across tasks. It can only split a join that has its own shuffle on both sides, which the output
    of `groupBy(key)` lacks. Adding the key's hash to the join keys forces that shuffle on both sides, and lets
    the sort compare integers instead of URLs with a common prefix.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hashed_df = df.withColumn(_KEY_HASH, xxhash64(*keys))
    cast_keys = (
        col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys
    )
    hashed_lookup_df = lookup_df.withColumn(_KEY_HASH, xxhash64(*cast_keys))
    value_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup_df.columns if name not in keys]
    )
    joined = hashed_df.join(hashed_lookup_df, [_KEY_HASH, *keys], how)
    return joined.select(*(f"`{name}`" for name in (*df.columns, *value_cols)))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup`, salting `hot_keys` and null keys by `row_id` to spread their rows across all partitions.

    Intended for the largest logs, where even a partition too small for AQE to split causes a straggler task.
    Only the lookup rows for hot keys are replicated. The choice of `hot_keys` does not affect the result.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    is_hot = col(key).isin(*hot_keys)
    salt = when(
        is_hot | col(key).isNull(), pmod(F.hash(row_id), lit(n_salts))
    ).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return lookup(
        df.withColumn(_SALT, salt),
        lookup_df.withColumn(_SALT, lookup_salts),
        [key, _SALT],
        how,
    ).drop(_SALT)


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys covering at least `min_share` of the rows with a non-null key, with approx_rows and approx_share.

    Builds a frequent-items sketch in one pass. It overcounts by less than a tenth of `min_share` and never
    undercounts, so no qualifying key is missed. The result has at most 1.2 / `min_share` rows.
    """
    k = lit(math.ceil(1.2 / min_share))
    max_items_tracked = lit(math.ceil(40 / min_share))
    top_k = call_function("approx_top_k", col(key), k, max_items_tracked)
    return (
        coalesce_to_cores(df.where(col(key).isNotNull()))
        .agg(top_k.alias("top"), count("*").alias("n_rows"))
        .select(inline("top").alias(key, "approx_rows"), "n_rows")
        .select(
            key,
            "approx_rows",
            (col("approx_rows") / col("n_rows")).alias("approx_share"),
        )
        .where(col("approx_share") >= min_share)
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Collect the few hot keys that `salted_lookup` should salt."""
    return [row[key] for row in find_frequent_keys(df, key, HOT_KEY_SHARE).collect()]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows."""
    return broadcast(df) if df.count() <= max_rows else df
