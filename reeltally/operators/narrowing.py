"""Filter large tables by the keys of a small batch before any shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.paths import fits_broadcast
from reeltally.sources.scratch import Materializer, materialize

MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_MASKS = 1_000_000

KeyFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(rows: DataFrame, key: str) -> KeyFilter:
    """Build a function that filters a table to the numeric ``key`` values found in ``rows``.

    The key range is pushed down to the scan to skip row groups. Up to ``MAX_BROADCAST_KEYS`` keys,
    counting duplicates, are broadcast; above that, the table's rows in the range are shuffled.
    ``rows`` is re-read on each use, so it should be materialized or cheap to compute.
    """
    num_keys, min_key, max_key = rows.agg(F.count(key), F.min(key), F.max(key)).first()
    keys = rows.select(F.col(key).alias("_wanted")).dropna()
    keys = F.broadcast(keys) if num_keys <= MAX_BROADCAST_KEYS else keys.distinct()
    in_range = F.col(key).between(min_key, max_key)
    keys_match = F.col(key) == F.col("_wanted")
    return lambda table: table.where(in_range).join(keys, keys_match, "semi")


def with_keys_of(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Semi-join ``table`` to ``rows``, a materialized table, on the integer column ``key``."""
    return _match_keys(table, rows, key, "semi", materialize)


def without_keys_of(
    table: DataFrame, rows: DataFrame, key: str, store: Materializer = materialize
) -> DataFrame:
    """Anti-join ``table`` to ``rows``, keeping null keys: the complement of :func:`with_keys_of`."""
    return _match_keys(table, rows, key, "anti", store)


def _match_keys(
    table: DataFrame, rows: DataFrame, key: str, how: str, store: Materializer
) -> DataFrame:
    """Semi- or anti-join on ``key``, packing the keys into bitmasks if too large to broadcast.

    Each mask covers 64 consecutive keys. ``store`` materializes the masks, so the keys are read once
    however often the result is used. The masks are broadcast if they fit the broadcast threshold or
    number at most ``MAX_BROADCAST_MASKS``; only otherwise is ``table`` shuffled.
    """
    if fits_broadcast(rows):
        return table.join(rows, key, how)
    long_key = F.col(key).cast("bigint")
    block = F.shiftright(long_key, 6)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(long_key, 64).cast("int")
    )
    masks = store(rows.groupBy(block.alias("_block")).agg(F.bit_or(bit).alias("_mask")))
    if not fits_broadcast(masks) and masks.count() > MAX_BROADCAST_MASKS:
        return table.join(rows.select(key).distinct(), key, how)
    is_in_mask = (block == F.col("_block")) & (bit.bitwiseAND(F.col("_mask")) != 0)
    return table.join(F.broadcast(masks), is_in_mask, how)
