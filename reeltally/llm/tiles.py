"""Pairwise comparison of rows within buckets of any size, with bounded work per task.

Each probe is compared with every member of its bucket. Probes and members are hashed into blocks,
and each (probe block, member block) pair forms a tile, so a small bucket is a single tile and a
skewed one is spread across the cluster. Row pairs exist only as indices inside a task, in batches
of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import Batches, columns_to_numpy, concat_ranges, slice_by_size

BLOCK_ROWS = 256
_PAIR_BATCH_SIZE = 1 << 14


def replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row to every ``tile`` where it is a probe (``asks``) or member (``answers``).

    ``members`` must have the columns ``bucket``, ``node`` and ``is_probe``, plus the per-bucket
    counts ``n_probes`` and ``n_members``. The counts may be null if the bucket fits in one block.
    """
    height, width = (
        F.coalesce(F.ceil(F.col(size_col) / block_rows), F.lit(1))
        for size_col in ("n_probes", "n_members")
    )
    row = F.pmod(F.xxhash64("node", F.lit(0)), height)
    column = F.pmod(F.xxhash64("node"), width)
    column_cells = F.sequence(column, column + (height - 1) * width, width)
    row_cells = F.sequence(row * width, row * width + width - 1)
    cells = F.when(
        F.col("is_probe") & (width > 1), F.array_union(column_cells, row_cells)
    ).otherwise(column_cells)
    tile_columns = {
        "tile": F.xxhash64("bucket", "cell"),
        "asks": F.col("is_probe") & (F.floor(F.col("cell") / width) == row),
        "answers": F.col("cell") % width == column,
    }
    replicated = members.withColumn("cell", F.explode(cells)).withColumns(tile_columns)
    return replicated.drop("bucket", "cell", "n_probes", "n_members")


def map_tiles(
    tiled_df: DataFrame, compare: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, sorted by ``tile``."""

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from compare(tiles)

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(compare_partition, schema)
    )


def pairs_in_tiles(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all (probe, member) pairs in each tile, a few probes at a time."""
    tile_ids, is_probe, is_member = columns_to_numpy(tiles, "tile", "asks", "answers")
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(is_member)
    starts = np.searchsorted(tile_ids[members], tile_ids[probes])
    sizes = np.searchsorted(tile_ids[members], tile_ids[probes], "right") - starts
    for chunk in slice_by_size(sizes, _PAIR_BATCH_SIZE):
        yield np.repeat(probes[chunk], sizes[chunk]), members[
            concat_ranges(starts[chunk], sizes[chunk])
        ]


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending
