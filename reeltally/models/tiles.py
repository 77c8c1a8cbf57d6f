"""Propagate signals from films to customers and back, keeping the links on the executors.

Films are hash-partitioned into blocks and customers into parts. A part holds all links of its
customers, so customer signals are never shuffled. Film signals are replicated to every part that
has rented the film, so the number of parts is kept small. For parallelism, each part is split into
several tiles, each of which processes one lane (a strided subset of the signals).

Film order within a block is fixed, so signals are shuffled as plain arrays without ids. Customers
are densely indexed within a part, so a tile needs 4 bytes per link and 8 per customer signal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANES = 6

# ``rented`` holds one bitmap per entry in ``parts``, with a bit set for each film the part links to.
_BLOCK_FIELDS = {
    "block": "int",
    "film_id": "array<bigint>",
    "links": "array<bigint>",
    "parts": "array<int>",
    "rented": "array<binary>",
}
_BLOCK_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _BLOCK_FIELDS.items())


def build_link_blocks(links: DataFrame, num_blocks: int, num_parts: int) -> DataFrame:
    """Pack the film-customer links into one row per film block.

    For each part, ``customers`` is ordered by film and ``lengths`` holds the run length per film.
    """
    df = links.select(
        "film_id",
        "customer_id",
        _hash_bucket("film_id", num_blocks).alias("block"),
        _hash_bucket("customer_id", num_parts).alias("part"),
    )
    schema = f"{_BLOCK_SCHEMA}, lengths array<binary>, customers array<binary>"
    return (
        df.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(_pack_block, schema)
    )


def select_film_blocks(blocks: DataFrame) -> DataFrame:
    """Select the film columns of ``blocks``. Signals are extra array columns in the same order."""
    return blocks.select(*_BLOCK_FIELDS)


def explode_film_blocks(
    film_blocks: DataFrame, signal_cols: Sequence[str]
) -> DataFrame:
    """Explode ``film_blocks`` into one row per film, with its link count and signals."""
    return film_blocks.select(F.inline(F.arrays_zip("film_id", "links", *signal_cols)))


def partition_into_tiles(blocks: DataFrame, num_parts: int) -> DataFrame:
    """Return one row of links per block and ``tile``, using ``tile`` as the partition id."""
    by_part = F.arrays_zip(F.col("parts").alias("part"), "lengths", "customers")
    first_tile = F.col("part") * LANES
    return (
        blocks.select("block", F.inline(by_part))
        .repartitionById(num_parts, "part")
        .groupBy("part")
        .applyInArrow(
            _index_customers, "block int, part int, lengths binary, customers binary"
        )
        .withColumn("tile", F.explode(F.sequence(first_tile, first_tile + LANES - 1)))
        .drop("part")
        .repartitionById(num_parts * LANES, "tile")
        .sortWithinPartitions("tile", "block")
    )


def propagate_signals_once(
    film_blocks: DataFrame,
    signal_cols: Sequence[str],
    tiles: DataFrame,
    num_parts: int,
    damping: float,
) -> DataFrame:
    """Propagate signals from films to customers and back, and return the updated film blocks.

    Each side takes the mean of its neighbours on the other side. Customer means are shrunk towards
    zero by adding ``damping`` to the denominator.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scatter_signals(batch, i, signal_cols)
            for batch in batches
            for i in range(len(batch))
        )

    schema = "tile int, block int, signals binary"
    scattered = film_blocks.select("block", "parts", "rented", *signal_cols).mapInArrow(
        scatter, schema
    )
    partial_sums = (
        tiles.groupBy("tile")
        .cogroup(scattered.repartitionById(num_parts * LANES, "tile").groupBy("tile"))
        .applyInArrow(
            lambda links, messages: _aggregate_tile_signals(links, messages, damping),
            schema,
        )
    )
    output_schema = ", ".join(
        [_BLOCK_SCHEMA, *(f"{name} array<double>" for name in signal_cols)]
    )
    return (
        select_film_blocks(film_blocks)
        .groupBy("block")
        .cogroup(partial_sums.groupBy("block"))
        .applyInArrow(
            lambda block, sums: _average_block_signals(block, sums, signal_cols),
            output_schema,
        )
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _pack_block(links: pa.Table) -> pa.Table:
    links = links.sort_by([("film_id", "ascending"), ("customer_id", "ascending")])
    link_parts = links["part"].to_numpy()
    customer_ids = links["customer_id"].to_numpy().astype(np.int64)
    film_ids, counts = np.unique(
        links["film_id"].to_numpy().astype(np.int64), return_counts=True
    )
    film_indices = np.repeat(np.arange(len(film_ids)), counts)
    parts = np.unique(link_parts)
    lengths = [
        np.bincount(film_indices[link_parts == part], minlength=len(film_ids))
        for part in parts
    ]
    return pa.table(
        {
            "block": links["block"][:1],
            "film_id": [film_ids],
            "links": [counts],
            "parts": [parts],
            "rented": [[np.packbits(runs > 0).tobytes() for runs in lengths]],
            "lengths": [
                [runs[runs > 0].astype(np.int32).tobytes() for runs in lengths]
            ],
            "customers": [
                [customer_ids[link_parts == part].tobytes() for part in parts]
            ],
        }
    )


def _index_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one part's customer ids with dense zero-based indices, one block at a time."""
    seen_ids = np.empty(0, np.int64)
    indices = np.empty(0, np.int32)
    for batch in batches:
        for row_index, packed_ids in enumerate(batch["customers"]):
            ids, inverse = np.unique(_unpack(packed_ids, np.int64), return_inverse=True)
            positions = seen_ids.searchsorted(ids)
            is_new = positions == seen_ids.searchsorted(ids, side="right")
            indices = np.insert(
                indices, positions[is_new], len(seen_ids) + np.arange(is_new.sum())
            )
            seen_ids = np.insert(seen_ids, positions[is_new], ids[is_new])
            encoded = pa.array([indices[seen_ids.searchsorted(ids)][inverse].tobytes()])
            yield batch.slice(row_index, 1).drop_columns("customers").append_column(
                "customers", encoded
            )


def _scatter_signals(
    film_blocks: pa.RecordBatch, row_index: int, signal_cols: Sequence[str]
) -> pa.RecordBatch:
    """Split one block's signals into a message per tile, limited to its lane and linked films."""
    values = np.stack(
        [film_blocks[name][row_index].values.to_numpy() for name in signal_cols]
    )
    tile_ids, payloads = [], []
    for part, film_indices in _film_indices_by_part(film_blocks, row_index).items():
        tile_ids += range(part * LANES, (part + 1) * LANES)
        payloads += [
            values[lane::LANES, film_indices].tobytes() for lane in range(LANES)
        ]
    block_ids = pa.repeat(film_blocks["block"][row_index], len(tile_ids))
    return pa.record_batch(
        {
            "tile": pa.array(tile_ids, pa.int32()),
            "block": block_ids,
            "signals": payloads,
        }
    )


def _aggregate_tile_signals(
    links: pa.Table, messages: pa.Table, damping: float
) -> pa.Table:
    """Compute the customer signals in one tile and sum them per film."""
    payloads = dict(zip(messages["block"].to_pylist(), messages["signals"]))
    blocks = [
        (
            _unpack(lengths, np.int32),
            _unpack(customers, np.int32),
            payloads[block.as_py()],
        )
        for block, lengths, customers in zip(
            links["block"], links["lengths"], links["customers"]
        )
    ]
    lengths, _, payload = blocks[0]
    num_signals = len(_unpack(payload, np.float64)) // len(lengths)
    num_customers = 1 + max(customers.max() for _, customers, _ in blocks)
    customer_signals, counts = np.zeros((num_signals, num_customers)), np.zeros(
        num_customers
    )
    for lengths, customers, payload in blocks:
        np.add.at(counts, customers, 1.0)
        for total, signal in zip(
            customer_signals,
            _unpack(payload, np.float64).reshape(num_signals, len(lengths)),
        ):
            np.add.at(total, customers, signal.repeat(lengths))
    customer_signals /= counts + damping
    sums = [
        np.add.reduceat(
            customer_signals.take(customers, axis=1), lengths.cumsum() - lengths, axis=1
        ).tobytes()
        for lengths, customers, _ in blocks
    ]
    return pa.table({"tile": links["tile"], "block": links["block"], "signals": sums})


def _average_block_signals(
    block: pa.Table, partial_sums: pa.Table, signal_cols: Sequence[str]
) -> pa.Table:
    """Combine the tiles' ``partial_sums`` and append each film's mean signals to ``block``."""
    counts = block["links"][0].values.to_numpy()
    partial_sums = partial_sums.sort_by("tile")
    indices_by_part = _film_indices_by_part(block, 0)
    totals = np.zeros((len(signal_cols), len(counts)))
    for tile, payload in zip(partial_sums["tile"].to_pylist(), partial_sums["signals"]):
        part, lane = divmod(tile, LANES)
        film_indices = indices_by_part[part]
        totals[lane::LANES, film_indices] += _unpack(payload, np.float64).reshape(
            -1, len(film_indices)
        )
    for name, total in zip(signal_cols, totals):
        block = block.append_column(name, pa.array([total / counts]))
    return block


def _film_indices_by_part(
    film_blocks: pa.Table | pa.RecordBatch, row_index: int
) -> dict[int, np.ndarray]:
    """Map each part to the indices of its linked films within one block."""
    return {
        part: np.flatnonzero(np.unpackbits(_unpack(bitmap, np.uint8)))
        for part, bitmap in zip(
            film_blocks["parts"][row_index].as_py(),
            film_blocks["rented"][row_index].values,
        )
    }


def _unpack(scalar: pa.Scalar, dtype: type) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), dtype)
