"""Connect 64-bit values within a given Hamming distance without materializing all pairs.

A `ProbePlan` determines which buckets each value is indexed in and which it probes. Buckets are
hashed into cells, and skewed cells are split into tiles of bounded size. Each tile verifies its
candidate pairs and emits only a spanning forest, so its output is never larger than its input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm import pigeonhole
from hourbook.llm.batches import Columns, map_batches, concat_ranges, slices
from hourbook.llm.pigeonhole import ProbePlan
from hourbook.operators.sizes import core_count, shuffle_partitions
from hourbook.operators.skew import lookup_join
from hourbook.sources.scratch import materialize

_PROBES_PER_TASK = 1 << 23
_CANDIDATE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TileSize:
    """Approximate maximum number of index entries and probes per verifier call."""

    entries: int = 1 << 12
    probes: int = 1 << 16


def find_spanning_edges(
    values_df: DataFrame, max_distance: int, tile_size: TileSize = TileSize()
) -> DataFrame:
    """Return (`value`, `root`) edges that connect values within `max_distance` bits.

    The edges have the same connected components as the graph of all such pairs. `values_df` must
    have a single column of non-null longs. Values are deduplicated before the search.
    """
    if not 0 <= max_distance < pigeonhole.BITS:
        raise ValueError(f"cannot search within {max_distance} bits")
    distinct_df = materialize(
        values_df.toDF("value").distinct(), "distinct-fingerprints"
    )
    agreement = _aggregate_counts(distinct_df, pigeonhole.bit_agreement)
    n_values = int(agreement[0, 0])
    partitions = pigeonhole.partition_bits(
        agreement, pigeonhole.choose_partition_count(n_values, max_distance)
    )
    counts = _aggregate_counts(
        distinct_df, partial(pigeonhole.histograms, partitions=partitions)
    )
    plan = ProbePlan(partitions, counts, max_distance)

    n_probes = n_values * pigeonhole.count_balanced_probes(
        len(partitions), max_distance
    )
    n_tasks = max(math.ceil(n_probes / _PROBES_PER_TASK), core_count(distinct_df))
    n_full_tiles = max(
        n_probes // tile_size.probes, n_values * len(partitions) // tile_size.entries
    )
    n_cells = 2 * max(n_full_tiles, shuffle_partitions(distinct_df))
    bucketed_df = map_batches(
        distinct_df.repartition(n_tasks, "value"),
        "bucket long, value long, is_probe boolean",
        partial(_emit_entries_and_probes, plan),
    ).withColumn("cell", F.pmod(F.xxhash64("bucket"), F.lit(n_cells)))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _build_verified_forest(tile, max_distance)

    tiles = _assign_tiles(bucketed_df, tile_size).groupBy("cell", "tile")
    return tiles.applyInArrow(verify_tile, "value long, root long")


def _aggregate_counts(
    values_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to each batch of values and sum the resulting fixed-shape arrays."""
    totals = count_fn(np.zeros(0, np.int64))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.ravel(sum(count_fn(batch["value"].to_numpy()) for batch in batches))
        yield [np.flatnonzero(counts), counts[counts != 0]]

    sums_df = (
        map_batches(values_df, "place long, amount long", count_partition)
        .groupBy("place")
        .sum("amount")
    )
    indices, sums = sums_df.toArrow().columns
    totals.flat[indices.to_numpy()] = sums.to_numpy()
    return totals


def _emit_entries_and_probes(
    plan: ProbePlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for is_probe, assign_buckets in ((False, plan.entries), (True, plan.probes)):
            for buckets, values in assign_buckets(batch["value"].to_numpy()):
                yield [buckets, values, np.full(len(values), is_probe)]


def _assign_tiles(bucketed_df: DataFrame, tile_size: TileSize) -> DataFrame:
    """Split skewed cells into tile grids, replicating entries across rows, probes down columns."""
    grids_df = bucketed_df.groupBy("cell").agg(
        F.expr(f"count_if(NOT is_probe) div {tile_size.entries} + 1 AS height"),
        F.expr(f"count_if(is_probe) div {tile_size.probes} + 1 AS width"),
    )
    skewed_df = materialize(grids_df.filter("height > 1 OR width > 1"), "crowded-cells")
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("value"), height)
    column = F.pmod(F.xxhash64("value"), width)
    probe_tiles = F.sequence(column, column + (height - 1) * width, width)
    entry_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tile_id = F.explode_outer(
        F.when(F.col("is_probe"), probe_tiles).otherwise(entry_tiles)
    )
    return lookup_join(bucketed_df, skewed_df, ["cell"]).select(
        *bucketed_df.columns, tile_id.alias("tile")
    )


def _build_verified_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    buckets = tile["bucket"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    entries = np.flatnonzero(~is_probe)
    probes = np.flatnonzero(is_probe)
    entries = entries[np.argsort(buckets[entries])]
    starts = np.searchsorted(buckets[entries], buckets[probes], "left")
    counts = np.searchsorted(buckets[entries], buckets[probes], "right") - starts
    probes = probes[counts > 0]
    starts = starts[counts > 0]
    counts = counts[counts > 0]

    candidate_values = tile["value"].to_numpy()[np.concatenate([entries, probes])]
    values, nodes = np.unique(candidate_values, return_inverse=True)
    entry_nodes, probe_nodes = np.split(nodes, [len(entries)])
    bit_patterns = values.view(np.uint64)
    roots = np.arange(len(values))
    for batch_slice in slices(counts, _CANDIDATE_BATCH_SIZE):
        src = probe_nodes[batch_slice].repeat(counts[batch_slice])
        dst = entry_nodes[concat_ranges(starts[batch_slice], counts[batch_slice])]
        is_match = (
            np.bitwise_count(bit_patterns[src] ^ bit_patterns[dst]) <= max_distance
        )
        roots = _union_components(roots, src[is_match], dst[is_match])
    is_non_root = roots != np.arange(len(values))
    return pa.table({"value": values[is_non_root], "root": values[roots[is_non_root]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges by vectorized union-find and return the smallest node in each node's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
