"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales beyond one machine.

The counter matrix is flattened in row-major order and split into shards. Each partition's local
sketch is sparse, so it is shuffled as a compressed list of nonzero counter indices, one chunk per
shard. Each shard sums the chunks from all partitions. Counters saturate at 2, which is enough to
detect duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# (number of entries, compressed counter offsets within the shard)
PackedChunk = tuple[int, bytes]


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: `depth` rows split across `shards` of `shard_size` counters each."""

    depth: int
    shards: int
    shard_size: int

    @property
    def width(self) -> int:
        """The number of counters per row."""
        return self.shards * self.shard_size // self.depth

    def counters(self, digests: np.ndarray) -> np.ndarray:
        """Map 16-byte digests to a `[row, item]` array of counter indices using double hashing."""
        base_hash, step = digests.view("<u8").reshape(-1, 2).T
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return ((base_hash + rows * step) % self.width + rows * self.width).view(
            np.int64
        )

    def shard_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the shard for each counter index."""
        return indices // self.shard_size

    def pack(self, indices: np.ndarray) -> bytes:
        """Delta-encode and compress a shard's ascending counter indices, one per increment."""
        deltas = np.diff(indices % self.shard_size, prepend=0).astype("<u4")
        return pa.compress(
            deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
        )

    def merge(self, chunks: Sequence[PackedChunk]) -> list[np.ndarray]:
        """Sum a shard's chunks and return a mask per chunk of entries whose counter reached 2."""
        chunk_offsets = [_unpack(*chunk) for chunk in chunks]
        counts = np.zeros(self.shard_size, np.uint8)
        for offsets in chunk_offsets:
            np.add.at(counts, offsets, np.uint8(1))
            counts[offsets] = np.minimum(counts[offsets], 2)
        return [counts[offsets] == 2 for offsets in chunk_offsets]


def _unpack(size: int, compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * size, "zstd"), np.uint8
    ).reshape(4, size)
    return np.cumsum(byte_planes.T.copy().view("<u4"), dtype=np.uint32)
