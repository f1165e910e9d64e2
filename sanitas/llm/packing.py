"""Numbers as compressed bytes, for columns that travel between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

COMPRESSION = pa.Codec("zstd", compression_level=6)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers ordered by their bytes, the lowest ones first, which compresses better than number by number."""
    return COMPRESSION.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    planes = COMPRESSION.decompress(data, 4 * count, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, count).T).view("<u4").ravel()
