"""Compact byte strings for arrays of whole numbers that travel through shuffles."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray, dtype: str = "<u4") -> bytes:
    """Numbers stored byte plane by byte plane, so that equal high bytes compress away."""
    data = np.ascontiguousarray(values.astype(dtype))
    planes = data.view(np.uint8).reshape(-1, data.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: bytes, dtype: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def ragged(data: bytes, sizes: np.ndarray) -> list[bytes]:
    """Cut ``data`` into pieces of the given sizes."""
    cuts = [0, *np.cumsum(sizes).tolist()]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]
