"""Build small PNG images and in-memory catalogs for tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """Encode ``(h, w)`` grey, ``(h, w, 3)`` RGB or ``(h, w, 4)`` RGBA uint8 pixels as PNG."""
    px = np.asarray(pixels, dtype=np.uint8)
    if px.ndim == 2:
        px = px[:, :, None]
    h, w, ch = px.shape
    colour = {1: 0, 3: 2, 4: 6}[ch]
    rows = []
    for y in range(h):
        line = px[y].reshape(-1).astype(np.int64)
        if filter_type == 1:
            left = np.concatenate([np.zeros(ch, dtype=np.int64), line[:-ch]])
            line = (line - left) % 256
        elif filter_type == 2:
            up = px[y - 1].reshape(-1).astype(np.int64) if y else np.zeros_like(line)
            line = (line - up) % 256
        rows.append(bytes([filter_type]) + line.astype(np.uint8).tobytes())

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"".join(rows), 0)) + chunk(b"IEND", b"")


def solid(h: int, w: int, rgb) -> np.ndarray:
    return np.tile(np.array(rgb, dtype=np.uint8), (h, w, 1))
