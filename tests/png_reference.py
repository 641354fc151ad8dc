"""A plain PNG reader and the stand-in model written out longhand, as test oracles."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def read_png(data: bytes):
    """``(h, w, channels, pixels uint8)`` of an 8-bit grey, grey+alpha, RGB or RGBA PNG; None if unreadable."""
    if data is None or not data.startswith(SIGNATURE):
        return None
    pos, idat, header, ended = 8, b"", None, False
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) != length or pos + 12 + length > len(data):
            return None
        (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            return None
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat += body
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended:
        return None
    w, h, depth, colour, _, _, interlace = header
    if depth != 8 or interlace != 0 or colour not in (0, 2, 4, 6):
        return None
    channels = {0: 1, 2: 3, 4: 2, 6: 4}[colour]
    try:
        raw = zlib.decompress(idat)
    except zlib.error:
        return None
    stride = w * channels
    if len(raw) < h * (stride + 1):
        return None
    out = np.zeros((h, stride), dtype=np.int64)
    prev = np.zeros(stride, dtype=np.int64)
    for y in range(h):
        f = raw[y * (stride + 1)]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=y * (stride + 1) + 1).astype(np.int64)
        cur = np.zeros(stride, dtype=np.int64)
        for i in range(stride):
            a = cur[i - channels] if i >= channels else 0
            b = prev[i]
            c = prev[i - channels] if i >= channels else 0
            if f == 0:
                p = 0
            elif f == 1:
                p = a
            elif f == 2:
                p = b
            elif f == 3:
                p = (a + b) // 2
            else:
                pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - 2 * c)
                p = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            cur[i] = (line[i] + p) % 256
        out[y] = cur
        prev = cur
    return h, w, channels, out.reshape(h, w, channels).astype(np.uint8)


def rgb_of(h, w, channels, px):
    if channels in (1, 2):
        return np.repeat(px[:, :, :1], 3, axis=2).astype(np.int64), None
    alpha = px[:, :, 3].astype(np.int64) if channels == 4 else None
    return px[:, :, :3].astype(np.int64), alpha


def quadrant_model(rgb: np.ndarray, n_classes: int = 256):
    """Features and scores of the stand-in model, one pixel at a time."""
    h, w, _ = rgb.shape
    s = [0] * 12
    counts = [0] * 4
    for y in range(h):
        for x in range(w):
            q = 2 * (1 if 2 * y >= h else 0) + (1 if 2 * x >= w else 0)
            counts[q] += 1
            for c in range(3):
                s[3 * q + c] += int(rgb[y, x, c])
    features = [np.float32(s[j] / counts[j // 3]) if counts[j // 3] else np.float32(0.0) for j in range(12)]
    raw = [1 + (sum(s[j] * (((c + 1) * (j + 2)) % 13) for j in range(12)) % 101) for c in range(n_classes)]
    total = sum(raw)
    scores = [np.float32(r / total) for r in raw]
    return features, scores
