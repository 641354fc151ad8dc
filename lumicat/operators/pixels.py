"""Decode image bytes inside a task, without a file for each image.

Spark decodes images only from files. A :class:`PixelReader` decodes a binary
column instead, so contents stay in tables. :data:`PNG` reads common PNG images; any
function that decodes bytes (of Pillow or OpenCV, say) can take its place.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lumicat.operators.decode import DECODED_SCHEMA, Measure, image_channels

#: Decoded bytes, and images to measure, that a task holds before it passes them on.
BATCH_BYTES, IMAGES_AT_ONCE = 8 << 20, 64
#: Digests that a task keeps to tell repeated contents.
REMEMBERED = 50_000

IMAGE_COLUMNS = {"content_sha256": pa.string(), "width": pa.int32(), "height": pa.int32(), "channels": pa.int32()}


@dataclass(frozen=True)
class PixelReader:
    """``accepts`` gives the condition for contents (a binary column) that ``read`` can decode.

    ``read(content)`` returns ``(h, w, c)`` uint8 pixels, grey, RGB or RGBA, or None for damaged bytes.
    """

    accepts: Callable[[Column], Column]
    read: Callable[[bytes], np.ndarray | None]


def plain_png(content: Column) -> Column:
    """PNG with 8-bit grey, RGB or RGBA samples, not interlaced, without a transparent colour."""
    # The header's bytes for bit depth, colour type, compression, filter method and interlacing.
    layout = F.hex(F.substring(content, 25, 5)).isin("0800000000", "0802000000", "0806000000")
    return layout & ~F.contains(content, F.lit(b"tRNS"))


def _unfiltered(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Pixels ``(h, w, c)`` from PNG lines, each stored as differences by its filter kind (0 to 4)."""
    if kinds.max() <= 2:  # no line depends on both neighbours
        out = lines.copy()
        for y in np.flatnonzero(kinds):
            if kinds[y] == 1:
                out[y] = np.cumsum(lines[y], axis=0, dtype=np.uint8)
            elif y:
                out[y] += out[y - 1]
        return out
    h, w, c = lines.shape
    out = np.zeros((h + 1, w + 1, c), np.int16)
    for diagonal in range(h + w - 1):  # its pixels depend only on earlier diagonals
        y = np.arange(max(0, diagonal - w + 1), min(h, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (lines[y, x] + guess) & 255
    return out[1:, 1:].astype(np.uint8)


def read_png(content: bytes) -> np.ndarray | None:
    """Pixels of a PNG that :func:`plain_png` accepts; None if it is damaged or cut short."""
    at, header, packed = 8, None, []
    while True:
        if at + 12 > len(content):
            return None
        length, kind = struct.unpack_from(">I4s", content, at)
        body = content[at + 8 : at + 8 + length]
        if at + 12 + length > len(content) or zlib.crc32(kind + body) != struct.unpack_from(">I", content, at + 8 + length)[0]:
            return None
        if kind == b"IHDR" and length == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            packed.append(body)
        elif kind == b"IEND":
            break
        at += 12 + length
    if header is None or not header[0] or not header[1]:
        return None
    width, height, channels = header[0], header[1], {0: 1, 2: 3, 6: 4}[header[3]]
    size = height * (width * channels + 1)
    try:
        raw = zlib.decompressobj().decompress(b"".join(packed), size)
    except zlib.error:
        return None
    if len(raw) < size:
        return None
    lines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    if lines[:, 0].max() > 4:
        return None
    return _unfiltered(lines[:, 0], lines[:, 1:].reshape(height, width, channels))


PNG = PixelReader(plain_png, read_png)


def _read(batches, reader: PixelReader) -> Iterator[tuple[str, np.ndarray]]:
    """Digest and pixels of contents; damaged ones give none, and the latest ``REMEMBERED`` contents or so are not read again."""
    seen = set()
    for batch in batches:
        for key, content in zip(batch.column("content_sha256").to_pylist(), batch.column("content")):
            if key in seen:
                continue
            if len(seen) == REMEMBERED:
                seen.clear()
            seen.add(key)
            pixels = reader.read(content.as_py())
            if pixels is not None:
                yield key, pixels


def decode_contents(contents: DataFrame, reader: PixelReader) -> DataFrame:
    """``DECODED_SCHEMA`` rows for ``(content_sha256, content)``; damaged contents give none."""
    schema = pa.schema([*IMAGE_COLUMNS.items(), ("data", pa.binary())])

    def run(batches):
        rows, held = [], 0
        for key, pixels in _read(batches, reader):
            height, width, channels = pixels.shape
            if channels > 1:  # blue first, as Spark's image source has it
                pixels = pixels[:, :, [2, 1, 0, 3][:channels]]
            rows.append((key, width, height, channels, pixels.tobytes()))
            held += pixels.size
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return contents.select("content_sha256", "content").mapInArrow(run, DECODED_SCHEMA)


def _measured(rows: DataFrame, images: Callable, measures: list[Measure]) -> DataFrame:
    """``IMAGE_COLUMNS`` and those of ``measures`` for what ``images`` finds in batches of ``rows``: digest, channels, RGB pixels and alpha."""
    schema = pa.schema([*IMAGE_COLUMNS.items(), *(kind for measure in measures for kind in measure.kinds.items())])

    def values(held) -> pa.RecordBatch:
        keys, channels, pictures = [h[0] for h in held], [h[1] for h in held], [h[2:] for h in held]
        columns = [keys, [rgb.shape[1] for rgb, _ in pictures], [rgb.shape[0] for rgb, _ in pictures], channels]
        columns += [column for measure in measures for column in measure.of(pictures)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches):
        held, size = [], 0
        for image in images(batches):
            held.append(image)
            size += image[2].size
            if len(held) == IMAGES_AT_ONCE or size >= BATCH_BYTES:
                yield values(held)
                held, size = [], 0
        if held:
            yield values(held)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def measure_contents(contents: DataFrame, reader: PixelReader, measures: list[Measure]) -> DataFrame:
    """``content_sha256, width, height, channels`` and ``measures`` of the contents that ``reader`` decodes.

    One Python process for each task decodes and measures, so pixels never leave it.
    """

    def images(batches):
        for key, pixels in _read(batches, reader):
            channels = pixels.shape[2]
            rgb = np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, :3]
            yield key, channels, rgb, pixels[:, :, 3] if channels == 4 else None

    return _measured(contents.select("content_sha256", "content"), images, measures)


def measure_decoded(decoded: DataFrame, measures: list[Measure]) -> DataFrame:
    """The same for images that are decoded already (``DECODED_SCHEMA``)."""

    def images(batches):
        for batch in batches:
            for key, width, height, channels, data in zip(*batch.columns):
                yield key.as_py(), channels.as_py(), *image_channels(width.as_py(), height.as_py(), channels.as_py(), data.as_buffer())

    return _measured(decoded.select(*DECODED_SCHEMA.names), images, measures)
