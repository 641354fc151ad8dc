"""Decode obtained image bytes into pixels on the executors.

Spark's ``image`` source decodes files, not a binary column, so each distinct
content is first staged under its SHA-256 in a shared folder (identical bytes
from several locations become one file), then the folder is read with
``spark.read.format("image")``, which decodes PNG and JPEG in the JVM.
Staging is an explicit action: later steps read durable files and never
repeat the fetch.

Decoded pixels are kept per content digest; results are joined back to
locations only after they are reduced to a few values per image.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PNG_SIGNATURE = bytes.fromhex("89504e470d0a1a0a")
PNG_IEND = bytes.fromhex("0000000049454e44ae426082")
JPEG_SOI = bytes.fromhex("ffd8ff")
JPEG_EOI = bytes.fromhex("ffd9")

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("content_sha256", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def is_complete_image(content) -> "F.Column":
    """Whether a PNG or JPEG has its end marker, so isn't cut short; bytes may follow. The decoder judges the rest."""
    c = F.col(content) if isinstance(content, str) else content
    png = (F.substring(c, 1, 8) == F.lit(PNG_SIGNATURE)) & F.contains(c, F.lit(PNG_IEND))
    jpeg = (F.substring(c, 1, 3) == F.lit(JPEG_SOI)) & F.contains(c, F.lit(JPEG_EOI))
    return png | jpeg


def with_digest(obtained: DataFrame) -> DataFrame:
    """Add ``content_sha256`` and ``complete`` to rows with a ``content`` column."""
    return obtained.withColumn("content_sha256", F.sha2(F.col("content"), 256)).withColumn(
        "complete", F.coalesce(is_complete_image("content"), F.lit(False))
    )


def image_channels(width: int, height: int, channels: int, data: bytes) -> tuple[np.ndarray, np.ndarray | None]:
    """``(h, w, 3)`` RGB and ``(h, w)`` alpha (None without alpha) from the image source's grey or BGR(A) bytes."""
    arr = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(arr, 3, axis=2), None
    return arr[:, :, [2, 1, 0]], arr[:, :, 3] if channels == 4 else None


@dataclass(frozen=True)
class Measure:
    """What to compute of images in the task that decodes them; ``kinds`` are the columns that it gives.

    ``of`` gets several images, each as RGB pixels and alpha (None without alpha), and returns
    one list of values for each column.
    """

    kinds: dict[str, pa.DataType]
    of: Callable[[list[tuple[np.ndarray, np.ndarray | None]]], Iterable[list]]


#: Sums of red, green and blue over all pixels of an image.
CHANNEL_SUMS = Measure(
    {"sums": pa.list_(pa.int64())}, lambda images: [[rgb.reshape(-1, 3).sum(axis=0, dtype="int64") for rgb, _ in images]]
)
