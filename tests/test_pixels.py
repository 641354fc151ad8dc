"""Decoding inside tasks: against a plain PNG reader, and against Spark's image source."""

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumicat.operators.decode import Measure
from lumicat.operators.fetch import TableTransport
from lumicat.operators.pixels import PixelReader, measure_contents, read_png
from lumicat.plans.images import ImageRun
from lumicat.plans.inputs import CatalogInputs
from png_reference import read_png as plain_reader


def filtered_png(kinds: list[int], width: int, colour: int, seed: int) -> bytes:
    """A made-up PNG: random stored bytes, with the given filter kind for each line."""
    channels = {0: 1, 2: 3, 6: 4}[colour]
    noise = np.random.default_rng(seed).integers(0, 256, (len(kinds), width * channels), np.uint8)
    raw = b"".join(bytes([kind]) + line.tobytes() for kind, line in zip(kinds, noise))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    packed = zlib.compress(raw)
    header = struct.pack(">IIBBBBB", width, len(kinds), 8, colour, 0, 0, 0)
    parts = [chunk(b"IHDR", header), chunk(b"IDAT", packed[:7]), chunk(b"IDAT", packed[7:]), chunk(b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(parts)


@pytest.mark.parametrize("colour", [0, 2, 6])
@pytest.mark.parametrize("kinds", [[0], [1, 2, 0, 2, 1], [4, 3, 2, 1, 0, 4, 4, 3], [3, 3], [2, 4, 1]])
@pytest.mark.parametrize("width", [1, 2, 9])
def test_every_line_filter(colour, kinds, width):
    content = filtered_png(kinds, width, colour, seed=width)
    assert np.array_equal(read_png(content), plain_reader(content)[3])
    assert np.array_equal(read_png(content + b"bytes after the end"), plain_reader(content)[3])


def test_damaged_images_are_refused():
    content = filtered_png([1, 4, 2], 5, 2, seed=1)
    damaged = bytearray(content)
    damaged[60] ^= 255
    assert read_png(bytes(damaged)) is None
    assert read_png(filtered_png([0, 5], 5, 2, seed=1)) is None  # there is no filter 5
    for end in range(8, len(content)):
        assert read_png(content[:end]) is None


def test_in_place_decoding_equals_the_image_source(spark, medium):
    inputs = CatalogInputs(spark, medium)
    args = spark, inputs.catalog(), inputs.transport(), inputs.file_store()
    in_place, files = ImageRun(*args), ImageRun(*args, reader=None)
    got, expected = ({r.content_sha256: tuple(r) for r in run.decoded().collect()} for run in (in_place, files))
    assert len(expected) > 500 and got == expected
    assert in_place.located_contents().filter("in_place").count() > 500


def test_a_supplied_reader_decodes_contents(spark):
    catalog = spark.createDataFrame([(1, "/i/a"), (2, "/i/b"), (3, "/i/c")], "id long, image_url string")
    jpeg = b"\xff\xd8\xff made up, not a real picture \xff\xd9"
    store = spark.createDataFrame([("file:/i/a", jpeg + b"a"), ("file:/i/b", jpeg + b"b"), ("file:/i/c", jpeg + b"a")], "path string, content binary")
    responses = "url string, status int, content_type string, location string, body binary, served_at timestamp"
    reader = PixelReader(lambda content: F.lit(True), lambda content: None if content[-1:] == b"b" else np.full((2, 3, 3), (1, 2, 3), np.uint8))
    run = ImageRun(spark, catalog, TableTransport(spark.createDataFrame([], responses)), store, reader=reader)
    rows = run.reduced(sums=True).collect()
    assert [(r.width, r.height, list(r.sums)) for r in rows] == [(3, 2, [6, 12, 18])]  # equal contents once
    assert {r.image_url: r.image_error for r in run.location_outcomes().collect()} == {"/i/a": None, "/i/b": "undecodable", "/i/c": None}
    assert run.listings() == []


def test_images_are_measured_where_they_are_decoded(spark):
    """In the same process, so that pixels are not sent to another one."""
    contents = spark.createDataFrame([(f"{i}", b"%d" % i) for i in range(200)], "content_sha256 string, content binary")
    own = PixelReader(lambda content: F.lit(True), lambda content: np.frombuffer(os.getpid().to_bytes(6, "big"), np.uint8).reshape(1, 2, 3))
    same = Measure({"same": pa.bool_()}, lambda images: [[int.from_bytes(rgb.tobytes(), "big") == os.getpid() for rgb, _ in images]])
    rows = measure_contents(contents, own, [same]).collect()
    assert {r.content_sha256 for r in rows} == {f"{i}" for i in range(200)} and all(r.same for r in rows)


def test_measures_in_place_equal_those_of_decoded_files(spark, small):
    inputs = CatalogInputs(spark, small)
    args = spark, inputs.catalog(), inputs.transport(), inputs.file_store()
    asked = {"palettes": True, "sums": True, "cells": True, "model": inputs.model()}
    got, expected = ({r.content_sha256: r for r in run.reduced(**asked).collect()} for run in (ImageRun(*args), ImageRun(*args, reader=None)))
    assert len(expected) > 20 and got == expected
