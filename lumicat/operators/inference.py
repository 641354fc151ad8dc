"""Batched model inference over decoded images.

A model is a bundle of weight bytes plus a loader. The weights reach the
workers either as a Spark broadcast (sent once per executor) or as a file
path every worker can read; either way each Python worker process loads a
given model once and keeps it in a cache keyed by the model's identity, so a
second model in the same session is never served by the first.

Inference runs where images are decoded (:func:`model_outputs`), or in an Arrow-batched
pandas UDF over decoded images. Both give features and scores from one pass. The UDF is
marked non-deterministic so the optimizer never evaluates it twice.

:class:`QuadrantModel` is a small stand-in network used to exercise the data
flow; it recognises nothing. For a w x h image it sums each colour channel
over the four quadrants (``S[3q + c]``, ``q = 2*[2y >= h] + [2x >= w]``),
returns the quadrant means as the embedding, and scores class ``c`` with
``raw[c] = 1 + (sum_j S[j] * (((c+1)*(j+2)) mod 13)) mod 101`` normalised to
sum to one. :class:`OnnxModel` adapts a real ONNX network (onnxruntime).
"""

from __future__ import annotations

import hashlib
import io
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lumicat.operators.decode import Measure, image_channels

# One value per image: [features, scores], split into two columns afterwards.
OUTPUT_TYPE = T.ArrayType(T.ArrayType(T.FloatType()))

_LOADED: dict = {}


class QuadrantModel:
    """The stand-in network: quadrant channel means and modular class scores."""

    kind = "quadrant"

    def __init__(self, coefficients: np.ndarray, modulus: int = 101, offset: int = 1):
        self.coefficients = np.asarray(coefficients, dtype=np.int64)
        self.modulus = int(modulus)
        self.offset = int(offset)

    @staticmethod
    def default_weights(n_classes: int = 256, n_inputs: int = 12, base: int = 13) -> "QuadrantModel":
        c = np.arange(n_classes, dtype=np.int64)[:, None]
        j = np.arange(n_inputs, dtype=np.int64)[None, :]
        return QuadrantModel(((c + 1) * (j + 2)) % base)

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez(buf, kind=np.array(self.kind), coefficients=self.coefficients,
                 modulus=np.array(self.modulus), offset=np.array(self.offset))
        return buf.getvalue()

    @staticmethod
    def from_bytes(blob: bytes) -> "QuadrantModel":
        z = np.load(io.BytesIO(blob), allow_pickle=False)
        return QuadrantModel(z["coefficients"], int(z["modulus"]), int(z["offset"]))

    @staticmethod
    def quadrant_sums(rgb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h, w, _ = rgb.shape
        bottom = (2 * np.arange(h) >= h)
        right = (2 * np.arange(w) >= w)
        q = 2 * bottom[:, None].astype(np.int64) + right[None, :].astype(np.int64)
        sums = np.zeros((4, 3), dtype=np.int64)
        counts = np.bincount(q.ravel(), minlength=4)
        for ch in range(3):
            sums[:, ch] = np.bincount(q.ravel(), weights=rgb[:, :, ch].ravel().astype(np.int64), minlength=4)
        return sums.reshape(12), counts

    def predict(self, images: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings and scores of several RGB images, one row each."""
        sums, counts = (np.stack(part) for part in zip(*map(self.quadrant_sums, images)))
        per = np.repeat(counts, 3, axis=1)
        features = np.where(per > 0, sums / np.maximum(per, 1), 0.0).astype(np.float32)
        raw = self.offset + (sums @ self.coefficients.T) % self.modulus
        return features, (raw / raw.sum(axis=1, keepdims=True)).astype(np.float32)


class OnnxModel:
    """A real network in ONNX form with an image input and two outputs.

    ``input_size`` is the square size the network expects; pixels are scaled
    to 0..1 in NCHW order. ``outputs`` names the embedding and score tensors,
    whose dimensions of size one are dropped. A network with a fixed batch
    dimension gets that many images at a time.
    """

    kind = "onnx"

    def __init__(self, blob: bytes, input_size: int = 299, outputs: tuple[str, str] = ("features", "scores")):
        import onnxruntime as ort

        options = ort.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = ort.InferenceSession(blob, options)
        first = self.session.get_inputs()[0]
        self.input_name = first.name
        self.fixed_batch = first.shape[0] if first.shape and isinstance(first.shape[0], int) else None
        self.input_size = input_size
        self.outputs = list(outputs)

    def _resized(self, rgb: np.ndarray) -> np.ndarray:
        h, w, _ = rgb.shape
        steps = np.arange(self.input_size)
        return rgb[steps * h // self.input_size][:, steps * w // self.input_size].transpose(2, 0, 1)

    def predict(self, images: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings and scores of several RGB images, one row each."""
        x = np.stack([self._resized(rgb) for rgb in images]).astype(np.float32) / np.float32(255)
        step = self.fixed_batch or len(x)
        parts = []
        for start in range(0, len(x), step):
            part = x[start : start + step]
            padded = np.concatenate([part, np.zeros((step - len(part), *x.shape[1:]), np.float32)])
            got = self.session.run(self.outputs, {self.input_name: padded})
            parts.append([np.asarray(v, np.float32).reshape(step, -1)[: len(part)] for v in got])
        features, scores = (np.concatenate(column) for column in zip(*parts))
        return features, scores


LOADERS = {"quadrant": QuadrantModel.from_bytes, "onnx": OnnxModel}
# Images in one forward pass; bounds the memory of the stacked inputs.
IMAGES_PER_PASS = 64


@dataclass(frozen=True)
class ModelSource:
    """Where workers get a model: a broadcast of its bytes, or a file path.

    ``options`` are passed to the model's loader, such as ``input_size`` and
    ``outputs`` of an ONNX network.
    """

    kind: str
    broadcast: object = None
    path: str | None = None
    digest: str | None = None
    options: tuple = ()

    def identity(self):
        if self.broadcast is not None:
            return (self.kind, self.options, "broadcast", self.digest)
        stat = os.stat(self.path)
        return (self.kind, self.options, "file", self.path, stat.st_mtime_ns, stat.st_size)

    def blob(self) -> bytes:
        if self.broadcast is not None:
            return self.broadcast.value
        with open(self.path, "rb") as fh:
            return fh.read()


def ship_bytes(spark: SparkSession, blob: bytes, kind: str = "quadrant", **options) -> ModelSource:
    """Send weight bytes to the executors once, as a broadcast."""
    return ModelSource(kind=kind, broadcast=spark.sparkContext.broadcast(blob), digest=model_digest(blob), options=tuple(options.items()))


def from_file(path: str, kind: str = "quadrant", **options) -> ModelSource:
    """Weights read from ``path`` on each worker (a shared or shipped file)."""
    return ModelSource(kind=kind, path=path, options=tuple(options.items()))


def load(source: ModelSource):
    """``(model, loaded_now)``: the worker-process model for ``source``, loaded on first use only."""
    key = source.identity()
    model = _LOADED.get(key)
    if model is not None:
        return model, False
    model = LOADERS[source.kind](source.blob(), **dict(source.options))
    _LOADED[key] = model
    return model, True


def model_digest(blob: bytes) -> str:
    return hashlib.sha256(blob).hexdigest()


def _loaded(source: ModelSource, load_counter):
    model, loaded_now = load(source)
    if load_counter is not None and loaded_now:
        load_counter.add(1)
    return model


def model_outputs(source: ModelSource, load_counter=None) -> Measure:
    """``features`` and ``scores`` of each image, up to ``IMAGES_PER_PASS`` in a forward pass."""

    def of(images) -> list[list]:
        model, features, scores = _loaded(source, load_counter), [], []
        for start in range(0, len(images), IMAGES_PER_PASS):
            f, s = model.predict([rgb for rgb, _ in images[start : start + IMAGES_PER_PASS]])
            features += list(f)
            scores += list(s)
        return [features, scores]

    return Measure({"features": pa.list_(pa.float32()), "scores": pa.list_(pa.float32())}, of)


def inference_udf(source: ModelSource, load_counter=None, pass_counter=None):
    """Pandas UDF ``(width, height, channels, data) -> [features, scores]``.

    Up to ``IMAGES_PER_PASS`` images share a forward pass. The counters are
    optional accumulators of model loads and forward passes.
    """

    def infer(width: pd.Series, height: pd.Series, channels: pd.Series, data: pd.Series) -> pd.Series:
        model = _loaded(source, load_counter)
        images = list(zip(width, height, channels, data))
        out = []
        for start in range(0, len(images), IMAGES_PER_PASS):
            features, scores = model.predict([image_channels(*i)[0] for i in images[start : start + IMAGES_PER_PASS]])
            out += [[f, s] for f, s in zip(features.tolist(), scores.tolist())]
            if pass_counter is not None:
                pass_counter.add(1)
        return pd.Series(out, dtype=object)

    return pandas_udf(infer, OUTPUT_TYPE).asNondeterministic()


def infer(decoded: DataFrame, source: ModelSource, load_counter=None, pass_counter=None) -> DataFrame:
    """``(content_sha256, features, scores)``: one model pass per decoded content."""
    udf = inference_udf(source, load_counter, pass_counter)
    out = decoded.select("content_sha256", udf("width", "height", "channels", "data").alias("__out"))
    return out.select(
        "content_sha256",
        F.element_at("__out", 1).alias("features"),
        F.element_at("__out", 2).alias("scores"),
    )
