"""Text quality by a generalised additive model with pairwise interactions.

Each feature has a table with a value per bin, and so have the most useful pairs
of features. Shallow trees fill the tables: they are fitted in turn, one feature
after the other, each to what all tables so far leave unexplained. A score is the
sum of one value from each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import extend, utf8
from lumicat.llm.near_copies import word_hashes
from lumicat.llm.samples import sampled

#: Labelled texts that the model is fitted on, at most about.
SAMPLE = 20_000
FEATURES = ["words", "word_length", "capitals", "digits", "marks", "marks_in_words", "distinct_words", "repeated_words", "line_length", "repeated_lines", "bars"]

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0xC3)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each whole text; all 0 for null and empty texts."""
    flat, offsets = utf8(texts)
    n, size = len(texts), np.diff(offsets)

    def total(values: np.ndarray, edges: np.ndarray = offsets) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[edges[1:]] - sums[edges[:-1]]

    hashes, counts = word_hashes(texts)
    edges = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(n, dtype=np.uint64), counts)
    distinct = np.bincount((np.unique((text << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)).astype(np.int64), minlength=n)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    letters, marks = total(_LETTER[flat]), _MARK[flat]
    pairs = marks.copy()
    pairs[1:] &= marks[:-1]
    lines = total(flat == 10) + 1
    per = lambda x, y: x / np.maximum(y, 1)
    # Lines that occur before in the same text.
    breaks = np.unique(np.concatenate([np.flatnonzero(flat == 10) + 1, offsets[:-1][size > 0]]))
    where = np.searchsorted(offsets, breaks, side="right") - 1
    if len(breaks):
        weight = flat.astype(np.uint64) * (np.arange(len(flat)) - np.repeat(breaks, np.diff(breaks, append=len(flat))) + 1).astype(np.uint64) ** np.uint64(3)
        keys = (where.astype(np.uint64) << np.uint64(40)) | (np.add.reduceat(weight, breaks) & np.uint64((1 << 40) - 1))
        lines_distinct = np.bincount((np.unique(keys) >> np.uint64(40)).astype(np.int64), minlength=n)
    else:
        lines_distinct = np.zeros(n)
    columns = [np.log1p(counts), per(total(_LETTER[flat] | _DIGIT[flat]), counts), per(total(_UPPER[flat]), letters), per(total(_DIGIT[flat]), size), per(total(marks), size), per(total(pairs), counts), per(distinct, counts), per(total(again, edges), counts), np.log1p(per(size, lines)), 1 - per(lines_distinct, np.bincount(where, minlength=n)), per(total(flat == 124), counts)]
    return np.where(size[:, None] > 0, np.stack(columns, axis=1), 0.0)


@dataclass
class AdditiveModel:
    """Bin edges and a table of values for each feature; a table for each pair, over coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        out = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            out += table[np.searchsorted(edges, x[:, k], side="right")]
        bins = [np.searchsorted(edges, x[:, k], side="right") for k, edges in enumerate(self.coarse)]
        for (i, j), table in self.pairs.items():
            out += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull**2 / (weight + 1.0)


def _shallow_tree(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values, per bin, of a tree with at most 2 ** depth leaves over ordered bins."""
    if depth and len(pull) > 1:
        left, left_weight = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
        gain = _gain(left, left_weight) + _gain(pull.sum() - left, weight.sum() - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(pull.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_shallow_tree(pull[:cut], weight[:cut], depth - 1), _shallow_tree(pull[cut:], weight[cut:], depth - 1)])
    return np.full(len(pull), pull.sum() / (weight.sum() + 1.0))


def _corner_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of a tree with one cut through each of two features, and what it gains."""
    def corners(x):
        s = x.cumsum(axis=0).cumsum(axis=1)
        a, b, c = s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1]
        return np.stack([a, b, c, s[-1, -1] - a - b - c])

    p, w = corners(pull), corners(weight)
    gain = _gain(p, w).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = p[:, i, j] / (w[:, i, j] + 1.0)
    out = np.empty_like(pull)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return out, float(gain[i, j])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 64, turns: int = 150, n_pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Fit the tables. Without both labels the score is their share everywhere."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    quantiles = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    edges, coarse = quantiles(bins), quantiles(12)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse)
    if len(np.unique(y)) < 2:
        return model
    place = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    wide = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, x.T)]
    out = np.full(len(y), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-out))
        return y - p, p * (1 - p)

    for _ in range(turns):
        for k, at in enumerate(place):
            pull, weight = slopes()
            table = rate * _shallow_tree(*(np.bincount(at, v, len(model.tables[k])) for v in (pull, weight)))
            model.tables[k] += table
            out += table[at]
    shape = lambda i, j: (len(coarse[i]) + 1, len(coarse[j]) + 1)
    grid = lambda i, j, v: np.bincount(wide[i] * shape(i, j)[1] + wide[j], v, np.prod(shape(i, j))).reshape(shape(i, j))
    pull, weight = slopes()
    gains = {(i, j): _corner_tree(grid(i, j, pull), grid(i, j, weight))[1] for i, j in combinations(range(x.shape[1]), 2) if min(shape(i, j)) > 1}
    for i, j in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[i, j] = np.zeros(shape(i, j))
    for _ in range(turns // 2):
        for (i, j), table in model.pairs.items():
            pull, weight = slopes()
            tree = rate * _corner_tree(grid(i, j, pull), grid(i, j, weight))[0]
            table += tree
            out += tree[wide[i], wide[j]]
    return model


def fit_from(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> AdditiveModel:
    """Fit the model on about ``rows`` labelled documents at most. ``labels`` has ``doc_id`` and the label, 0 or 1; rows with null are left out."""
    chosen = sampled(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("_label")), "doc_id", rows)
    found = with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["_label"]).collect()
    return fit(np.array([r[1] for r in found], float).reshape(-1, len(FEATURES)), np.array([r[0] for r in found], float))


def with_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    return extend(docs, "text", keep, "_features array<double>", lambda batch: [pa.array(list(features(batch.column(batch.num_columns - 1))), pa.list_(pa.float64()))])


def with_quality(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document and the score of its whole text, ``_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return extend(docs, "text", keep, "_score double", lambda batch: [shared.value.score(features(batch.column(batch.num_columns - 1)))])
