"""Find benchmark passages in documents: Wu-Manber search for many word windows at once.

Texts are compared as words: longest runs of digits, letters and characters
outside ASCII, with A-Z lower-cased. An item's windows are its runs of
``WINDOW`` words; an item with fewer words is one window. The search looks at a
block of words at a time. A shift table says how far the next place lies where
that block could belong to a window; most places are never looked at. Where
the shift is 0, the windows that end in this block are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import extend, spans, words
from lumicat.llm.tables import numbered, stored

WINDOW = 13
#: Characters of benchmark text searched for in one pass; more items take more passes over the documents.
PASS_CHARS = 16_000_000
#: A text is contaminated if at least one word in so many is hit.
ONE_IN = 20
#: Words that one cursor scans; all cursors of a slice move together.
STRETCH = 512
_SHIFTS = 1 << 20


class Windows:
    """Windows of one length, with the tables that the search needs. Words are numbers from 0 to ``vocabulary`` - 1."""

    def __init__(self, windows: np.ndarray, owners: np.ndarray, vocabulary: int):
        self.length = windows.shape[1]
        self.block = min(3, self.length)
        self.base = vocabulary + 1
        ends = self._blocks(windows.reshape(-1)).reshape(windows.shape)[:, self.block - 1 :]
        self.shift = np.full(_SHIFTS, self.length - self.block + 1, np.uint8)
        for k in range(ends.shape[1]):  # the last block comes last and has shift 0
            self.shift[self._slot(ends[:, k])] = np.minimum(self.shift[self._slot(ends[:, k])], ends.shape[1] - 1 - k)
        order = np.argsort(ends[:, -1], kind="stable")
        self.windows, self.owners, self.suffix = windows[order], owners[order], ends[order, -1]

    def _blocks(self, text: np.ndarray) -> np.ndarray:
        """A number for the block of words that ends at each word."""
        out = text.astype(np.uint64)
        for k in range(1, self.block):
            out[k:] += text[:-k].astype(np.uint64) * np.uint64(pow(self.base, k, 1 << 64))
        return out

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def find(self, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start of each occurrence, and its item. ``first``: for each word, where its text starts."""
        blocks = self._blocks(text)
        at = np.arange(self.length - 1, len(text), STRETCH)
        stop = np.minimum(at + STRETCH, len(text))
        shifts = self.shift
        found = []
        while len(at):
            shift = shifts[self._slot(blocks[at])].astype(np.int64)
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        ends = ends[ends - self.length + 1 >= first[ends]]
        low, high = (np.searchsorted(self.suffix, blocks[ends], side) for side in ("left", "right"))
        place, window = np.repeat(ends, high - low) - self.length + 1, spans(low, high - low)
        same = np.ones(len(place), bool)
        for k in range(self.length):
            same[same] = text[place[same] + k] == self.windows[window[same], k]
        return place[same], self.owners[window[same]]


def item_windows(ids: list[str], texts: list[str | None], window: int = WINDOW) -> tuple[pa.Array, list[Windows]]:
    """The vocabulary of the items and their distinct windows, by length."""
    flat, counts = words(pa.array(texts, pa.string()))
    coded = flat.dictionary_encode()
    text, starts = coded.indices.to_numpy().astype(np.int64), np.cumsum(counts) - counts
    out = []
    for length in np.unique(np.minimum(counts[counts > 0], window)):
        own = np.flatnonzero(np.minimum(counts, window) == length)
        n = counts[own] - length + 1
        rows = text[spans(starts[own], n)[:, None] + np.arange(length)]
        pairs = np.unique(np.column_stack([rows, np.repeat(own, n)]), axis=0)
        out.append(Windows(pairs[:, :-1], pairs[:, -1], len(coded.dictionary)))
    return coded.dictionary, out


def _passes(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if ids and size + len(row[1] or "") > PASS_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, and what its whole text shares with the benchmark.

    ``docs`` needs ``text``, ``benchmark`` ``item_id`` and ``text``. Added columns:
    ``_n_words``, ``_n_hit`` (words inside any occurrence of a window), ``_items``
    (ids of the items with occurring windows, sorted as strings; a null id is
    the empty string). A null text has no words. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    state = docs.select(*keep, docs[text].alias("_text"), F.lit(None).cast("binary").alias("_hits"), F.array().cast("array<string>").alias("_items"))
    passes = _passes(benchmark)
    now = next(passes)
    while now:
        following = next(passes, None)
        shared = spark.sparkContext.broadcast((now[0], *item_windows(*now, window)))
        last = following is None

        def search(batch: pa.RecordBatch, shared=shared, last=last) -> list:
            import pyarrow.compute as pc

            ids, vocabulary, tables = shared.value
            flat, counts = words(batch.column(batch.num_columns - 1))
            text = pc.fill_null(pc.index_in(flat, vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(counts)
            first = np.repeat(ends - counts, counts)
            edges = np.zeros(len(text) + 1, np.int64)
            doc_item = []
            for table in tables:
                place, item = table.find(text, first)
                np.add.at(edges, place, 1)
                np.add.at(edges, place + table.length, -1)
                doc_item.append(np.unique(np.column_stack([np.searchsorted(ends, place, "right"), item]), axis=0))
            hit = np.cumsum(edges[:-1]) > 0
            named: dict[int, set[str]] = {}
            for doc, item in np.concatenate(doc_item).tolist() if doc_item else []:
                named.setdefault(doc, set()).add(ids[item])
            before_hits, before_items = (batch.column(batch.num_columns - k).to_pylist() for k in (3, 2))
            for k, bits in enumerate(before_hits):
                if bits is not None:
                    hit[ends[k] - counts[k] : ends[k]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=int(counts[k])).astype(bool)
            items = pa.array([sorted(named.get(k, set()) | set(old)) for k, old in enumerate(before_items)], pa.list_(pa.string()))
            if not last:
                return [pa.array([np.packbits(hit[e - n : e]).tobytes() for e, n in zip(ends, counts)], pa.binary()), items]
            total = np.concatenate([[0], np.cumsum(hit)])
            return [counts, total[ends] - total[ends - counts], items]

        if last:
            return extend(state, "_text", [*keep, "_hits", "_items"], "_n_words long, _n_hit long, _found array<string>", search).drop("_hits", "_items").withColumnRenamed("_found", "_items")
        state = extend(state, "_text", [*keep, "_text", "_hits", "_items"], "_h binary, _i array<string>", search)
        state = stored(state.drop("_hits", "_items").withColumnsRenamed({"_h": "_hits", "_i": "_items"}), "benchmark-pass")
        now = following


def contaminated():
    """Whether ``find_passages`` has found enough of a document in the benchmark."""
    return (F.col("_n_hit") > 0) & (ONE_IN * F.col("_n_hit") >= F.col("_n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    plain, text = numbered(docs)
    return find_passages(plain, benchmark, plain.columns, text=text).where(~contaminated()).select(*plain.columns).toDF(*docs.columns)
