"""Arrow helpers for tasks that read texts: slices of bounded size, UTF-8 buffers, words, ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that a task handles at once; a longer single text is handled alone.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that ``column`` holds at most ``most`` bytes or one row."""
    for batch in batches:
        ends = np.cumsum(sizes(batch.column(column)))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; null counts as empty."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after the other, and the n + 1 offsets between them; null counts as empty."""
    import pyarrow.compute as pc

    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


_BYTES = np.arange(256)
#: A-Z as a-z, other bytes as they are.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words: digits, letters and all of any character outside ASCII.
_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def word_edges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z lower-cased, the first byte of each word, the byte after it, and each text's number of words.

    A word is a longest run of digits, letters and characters outside ASCII.
    """
    flat, offsets = utf8(texts)
    flat = LOWER[flat]
    inside = _WORD[flat]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(flat))]  # a word ends where its text does
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return flat, starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one text after the other, and each text's number of words."""
    flat, starts, ends, counts = word_edges(texts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(flat[_WORD[flat]])), counts


def extend(df: DataFrame, text: str, keep: list[str], added: str, add: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """The columns ``keep`` of every row, and those that ``add`` makes from slices of rows.

    ``add`` gets slices with ``keep`` and ``text`` by position: ``keep`` first, ``text`` last.
    The added columns' names must not occur in ``keep``.
    """
    source = df.select(*keep, df[text].alias("__text"))
    new = T._parse_datatype_string(added)

    def run(batches):
        for batch in text_slices(batches, "__text"):
            arrays = batch.columns[:-1] + [a if isinstance(a, (pa.Array, pa.ChunkedArray)) else pa.array(a) for a in add(batch)]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], *new.names])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *new.fields]))
