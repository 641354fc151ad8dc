"""Token ids in compressed files: patched frame-of-reference blocks.

A block holds ``BLOCK`` ids. Its minimum is subtracted, and the differences are
packed at the width that fits most of them; the others are exceptions, kept in
a list of positions and values. A file ends with the start of every block and
the ids and lengths of its documents, so a reader decodes only what it needs:

    blocks | index (Arrow) | documents (Arrow) | index at, documents at (int64) | MAGIC

Executors write the files themselves to the shared folder. Names are unique and
only those in the manifest count, so a repeated task leaves no wrong file behind.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lumicat.llm.arrow import text_slices
from lumicat.llm.tables import partitions, shared_filesystem, stored
from lumicat.llm.token_ids import Encoder
from lumicat.session import new_run_dir

MAGIC = b"PFORIDS1"
#: Ids in a block, a multiple of 64.
BLOCK = 1024
#: Share of a block's ids that fit the packed width; the others are exceptions.
FITTING = 0.95
#: Ids in a file; a longer single document has a file of its own.
FILE_IDS = 2 << 20


def _width(values: np.ndarray) -> np.ndarray:
    """Bits that each value takes."""
    return np.searchsorted(1 << np.arange(33, dtype=np.int64), values, side="right")


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below 2 ** width as rows of 64-bit words."""
    lanes = values.reshape(len(values), -1, 64).astype(np.uint64)
    words = np.zeros((*lanes.shape[:2], width), np.uint64)
    for k in range(64 * bool(width)):
        word, shift = divmod(k * width, 64)
        words[:, :, word] |= lanes[:, :, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= lanes[:, :, k] >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The values that ``pack`` has packed."""
    out = np.zeros((len(words), BLOCK // 64, 64), np.uint64)
    words = words.reshape(len(words), BLOCK // 64, width)
    for k in range(64 * bool(width)):
        word, shift = divmod(k * width, 64)
        out[:, :, k] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, :, k] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << width) - 1)).reshape(len(words), BLOCK)


def encode_file(ids: np.ndarray, documents: pa.Table) -> bytes:
    """The bytes of a file with these ids; ``documents`` has ``doc_id`` and ``n_tokens`` in the order of the ids."""
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1] if len(ids) else 0, np.uint32)).reshape(-1, BLOCK).astype(np.int64)
    least = blocks.min(axis=1, initial=1 << 32)
    above = blocks - least[:, None]
    fit = int(FITTING * (BLOCK - 1))
    widths = _width(np.partition(above, fit, axis=1)[:, fit])
    outlying = above >= (1 << widths)[:, None]
    payload: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        for k, words in zip(own, pack(np.where(outlying[own], 0, above[own]), int(width))):
            payload[k] = words.tobytes()
    exceptions = outlying.sum(axis=1)
    for k in np.flatnonzero(exceptions):
        at = np.flatnonzero(outlying[k])
        payload[k] += at.astype("<u2").tobytes() + above[k, at].astype("<u4").tobytes()
    sizes = np.fromiter(map(len, payload), np.int64, len(payload))
    index = pa.table({"start": np.cumsum(sizes) - sizes, "least": least, "width": widths.astype(np.uint8), "exceptions": exceptions.astype(np.uint16)})
    body = b"".join(payload)
    parts = [body, _table_bytes(index), _table_bytes(documents)]
    return b"".join(parts) + np.array([len(body), len(body) + len(parts[1])], "<i8").tobytes() + MAGIC


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFile:
    """Reads a file of ``encode_file``, whole or from any position."""

    def __init__(self, data: bytes):
        if data[-8:] != MAGIC:
            raise ValueError("not a token file")
        index_at, documents_at = np.frombuffer(data[-24:-8], "<i8")
        self.data = data
        index = pa.ipc.open_stream(data[index_at:documents_at]).read_all()
        self.start, self.least, self.width, self.exceptions = (index[c].to_numpy() for c in ("start", "least", "width", "exceptions"))
        self.documents = pa.ipc.open_stream(data[documents_at:-24]).read_all()

    def ids(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start``; only their blocks are decoded."""
        first, last = start // BLOCK, -(-(start + length) // BLOCK)
        out = np.empty((last - first, BLOCK), np.uint32)
        for width in np.unique(self.width[first:last]):
            own = first + np.flatnonzero(self.width[first:last] == width)
            size = BLOCK // 8 * int(width)
            words = np.frombuffer(b"".join(self.data[s : s + size] for s in self.start[own]), "<u8").reshape(len(own), -1)
            out[own - first] = unpack(words, int(width)) + self.least[own, None].astype(np.uint64)
        for k in first + np.flatnonzero(self.exceptions[first:last]):
            n, at = int(self.exceptions[k]), int(self.start[k]) + BLOCK // 8 * int(self.width[k])
            places = np.frombuffer(self.data, "<u2", n, at)
            out[k - first, places] = np.frombuffer(self.data, "<u4", n, at + 2 * n) + np.uint32(self.least[k])
        return out.reshape(-1)[start - first * BLOCK :][:length]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``doc_id``; the manifest of the files.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has only the end id, rows with a null ``doc_id`` come first, and
    rows that share one come in the order of their texts. Columns: ``path``,
    ``part`` and ``number`` (the files' order), ``n_documents``, ``start`` (ids in
    all files before), ``n_tokens``. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")

    def write(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        filesystem, root = shared_filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        encoder = Encoder.shared(tokenizer)
        held, n, number = [], 0, 0

        def flush():
            ids, documents = np.concatenate([x for x, _ in held]), pa.concat_tables(x for _, x in held)
            path = f"{root}/part-{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            with filesystem.open_output_stream(path) as out:
                out.write(encode_file(ids, documents))
            row = {"path": [path], "part": [part], "number": [number], "n_documents": [len(documents)], "n_tokens": [len(ids)]}
            return pa.RecordBatch.from_pydict(row, pa.schema([("path", pa.string()), *((c, pa.int64()) for c in ("part", "number", "n_documents", "n_tokens"))]))

        for piece in text_slices(batches, "text"):
            ids, counts = encoder.encode(piece.column("text"), end_id)
            if held and n + len(ids) > FILE_IDS:
                yield flush()
                held, n, number = [], 0, number + 1
            held.append((ids, pa.table({"doc_id": piece.column("doc_id"), "n_tokens": counts})))
            n += len(ids)
        if held:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, "path string, part long, number long, n_documents long, n_tokens long"), "token-manifest")
    before = W.orderBy("part", "number").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per document, decoded from the files: ``doc_id``, ``start``, ``n_tokens`` and the ids' CRC-32."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                filesystem, path = shared_filesystem(path)
                with filesystem.open_input_stream(path) as source:
                    file = TokenFile(source.read())
                counts = file.documents["n_tokens"].to_numpy()
                ends = np.cumsum(counts)
                data = memoryview(file.ids(0, int(ends[-1])).astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                out = pa.table({"doc_id": file.documents["doc_id"], "start": start + ends - counts, "n_tokens": counts, "ids_crc32": pa.array(crc, pa.int64())})
                yield from out.to_batches()

    files = manifest.select("path", "start").repartition(partitions(manifest.sparkSession), "path")
    return files.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
