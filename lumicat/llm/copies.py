"""Find exact copies of texts by exchanging compressed fingerprints.

1. Each task hashes its texts and sends every owner, who holds a range of
   hashes, the sorted distinct ones as Golomb-Rice coded gaps.
2. An owner answers each list with a bitmap: which of its hashes others have too.
3. The tasks read the answers for their files and put forward only suspects.
   Suspects are grouped by their whole text, so equality is one of bytes.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
Lists and answers lie in the shared folder under the name of the input file, so
a repeated or moved task finds them again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import LOWER, text_slices, utf8
from lumicat.llm.tables import partitions, shared_filesystem, stored
from lumicat.session import new_run_dir

#: Hashes that an owner gets, about.
OWNED = 500_000


def encode_gaps(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values as Golomb-Rice coded gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values))))) if len(values) else 0
    tall = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(tall.sum()) + len(tall), np.uint8)
    unary[np.cumsum(tall + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head = np.array([len(values), width, len(unary)], "<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


def decode_gaps(data: bytes) -> np.ndarray:
    """The values that ``encode_gaps`` has coded."""
    n, width, bits = (int(x) for x in np.frombuffer(data, "<u4", 3))
    cut = 12 + -(-bits // 8)
    tall = np.diff(np.flatnonzero(np.unpackbits(np.frombuffer(data[12:cut], np.uint8), count=bits)), prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(data[cut:], np.uint8), count=n * width).reshape(n, width).astype(np.uint64)
    low = (low << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((tall.astype(np.uint64) << np.uint64(width)) + low, dtype=np.uint64)


def _bodies(texts: pa.Array) -> list[bytes]:
    flat, offsets = utf8(texts)
    data = LOWER[flat].tobytes()
    return [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u8")[::4].astype(np.uint64)


def _send_lists(docs: DataFrame, owners: int, folder: str) -> None:
    """Step 1: a list for each input file, task and owner."""
    shift = np.uint64(64 - owners.bit_length() + 1)

    def send(batches):
        seen: dict[str, list[np.ndarray]] = {}
        for batch in text_slices(batches, "text"):
            hashes = _hashes([hashlib.sha256(x).digest() for x in _bodies(batch.column("text"))])
            files = batch.column("file").dictionary_encode()
            for k, file in enumerate(files.dictionary.to_pylist()):
                seen.setdefault(file, []).append(hashes[files.indices.to_numpy() == k])
        for file, parts in seen.items():
            values, times = np.unique(np.concatenate(parts), return_counts=True)
            to = (values >> shift).astype(np.int64) if owners > 1 else np.zeros(len(values), np.int64)
            edges = np.flatnonzero(np.diff(to, prepend=-1, append=owners))
            for a, b in zip(edges[:-1], edges[1:]):
                row = {"file": [file], "owner": [int(to[a])], "hashes": [encode_gaps(values[a:b])], "repeated": [np.packbits(times[a:b] > 1).tobytes()]}
                yield pa.RecordBatch.from_pydict(row, pa.schema([("file", pa.string()), ("owner", pa.int64()), ("hashes", pa.binary()), ("repeated", pa.binary())]))

    lists = docs.select("text", _file().alias("file")).mapInArrow(send, "file string, owner long, hashes binary, repeated binary")
    lists.write.partitionBy("file").parquet(folder)


def _file():
    return F.lower(F.hex(F.xxhash64(F.input_file_name())))


def _answer_lists(lists: DataFrame, folder: str) -> None:
    """Step 2: with each list, the bitmap of those hashes that occur more than once."""

    def answer(table: pa.Table) -> pa.Table:
        values = [decode_gaps(x) for x in table["hashes"].to_pylist()]
        own = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)).astype(bool) for x, v in zip(table["repeated"].to_pylist(), values)]
        distinct, times = np.unique(np.concatenate(values), return_counts=True)
        common = distinct[times > 1]
        bitmaps = [np.packbits(r | np.isin(v, common, assume_unique=True)).tobytes() for v, r in zip(values, own)]
        some = pa.array([any(x) for x in bitmaps])
        return pa.table({"file": table["file"], "hashes": table["hashes"], "bitmap": pa.array(bitmaps, pa.binary())}).filter(some)

    answers = lists.groupBy("owner").applyInArrow(answer, "file string, hashes binary, bitmap binary")
    answers.repartition("file").write.partitionBy("file").parquet(folder)  # one file for each input file, however many owners answer


def _mark_suspects(docs: DataFrame, answers: str) -> DataFrame:
    """Step 3: a row for every document, with the whole lower-cased text of those whose hash occurs more than once."""

    def read(file: str) -> np.ndarray:
        import pyarrow.parquet as pq
        from pyarrow import fs

        filesystem, root = shared_filesystem(answers)
        found = [np.zeros(0, np.uint64)]
        for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/file={file}", allow_not_found=True)):
            if entry.path.endswith(".parquet"):
                table = pq.ParquetFile(filesystem.open_input_file(entry.path)).read()
                for hashes, bitmap in zip(table["hashes"].to_pylist(), table["bitmap"].to_pylist()):
                    values = decode_gaps(hashes)
                    found.append(values[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(values)).astype(bool)])
        return np.unique(np.concatenate(found))

    def mark(batches):
        suspects: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            bodies = _bodies(batch.column("text"))
            digests = [hashlib.sha256(x).digest() for x in bodies]
            hashes, files = _hashes(digests), batch.column("file").dictionary_encode()
            suspect = np.zeros(len(hashes), bool)
            for k, file in enumerate(files.dictionary.to_pylist()):
                if file not in suspects:
                    suspects[file] = read(file)
                suspect |= np.isin(hashes, suspects[file]) & (files.indices.to_numpy() == k)
            shown = pa.array([x if s else None for x, s in zip(bodies, suspect.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array([x.hex() for x in digests]), shown], ["doc_id", "text_key", "text_sha256", "body"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, text_sha256 string, body binary"
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", _file().alias("file"))
    return source.mapInArrow(mark, schema).select(F.monotonically_increasing_id().alias("row"), "*")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row, the copy of its text that stays: the one with the largest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. It is read
    twice; unless it comes straight from files, it is stored first. Columns:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``text_key`` (the hash of the text as given). If the largest ``doc_id``
    occurs more than once in a group, one of these rows is kept. Null ids count as the
    smallest. An empty table gives no rows.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    if not docs.where(F.input_file_name() == "").isEmpty():
        docs = stored(docs, "texts")
    owners = 1 << (max(partitions(spark), docs.count() // OWNED) - 1).bit_length()
    lists, answers = new_run_dir(spark, "fingerprint-lists"), new_run_dir(spark, "fingerprint-answers")
    _send_lists(docs, owners, lists)
    _answer_lists(spark.read.schema("owner long, hashes binary, repeated binary, file string").parquet(lists), answers)
    marked = stored(_mark_suspects(docs, answers), "copy-suspects")
    alone = marked.where("body is null").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256", "text_key")
    groups = marked.where("body is not null").groupBy("text_sha256", "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("body")
    members = marked.where("body is not null").drop("body").join(stored(groups, "copy-groups"), "text_sha256")
    stays = members.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("text_sha256").agg(F.min("row").alias("keep_row"))
    members = members.join(stays, "text_sha256").withColumn("kept", F.col("row") == F.col("keep_row"))
    return alone.unionByName(members.select(*alone.columns))


def rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``text_key``, each once, with all their columns."""
    wanted = kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(wanted["_id"]) & (F.xxhash64(docs["text"]) == wanted["_key"])
    return docs.join(wanted, same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return rows_of(docs, exact_copies(docs).where("kept"))
