"""Pack documents into training sequences of fixed length: best-fit decreasing with certified bounds.

Pieces are dealt at random into groups of bounded size, and each group is
packed by best-fit decreasing. Dual feasible functions give a lower bound on a
group's number of sequences; a group that reaches it can't be packed better.
Sequences with room left, from the other groups and the last one of each
certified group, go into a pool, whose pieces are dealt and packed again. This
ends when a round saves no sequence; the better packing of each round stays.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import text_slices
from lumicat.llm.tables import stored
from lumicat.llm.token_ids import Encoder

#: Pieces in a group, about.
GROUP = 20_000
PIECES = "row long, doc_id {id}, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every whole text, each with ``end_id`` after its ids; only texts of more than ``capacity`` ids are cut."""

    def cut(batches):
        encoder = Encoder.shared(tokenizer)
        for batch in text_slices(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"), end_id)
            n = -(-counts // capacity)
            owner = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(counts[owner] - start, capacity)
            at = np.repeat(np.cumsum(counts) - counts, n) + start
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = [batch.column("doc_id").take(pa.array(owner)), piece.astype(np.int32), start, length, pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()).removeprefix("row long, ")
    return docs.select("doc_id", "text").mapInArrow(cut, schema).select(F.monotonically_increasing_id().alias("row"), "*")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's bin and place there, and the room left in each bin."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room they have
    some = 0  # bit r: there is a bin with room r
    order = np.argsort(-lengths, kind="stable")
    for k, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            b = open_at[left].pop()
            if not open_at[left]:
                some ^= 1 << left
        else:
            b, left = len(room), capacity
            room.append(capacity)
        bins[k], places[k] = b, capacity - left
        left -= length
        room[b] = left
        if left:
            open_at[left].append(b)
            some |= 1 << left
    return bins, places, np.array(room, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, by two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    best = -(-int(count @ size) // capacity)
    n, total = np.cumsum(count), np.cumsum(count * size)
    # Pieces above capacity - t count as whole bins, those below t as nothing, the others as they are.
    t = np.arange(1, capacity // 2 + 1)
    whole, middle = n[-1] - n[capacity - t], total[capacity - t] - total[t - 1]
    best = max(best, int((whole - -middle // capacity).max()) if len(t) else 0)
    # Sizes rounded to parts of k: exact multiples of capacity / (k + 1) keep their share, the others round down to parts of k.
    for k in range(1, 21):
        exact = size * (k + 1) % capacity == 0
        share = np.where(exact, size * k, size * (k + 1) // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int(count @ share) // (k * capacity)))
    return best


def _pack_round(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal the pieces into groups and pack each. ``pooled`` marks the pieces of sequences that another round may improve."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, places, room = best_fit_decreasing(lengths, capacity)
        pooled = room > 0
        if len(room) <= lower_bound(lengths, capacity):
            pooled = np.arange(len(room)) == np.argmax(room + pooled)
        group = table["group"][0].as_py()
        sequence = (turn << 56) + (group << 20) + bins
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(places)).append_column("pooled", pa.array(pooled[bins]))

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "pooled")]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    dealt = pieces.select(*columns, F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(pack, f"{schema}, sequence_id long, offset long, pooled boolean")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, group: int = GROUP) -> DataFrame:
    """A place in a sequence of at most ``capacity`` ids for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a piece of one id, the end id. Repeated rows are packed as
    often as they occur. Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before the piece), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (ids of the sequence before the piece; without gaps from 0).
    An empty table gives no rows.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer, end_id, capacity), "pieces")
    count = lambda df: df.agg(F.count("*"), F.countDistinct("sequence_id")).first()
    packed = stored(_pack_round(pieces, max(1, -(-pieces.count() // group)), 0, capacity), "packed-0")
    settled, turn = [], 0
    while True:
        pool = packed.filter("pooled")
        n, sequences = count(pool)
        if sequences < 2:
            break
        turn += 1
        again = stored(_pack_round(pool, -(-n // group), turn, capacity), f"packed-{turn}")
        if count(again)[1] >= sequences:
            break
        settled.append(packed.filter("not pooled"))
        packed = again
    for part in settled:
        packed = packed.unionByName(part)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
