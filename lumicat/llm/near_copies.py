"""Group near copies of texts: ProbMinHash signatures, banding, and a check of the shingles themselves.

Two texts are linked if they share at least ``SIMILAR`` of their distinct shingles
of ``SHINGLE`` words; a group is all that links join. Words are longest runs of
digits, letters and characters outside ASCII, with A-Z lower-cased.

1. Each distinct shingle's arrivals form a Poisson process; an arrival goes to a
   random register, which keeps the earliest. A shingle stops once its next
   arrival is later than all that the registers hold. In most registers all
   have the same rate, so that two texts agree in one as often as the similarity
   that is checked. In the others a shingle's rate is how often the text has it:
   texts that repeat the same passages meet there too.
2. Bands of registers are keys. In each bucket of texts that share a key, all
   texts are compared with one of them.
3. Texts of a bucket that this leaves apart are compared with each other, in
   tiles of bounded size: from the most typical text on, each comparison is with
   all texts not yet joined to it, so that a large group needs few of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import spans, text_slices, word_edges
from lumicat.llm.components import components
from lumicat.llm.copies import rows_of
from lumicat.llm.tables import stored

SHINGLE = 5
SIMILAR = 0.8
#: Bands whose shingles have equal rates, bands where repeated ones have higher rates, and registers of each.
BANDS, REPEAT_BANDS, ROWS = 20, 4, 5
#: Texts of a bucket that one tile holds, about.
TILE = 1000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0x5851F42D4C957F2D
_MOST = np.uint64(np.iinfo(np.uint64).max)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and each text's number of words."""
    flat, starts, ends, counts = word_edges(texts)
    powers = np.full(len(flat) + 1, _FACTOR, np.uint64)
    back = np.full(len(flat) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)), counts


def shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, 40-bit hash and number of occurrences of the distinct shingles; a text of fewer words has one shingle, all its words."""
    n = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n)
    at = spans(np.cumsum(counts) - counts, n)
    value = np.zeros(len(at), np.uint64)
    ends = np.cumsum(counts)[text]
    for k in range(SHINGLE):
        there = at + k < ends
        value[there] = value[there] * _ODD + hashes[at[there] + k]
    keys, times = np.unique((text.astype(np.uint64) << np.uint64(40)) | (_mixed(value) >> np.uint64(24)), return_counts=True)
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1), times


def signatures(text: np.ndarray, shingle: np.ndarray, rate: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures: for every text the low 32 bits of the shingle that came first in each register.

    Two texts agree in a register with the probability Jaccard similarity of their rates.
    """
    rate = rate.astype(np.float32)
    held = np.full(n_texts * registers, _MOST)
    time = np.zeros(len(text), np.float32)
    turn = 0
    while len(text):
        turn += 1
        random = _mixed(shingle * np.uint64(2) + np.uint64((turn * int(_ODD) + registers) % (1 << 64)))
        wait = -np.log1p(-(random >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24))
        time = time + np.maximum(wait, np.float32(1e-9)) / rate
        register = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(held, text * registers + register, (time.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (shingle & np.uint64(0xFFFFFFFF)))
        latest = (held.reshape(n_texts, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = time.view(np.uint32) < latest[text]
        text, shingle, rate, time = text[going], shingle[going], rate[going], time[going]
    return (held & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_texts, registers)


def _prints(docs: DataFrame) -> DataFrame:
    """A row for every document; the first of each task with its words also has the keys of its bands and its shingles."""

    def run(batches):
        seen: set[bytes] = set()
        for batch in text_slices(batches, "text"):
            hashes, counts = word_hashes(batch.column("text"))
            ends = np.cumsum(counts).tolist()
            data = hashes.tobytes()
            words = [hashlib.blake2b(data[8 * (e - n) : 8 * e], digest_size=16).digest() if n else None for e, n in zip(ends, counts.tolist())]
            new = np.zeros(len(words), bool)
            for k, key in enumerate(words):
                if key is not None and key not in seen:
                    seen.add(key)
                    new[k] = True
            own = np.flatnonzero(new)
            text, shingle, times = shingles(hashes[spans((np.cumsum(counts) - counts)[own], counts[own])], counts[own])
            even = signatures(text, shingle, np.ones(len(text)), len(own), BANDS * ROWS)
            repeated = signatures(text, shingle, times, len(own), REPEAT_BANDS * ROWS)
            bands = np.concatenate([even, repeated], axis=1).reshape(len(own), BANDS + REPEAT_BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]).copy()
            for k in range(ROWS):
                keys = _mixed(keys * _ODD + bands[:, :, k])
            edges = np.searchsorted(text, np.arange(len(own) + 1))
            sets, band_keys = [None] * len(words), [None] * len(words)
            for k, a, b, row in zip(own.tolist(), edges[:-1], edges[1:], keys.view(np.int64)):
                sets[k], band_keys[k] = shingle[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes(), row
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(words, pa.binary()), pa.array(band_keys, pa.list_(pa.int64())), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "words", "bands", "shingles"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, words binary, bands array<long>, shingles binary"
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema).select(F.monotonically_increasing_id().alias("row"), "*")


def _shingle_set(data: bytes) -> np.ndarray:
    """The sorted shingles, from five bytes each."""
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").reshape(-1)


def _similar(one: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``one`` is similar to each of the sets that ``others`` holds one after the other."""
    place = np.minimum(np.searchsorted(one, others), len(one) - 1)
    before = np.concatenate([[0], np.cumsum(one[place] == others)])
    ends = np.cumsum(sizes)
    common = before[ends] - before[ends - sizes]
    return common >= SIMILAR * (len(one) + sizes - common)


def _checked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` whose shingle sets are similar."""

    def check(batches):
        for batch in batches:
            same = [bool(_similar(_shingle_set(a), b := _shingle_set(x), np.array([len(b)]))[0]) for a, x in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            yield batch.select(["u", "v"]).filter(pa.array(same, pa.bool_()))

    one, other = (sets.select(F.col("row").alias(k), F.col("shingles").alias(x)) for k, x in (("u", "a"), ("v", "b")))
    enough = F.least(F.length("a"), F.length("b")) >= SIMILAR * F.greatest(F.length("a"), F.length("b"))
    return pairs.join(other, "v").join(one, "u").where(enough).select("u", "v", "a", "b").mapInArrow(check, "u long, v long")


def links_between(rows: np.ndarray, group: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all texts of ``rows`` which similarity joins, given that those of one ``group`` are joined."""
    sizes, flat = np.array([len(x) for x in sets]), np.concatenate(sets)
    ends = np.cumsum(sizes)
    _, place, times = np.unique(flat, return_inverse=True, return_counts=True)
    typical = np.add.reduceat(times[place].astype(float), ends - sizes) / sizes
    group = group.copy()
    found = []
    for k in np.argsort(-typical, kind="stable"):
        apart = np.flatnonzero(group != group[k])
        if not len(apart):
            break
        near = apart[_similar(sets[k], flat[spans((ends - sizes)[apart], sizes[apart])], sizes[apart])]
        for other in near[np.unique(group[near], return_index=True)[1]]:
            found.append((int(rows[k]), int(rows[other])))
            group[group == group[other]] = group[k]
    return found


def _apart(buckets: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts that share a bucket of three or more and that no link joins so far."""
    members = buckets.where("size > 2").join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    split = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("same"))
    once = split.where("low < high").groupBy("same", "n").agg(F.min("key").alias("key"))  # many bands give the same bucket
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    placed = members.drop("size").join(once.select("key", tiles.alias("tiles")), "key").withColumn("own", F.pmod(F.xxhash64("row"), "tiles").cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("key", "row", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(sets, "row")

    def link(table: pa.Table) -> pa.Table:
        found = links_between(table["row"].to_numpy(), table["root"].to_numpy(), [_shingle_set(x) for x in table["shingles"].to_pylist()])
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})

    return dealt.groupBy("key", "i", "j").applyInArrow(link, "u long, v long")


def near_copies(docs: DataFrame) -> DataFrame:
    """For every row, the near copy of its text that stays: the one of its group with the largest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Columns:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and ``text_key`` (the hash of
    the text as given). Texts with the same words are one text; a text without
    words, null included, is a group of its own. If the largest ``doc_id`` occurs more
    than once in a group, one of these rows is kept. An empty table gives no rows.
    """
    prints = stored(_prints(docs.select("doc_id", "text")), "prints")
    texts = stored(prints.where("words is not null").groupBy("words").agg(F.min("row").alias("text")), "distinct-texts")
    distinct = prints.join(texts.select(F.col("text").alias("row")), "row", "left_semi")
    sets = distinct.select("row", "shingles")
    keys = stored(distinct.select("row", F.explode("bands").alias("key")), "bands")
    shared = keys.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(keys.join(shared, "key"), "buckets")
    pairs = buckets.where("row <> first").select(F.col("first").alias("u"), F.col("row").alias("v")).distinct()
    links = stored(_checked(pairs, sets), "links")
    roots = components(links)
    more = stored(_apart(buckets.drop("first"), roots, sets), "links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).union(more))
    texts = texts.join(roots.withColumnRenamed("node", "text"), "text", "left").select("words", F.coalesce("root", "text").alias("group"))
    members = stored(prints.select("row", "doc_id", "text_key", "words").join(texts, "words", "left").select("row", "doc_id", "text_key", F.coalesce("group", "row").alias("group")), "members")
    groups = members.groupBy("group").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    members = members.join(groups, "group")
    stays = members.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("group").agg(F.min("row").alias("keep_row"))
    return members.join(stays, "group").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    return rows_of(docs, near_copies(docs).where("kept"))
