"""Group near copies of texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits. Each is the majority vote of that bit in the
hashes of its three-word shingles, repeats included. Texts whose fingerprints differ
in at most ``APART`` bits are linked; a group is all that links join.

1. Equal fingerprints become one, so copies never meet in a bucket.
2. Fingerprints are cut into eight bytes. Two that differ in at most two bits have
   six equal bytes, whichever these are, so each fingerprint enters the bucket of every
   choice of six. A bucket cannot hold more than 65,536 different fingerprints.
3. For the members of a bucket, a table holds the Hamming distances to ``PIVOTS``
   reference fingerprints. By the triangle inequality, two fingerprints whose
   distances to any reference differ by more than ``APART`` are not linked. Only pairs
   that all references leave over are compared.
4. A search from member to member gives a link for each newly reached one, and not
   each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import text_slices
from lumicat.llm.components import components
from lumicat.llm.tables import stored

SHINGLE = 3
APART = 2
PIVOTS = 32
#: Shingles that are hashed before their bits are counted.
_AT_ONCE = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text in UTF-8: its lower-cased words lie between spaces, tabs and line ends.

    A text of one or two words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - SHINGLE + 1, 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, n, _AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[k : k + _AT_ONCE], ends[k : k + _AT_ONCE])]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in text_slices(batches, "text"):
            found = np.array([fingerprint(x) for x in batch.column("text").cast(pa.large_binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def links_within(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all of the different ``prints`` which chains of small distances join: one less than the size of each group."""
    table = np.bitwise_count(prints[:, None] ^ _REFERENCES[None, :]).astype(np.int8)
    links = []
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = left
            for pivot in range(PIVOTS):  # most pairs are out after a few references
                near = near[np.abs(table[near, pivot] - table[one, pivot]) <= APART]
                if not len(near):
                    break
            near = near[np.bitwise_count(prints[near] ^ prints[one]) <= APART]
            links += [(int(prints[one]), int(prints[k])) for k in near]
            reached += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("prints")
        flat, edges = column.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        found = []
        two = np.diff(edges) == 2  # nearly all buckets
        a, b = flat[edges[:-1][two]], flat[edges[:-1][two] + 1]
        gap = np.abs(np.bitwise_count(a[:, None] ^ _REFERENCES).astype(np.int8) - np.bitwise_count(b[:, None] ^ _REFERENCES).astype(np.int8)).max(axis=1, initial=0)
        a, b = a[gap <= APART], b[gap <= APART]
        near = np.bitwise_count(a ^ b) <= APART
        for k in np.flatnonzero(~two):
            found += links_within(flat[edges[k] : edges[k + 1]])
        more = np.array(found, np.uint64).reshape(-1, 2)
        u, v = np.concatenate([a[near], more[:, 0]]), np.concatenate([b[near], more[:, 1]])
        yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links ``(u, v)`` that join all linked ones of the distinct values of ``fingerprint``."""
    byte = lambda k: F.lit((0xFF << 8 * k) - (1 << 64 if k == 7 else 0)).cast("long")
    keys = []
    for number, changed in enumerate(combinations(range(8), 2)):
        same = F.col("fingerprint")
        for k in changed:
            same = same.bitwiseAND(F.bitwise_not(byte(k)))
        keys.append(F.struct(F.lit(number).cast("byte").alias("choice"), same.alias("same")))
    buckets = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).groupBy("key").agg(F.collect_list("fingerprint").alias("prints"))
    return buckets.where(F.size("prints") > 1).select("prints").mapInArrow(_bucket_links, "u long, v long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``; others are ignored): ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is a long whose bits count as unsigned; ``component_id`` is the smallest
    ``doc_id`` of the row's group. Null texts count as empty; all texts without words are
    equal. Rows with the same ``doc_id`` keep a row each. A null ``doc_id`` only names a group
    that has no other. An empty table gives no rows.
    """
    prints = stored(_fingerprints(docs), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = components(linked_prints(distinct)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    placed = stored(placed, "fingerprint-groups")
    named = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(placed.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
