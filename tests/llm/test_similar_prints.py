"""Groups of similar fingerprints."""

import random

import numpy as np
import xxhash

from lumicat.llm.similar_prints import fingerprint, linked_prints, links_within, similar_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, links=None):
    """The set of groups that small distances, or the given links, join; by comparing all pairs."""
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links if links is not None else [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2]:
        assert (a ^ b).bit_count() <= 2
        root[top(a)] = top(b)
    return {frozenset(q for q in prints if top(q) == top(p)) for p in prints}


def some_prints(seed, n):
    """Fingerprints around a few centres, and scattered ones."""
    draw = random.Random(seed)
    centres = [draw.getrandbits(64) for _ in range(3)]
    near = [draw.choice(centres) ^ sum(1 << k for k in draw.sample(range(64), draw.randint(0, 3))) for _ in range(n)]
    return sorted({*near, *(draw.getrandbits(64) for _ in range(n)), 0, (1 << 64) - 1, 1 << 63})


def test_fingerprints_follow_the_definition():
    for text in [None, "", "  \t ", "One", "one TWO", "a b c", "ÀB c D e " * 30, "x " * 70_000 + "y z"]:
        assert fingerprint(text.encode() if text is not None else None) == plain_fingerprint((text or "").replace("\t", " "))


def test_links_join_what_all_pairs_join():
    prints = some_prints(1, 300)
    links = links_within(np.array(prints, np.uint64))
    assert groups(prints, links) == groups(prints)
    assert len(links) == len(prints) - len(groups(prints))


def test_buckets_lose_no_link(spark):
    prints = some_prints(2, 300)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = linked_prints(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert groups(prints, [(u % (1 << 64), v % (1 << 64)) for u, v in found]) == groups(prints)


def test_groups_of_documents(spark):
    base = " ".join(f"word{k}" for k in range(3000))
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (2, "quite another text of some words"), (7, None), (8, "  "), (None, ""), (5, base)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, fingerprint string, root string")
    found = similar_groups(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 3), (3, 3), (9, 3), (2, 2), (7, 7), (8, 7), (None, 7)}
    assert similar_groups(docs.limit(0)).count() == 0


def test_many_copies_of_one_text(spark):
    docs = spark.range(100_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same text again', concat('text ', id, ' of ', id * 7)) AS text")
    found = similar_groups(docs).where("doc_id % 3 = 0").selectExpr("count(*)", "max(component_id)").first()
    assert tuple(found) == (33_334, 0)
