"""Text operators against plain versions, exact round trips and held-out rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumicat.llm import contamination, copies, jobs, language, main_text, near_copies, packing, personal_data, samples, token_files, url_filter
from lumicat.llm.components import components
from lumicat.llm.token_ids import Encoder, tokenizer_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ", "\n\n", "?!", "One", "one", "ONE", "É,é.", "😀 don't 12,5 x", "a" * 5000, "Une tête d'étude. Ça?", "été,", "one two three four five six"]


def texts(n, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    own = texts(60)
    return list(enumerate(ODD + own + own[:5] + [own[7].upper()] + [" ".join(own[0].split()[:1000] * 30)]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, kept string, score int, sequence_id int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def expected_ids(rows, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id], "<u4") for i, t in rows}


def test_token_files_hold_every_id(rows, docs, empty):
    found = token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path(), 2)).orderBy("doc_id").collect()
    start = 0
    for row, (i, ids) in zip(found, sorted(expected_ids(rows, 2).items()), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer_path(), 2)).count() == 0


def test_added_tokens_are_encoded_as_one():
    import pyarrow as pa

    # Made-up texts with a tokenizer's own marks.
    marked = ["One<|endoftext|>two", "plain text", "<|startoftext|>", "<|endoftext|> A <|endoftext|>", None, "<|ENDOFTEXT|> <|endoftext |>", "end"]
    ids, counts = Encoder.shared(tokenizer_path()).encode(pa.array(marked), 2)
    want = list(expected_ids(enumerate(marked), 2).values())
    assert counts.tolist() == [len(x) for x in want] and ids.tolist() == np.concatenate(want).tolist()
    assert 49407 in want[0]


def test_token_file_blocks_round_trip():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    for ids in (np.zeros(0), np.full(5, 7), rng.integers(0, 50_000, 5000), np.where(rng.random(3000) < 0.02, 4_000_000_000, rng.integers(90, 99, 3000))):
        ids = ids.astype(np.uint32)
        file = token_files.TokenFile(token_files.encode_file(ids, pa.table({"doc_id": [1], "n_tokens": [len(ids)]})))
        assert (file.ids(0, len(ids)) == ids).all()
        if len(ids) > 2000:
            assert (file.ids(1000, 900) == ids[1000:1900]).all()


def test_packing_is_whole_gapless_and_tight(rows, docs, empty):
    found = packing.pack_documents(docs, tokenizer_path(), capacity=512, group=20).toPandas()
    ids = expected_ids(rows, 1)
    for i, pieces in found.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        assert list(pieces.start) == [512 * k for k in range(len(pieces))] and pieces.length.sum() == len(ids[i])
        assert list(pieces.ids_crc32) == [zlib.crc32(ids[i][a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)]
    assert set(found.doc_id) == set(ids)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length) and sequence.length.sum() <= 512
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 512) + 1
    assert packing.pack_documents(empty, tokenizer_path()).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(5)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        bins, _, room = packing.best_fit_decreasing(lengths, 100)
        assert packing.lower_bound(lengths, 100) <= len(room) == bins.max() + 1
    assert packing.lower_bound(np.full(9, 51), 100) == 9


def test_exact_copies(spark, rows, docs, empty):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = {i: (max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for i in own}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in copies.exact_copies(docs).collect()}
    assert found == want
    assert copies.exact_copies(empty).count() == 0
    repeated = docs.union(docs)
    assert copies.exact_copies(repeated).where("kept").count() == len(groups) == copies.drop_copies(repeated).count()
    assert copies.drop_copies(docs).columns == docs.columns


def test_gaps_round_trip():
    rng = np.random.default_rng(2)
    for n in (1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        assert (copies.decode_gaps(copies.encode_gaps(values)) == values).all()


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_lose_no_link_and_add_none(spark, empty):
    rng = random.Random(4)
    rows = [t for t in texts(30, seed=9) if len(t.split()) > 60]
    base = " ".join(texts(3, seed=11)).split()
    for _ in range(60):  # variants that are closer to the base than to each other
        own = list(base)
        for k in rng.sample(range(len(own)), len(own) // 50):
            own[k] = "changed"
        rows.append(" ".join(own))
    rows += [" ".join(base), rows[0] + " end", rows[1].upper(), *ODD]
    sets = [shingle_set(t) for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r.keep_id for r in near_copies.near_copies(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    want = {g: max(k for k, x in enumerate(group) if x == g) for g in group}
    assert found == {k: want[g] for k, g in enumerate(group)}
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_that_repeat_a_passage(spark):
    rows = []
    for k in range(20):
        words = [f"w{k}x{j}" for j in range(60)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:20] + words[8:20] * 300 + words[20:]))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.keep_id for r in found} == {k: k | 1 for k in range(40)}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)}


@pytest.mark.parametrize("pass_chars", [contamination.PASS_CHARS, 200])
def test_benchmark_passages(spark, monkeypatch, docs, rows, pass_chars):
    monkeypatch.setattr(contamination, "PASS_CHARS", pass_chars)
    items = [(k, " ".join(t.split()[3:30])) for k, t in rows[20:30]] + [(900, "one"), (901, "four FIVE, six"), (902, None), (903, "..."), (None, rows[33][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    found = contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    texts_by_id = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        own, hit, ids = words(texts_by_id[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(13, len(w))
            for window in {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else ():
                for k in range(len(own) - n + 1):
                    if tuple(own[k : k + n]) == window:
                        hit |= set(range(k, k + n))
                        ids.add("" if item is None else str(item))
        assert (row["_n_words"], row["_n_hit"], row["_items"]) == (len(own), len(hit), sorted(ids))


def test_language_follows_a_text_that_switches():
    samples = ["the cat and the dog with this house of that", "der hund und die katze mit dem haus auf", "le chat et les chiens avec une maison pour"] * 30
    model = language.fit(samples, ["en", "de", "fr"] * 30)
    import pyarrow as pa

    assert model.predict(pa.array(["this dog and that house", "die katze und der hund", None, "", "12 ?!"]))[0] == ["en", "de", "und", "und", "und"]
    probability, _ = model.word_probabilities(pa.array(["the dog and the house der hund und die katze"]))
    assert [model.languages[k] for k in probability.argmax(axis=1)] == ["en"] * 5 + ["de"] * 5
    assert language.fit([], []).predict(pa.array(["some text"]))[0] == ["und"]


def test_samples_of_very_large_tables(spark):
    class Large:  # a table that says it has many more rows than it can hold here
        def __init__(self, df):
            self.count, self.where = lambda: 10**12, df.where

    assert samples.sampled(Large(spark.range(10_000_000)), "id", 9 * 10**5).count() > 0


def test_labelled_documents_without_a_sample_are_an_error(spark):
    same = spark.range(2000).select(F.lit(1).alias("doc_id"), F.lit("some text").alias("text"), F.lit("en").alias("lang"))
    with pytest.raises(ValueError):
        language.fit_from(same)


def test_rare_languages_are_learned(spark):
    rows = [(k, "the cat and the dog with this house of that", "en") for k in range(5000)] + [(5000 + k, "le chat et les chiens avec une maison pour", "fr") for k in range(2)]
    model = language.fit_from(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    import pyarrow as pa

    assert model.predict(pa.array(["les chiens et une maison", "this dog and that house"]))[0] == ["fr", "en"]
    few = language.fit(["the cat and the dog with this house"] * 500 + ["le chat et les chiens avec une maison"], ["en"] * 500 + ["fr"], most=640)
    assert few.predict(pa.array(["les chiens et une maison", "this dog and that house"]))[0] == ["fr", "en"]


def test_forward_backward_is_exact():
    rng = np.random.default_rng(1)
    emission, transition = rng.random((700, 3)) + 0.01, rng.random((3, 3))
    transition /= transition.sum(axis=1, keepdims=True)
    first = np.zeros(700, bool)
    first[[0, 1, 300]] = True
    found = language.forward_backward(emission, transition, first)
    for a, b in ((0, 1), (1, 300), (300, 700)):
        ahead, after = np.zeros((b - a, 3)), np.ones((b - a, 3))
        for t in range(a, b):
            x = (ahead[t - a - 1] @ transition if t > a else np.ones(3)) * emission[t]
            ahead[t - a] = x / x.sum()
        for t in range(b - 2, a - 1, -1):
            x = transition @ (emission[t + 1] * after[t - a + 1])
            after[t - a] = x / x.sum()
        want = ahead * after
        assert np.allclose(found[a:b], want / want.sum(axis=1, keepdims=True))


def test_held_out_languages_and_quality(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    right = jobs.document_languages(spark, medium).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    right = jobs.document_quality(spark, medium).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.93


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></li></ul></nav>
      <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>First <b>bold</b><br>text.<p>Second
      text.</p><aside>Aside</aside><p>Last.</p><div class="comments"><p>Nice!</p></div></article><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "Head & line\n\nFirst bold text.\n\nSecond text.\n\nLast."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p><script>x") == ""
    links = "".join(f"<div><a href={k}>link {k}</a></div>" for k in range(5))
    assert main_text.main_text(f"{links}<p>Some text here.</p><p>More.</p>{links}") == "Some text here.\n\nMore."


def test_main_text_inside_marked_wrappers():
    for wrapper in ("class='content has-sidebar'", "id='page' class='no-banner'", "class='sidebar'"):
        assert main_text.main_text(f"<div {wrapper}><article><p>Whole text.</p></article></div><p>Legal</p>") == "Whole text."
    assert main_text.main_text("<div class='has-sidebar'><p>Whole text.</p><div class='cookie-banner'>Agree?</div></div>") == "Whole text."
    assert main_text.main_text("<form><main><p>Whole text.</p></main></form>") == "Whole text."
    comments = "<div class='comments'><article><p>A comment that is longer than the text.</p></article></div>"
    assert main_text.main_text(f"<article><p>Whole text.</p>{comments}<p>End.</p></article>{comments}") == "Whole text.\n\nEnd."


def test_address_rules(spark):
    urls = ["https://A.b.NET/x", "http://www.example.net/en/1", "http://example.com/de/", "http://x.org/fr/a?b#c", "http://my-net/x", "http://a.net", None, "no host", "http://x.org/de/1", "http://q.com?x=1"]
    found = {r.page_id: r for r in url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), ["page_id"]).collect()}
    assert [found[k].rule for k in range(10)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/"] + [None] * 6
    assert [found[k].verdict for k in range(4)] == ["block", "allow", "block", "allow"]
    assert [(found[k].host, found[k].path) for k in (0, 3, 5, 6, 7, 9)] == [("a.b.net", "/x"), ("x.org", "/fr/a"), ("a.net", ""), ("", ""), ("", ""), ("q.com", "")]
    assert {r.verdict for r in found.values()} == {"allow", "block"}
    assert url_filter.judged(spark.createDataFrame([], "page_id long, url string"), ["page_id"]).count() == 0


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    cases = {
        "a@b.c_d@e.f.g x": "email:0:5,email:5:13",
        "1.2.3.4.5.6.7.8 300.1.1.1": "ip:0:7,ip:8:15",
        "10.0.0.1 127.00.0.010 0.0.0.0 0.0.0.256": "ip:0:8,ip:9:21,ip:22:29",
        "😀 4111 1111 1111 1111, 4111 1111 1111 1112": "card:2:21",
        "+1 (076) 555-0146 +12": "phone:0:17",
        "9" * 3000 + "@@": "",
        "x" * 9000 + "@b.co": "email:0:9005",
    }
    found = personal_data.find_personal_data(spark.createDataFrame([*enumerate(cases), (99, None)], "doc_id long, text string"))
    assert {r.doc_id: r.base_text for r in found.collect()} == {**dict(enumerate(cases.values())), 99: ""}
    assert all(set(r.base_text.split(",")) - {""} <= set(r.all_text.split(",")) for r in found.collect())


def test_labelers_that_agree_are_trusted():
    votes = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 0], [0, 0, 1]])
    share, right = personal_data.label_probabilities(votes, np.array([50, 50, 50, 50]))
    assert share[0] > 0.9 and share[3] < 0.1 and right[2] < right[0]
