"""Group spelling variants of words by Bloom-guided neighbourhoods.

Two words are near if they differ by exactly one inserted, deleted or replaced letter.

1. Spark counts the words of all texts; those that are long and frequent enough are
   the vocabulary.
2. The vocabulary enters blocked Bloom filters, a shard for each word length. Their
   size follows from the number of words. Filters are broadcast in turns of at most
   ``FILTER_BYTES``; a length with too many words for one turn is cut by hash.
3. Tasks generate the edits of each word and probe the shard of the edit's length. To
   meet each pair once, they only delete letters or replace them by smaller ones.
4. Only edits that a filter knows are shuffled. An exact join with the vocabulary
   removes the false ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import spans, utf8
from lumicat.llm.tables import stored

LETTERS = 7
OCCURRENCES = 2
#: A word's form occurs at least so many times as often.
DOMINANCE = 10
#: Most bytes of filters that are broadcast at once.
FILTER_BYTES = 16 << 20
_BITS_A_WORD = 24
#: Letters of words that a task looks at together.
_LETTERS_AT_ONCE = 1 << 18

#: a-z and the Latin letters from U+00C0 to U+00FF, by their code.
_ALPHABET = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
_FACTOR = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_FACTOR, -1, 1 << 64))


class Shard(NamedTuple):
    """Where the filter of one slice of a word length lies in the broadcast blocks."""

    slice: int
    slices: int
    start: int
    blocks: int


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of words of one length, and a matrix of their letters' codes; each matrix has a bounded size or one row."""
    flat, edges = utf8(words)
    lead = flat == 0xC3  # of the two bytes of U+00C0 to U+00FF, the second tells the letter
    letters = np.where((flat >= 0x80) & ~lead, flat + np.uint8(0x40), flat)[~lead]
    edges = edges - np.concatenate([[0], np.cumsum(lead)])[edges]
    lengths = np.diff(edges)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, _LETTERS_AT_ONCE // max(1, int(length)))
        for k in range(0, len(places), step):
            some = places[k : k + step]
            yield some, letters[spans(edges[some], lengths[some])].reshape(len(some), length)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length + 1, _FACTOR, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(sums: np.ndarray) -> np.ndarray:
    x = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places_and_bits(hashes: np.ndarray, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in its shard, and the four bits that stand for it there."""
    block = ((hashes >> np.uint64(32)) * np.uint64(shard.blocks) >> np.uint64(32)).astype(np.int64) + shard.start
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return block, bits


def _in_slice(hashes: np.ndarray, shard: Shard) -> np.ndarray:
    return np.flatnonzero(_mixed(hashes) % np.uint64(shard.slices) == shard.slice) if shard.slices > 1 else np.arange(len(hashes))


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, Callable[[np.ndarray], np.ndarray]]]:
    """The edits of words of one length: their length, source rows, hashes, and a function that spells the chosen ones.

    Each word loses a letter, or has one replaced by any smaller one.
    """
    n, length = letters.shape
    powers = _powers(length)
    parts = letters.astype(np.uint64) * powers[:length]
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(parts, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1]
    once = np.ones((n, length), bool)
    once[:, 1:] = letters[:, 1:] != letters[:, :-1]  # either of two equal neighbours gives the same word
    row, at = np.nonzero(once)
    shorter = before[row, at] + (whole[row] - before[row, at + 1]) * _BACK

    def without(chosen: np.ndarray) -> np.ndarray:
        keep = np.arange(length)[None, :] != at[chosen][:, None]
        return letters[row[chosen]][keep].reshape(len(chosen), length - 1)

    yield length - 1, row, _mixed(shorter), without
    for letter in _ALPHABET:
        row_, at_ = np.nonzero(letters > letter)
        if not len(row_):
            continue

        def replaced(chosen: np.ndarray, row=row_, at=at_, letter=letter) -> np.ndarray:
            out = letters[row[chosen]]
            out[np.arange(len(chosen)), at[chosen]] = letter
            return out

        yield length, row_, _mixed(whole[row_] + np.uint64(letter) * powers[at_] - parts[row_, at_]), replaced


def _turns(counts: dict[int, int], most: int) -> list[tuple[dict[int, list[Shard]], int]]:
    """Shards by word length, and their number of blocks, for each broadcast."""
    turns: list[tuple[dict[int, list[Shard]], int]] = []
    for length, words in sorted(counts.items()):
        slices = -(-words * _BITS_A_WORD // (8 * most))
        blocks = max(1, -(-words * _BITS_A_WORD // (64 * slices)))
        for k in range(slices):
            if not turns or 8 * (turns[-1][1] + blocks) > most:
                turns.append(({}, 0))
            shards, used = turns[-1]
            shards.setdefault(length, []).append(Shard(k, slices, used, blocks))
            turns[-1] = (shards, used + blocks)
    return turns


def _filters(words: DataFrame, shards: dict[int, list[Shard]], blocks: int) -> np.ndarray:
    """The Bloom filters of one turn."""

    def build(batches):
        own = np.zeros(blocks, np.uint64)
        for batch in batches:
            for _, letters in _by_length(batch.column("word")):
                hashes = _mixed((letters.astype(np.uint64) * _powers(letters.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))
                for shard in shards.get(letters.shape[1], []):
                    np.bitwise_or.at(own, *_places_and_bits(hashes[_in_slice(hashes, shard)], shard))
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used].view(np.int64))], ["block", "bits"])

    rows = words.where(F.length("word").isin(list(shards))).select("word").mapInArrow(build, "block long, bits long")
    found = rows.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters = np.zeros(blocks, np.uint64)
    filters[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def _candidates(words: DataFrame, shards: dict[int, list[Shard]], filters: np.ndarray) -> DataFrame:
    """``(word, n, other)``: the edits of all words that the filters know."""
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches):
        for batch in batches:
            for places, letters in _by_length(batch.column("word")):
                source, spelled = [], []
                for length, row, hashes, spell in edits(letters):
                    for shard in shards.get(length, []):
                        own = _in_slice(hashes, shard)
                        block, bits = _places_and_bits(hashes[own], shard)
                        known = own[shared.value[block] & bits == bits]
                        source.append(places[row[known]])
                        spelled += [x.tobytes().decode("latin-1") for x in spell(known)]
                if spelled:
                    rows = batch.take(pa.array(np.concatenate(source)))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(spelled, pa.string())], ["word", "n", "other"])

    lengths = sorted({length + more for length in shards for more in (0, 1)})
    return words.where(F.length("word").isin(lengths)).select("word", "n").mapInArrow(probe, "word string, n long, other string")


def near_words(words: DataFrame, most: int = FILTER_BYTES) -> DataFrame:
    """Every pair of near words of ``words`` (``word``, ``n``; each word once), in both orders: ``word, n, other, other_n``."""
    counts = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    pairs = words.select("word", "n", F.lit("").alias("other")).where("false")
    for shards, blocks in _turns(counts, most):
        pairs = pairs.union(_candidates(words, shards, _filters(words, shards, blocks)))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = stored(pairs.join(known, "other").select("word", "n", "other", "other_n"), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def vocabulary(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``docs.text``, of the words with enough letters and occurrences.

    A word is a longest run of a-z and U+00C0 to U+00FF after A-Z are lower-cased.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """For every frequent word of ``docs.text``: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts its near words. Its ``form`` is the most frequent of them (of equally
    frequent ones the first by code point) if that occurs at least ``DOMINANCE`` times as
    often, else null. ``root`` is where following forms ends, the word itself if it has
    none. Null and empty texts have no words; other columns are ignored. An empty table
    gives no rows.
    """
    words = stored(vocabulary(docs), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    strong = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(strong, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps; a form is so much more frequent that there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    found = found.join(roots.drop("moved"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
