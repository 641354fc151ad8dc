"""Language of texts by a linear-chain conditional random field over their words.

A word's features are its character n-grams with marks at both ends, so those
at the ends are its affixes, and the word itself, as in a lexicon. Weights lie in
one hashed table. Transitions are learned from sequences joined from stretches
of texts in different languages, so that the model follows a text that changes
its language. Forward-backward gives each word its languages' probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.llm.arrow import extend, spans, words
from lumicat.llm.samples import place
from lumicat.llm.tables import numbered

#: Labelled texts of each language that the model is fitted on, at most about.
SAMPLE = 200
#: Words that the model is fitted on, at most about; no language gives up words while another has more.
WORDS = 192_000
UNKNOWN = "und"
_SLOTS = 1 << 18
_NGRAMS = (1, 2, 3, 4)
#: Words that one step of the chain's block-wise evaluation spans.
_BLOCK = 256


def word_features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the features of all words, one word after the other, and the place where each word's begin."""
    marked = np.frombuffer("".join(f"\x02{w}\x03" for w in distinct.to_numpy(zero_copy_only=False)).encode(), np.uint8).astype(np.uint64)
    first = np.flatnonzero(marked == 2)
    sizes = np.diff(first, append=len(marked))
    word = np.repeat(np.arange(len(first)), sizes)
    left = np.repeat(first + sizes, sizes) - np.arange(len(marked))  # bytes to the word's end
    slots, owners = [], []
    code = np.zeros(len(marked), np.uint64)
    for n in range(1, max(_NGRAMS) + 1):
        code = code * np.uint64(257) + np.append(marked[n - 1 :], np.zeros(n - 1, np.uint64))
        if n in _NGRAMS:
            own = left >= n
            slots.append(code[own] * np.uint64(8) + np.uint64(n))
            owners.append(word[own])
    place = np.arange(len(marked)) - first[word]
    whole = np.add.reduceat((marked + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D) + np.uint64(0x9E3779B9)) , first) if len(first) else np.zeros(0, np.uint64)
    slots.append(whole * np.uint64(8))
    owners.append(np.arange(len(first)))
    slot, owner = np.concatenate(slots), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    slot = ((slot[order] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int64)
    return slot, np.searchsorted(owner[order], np.arange(len(first)))


def forward_backward(emission: np.ndarray, transition: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's probabilities in one pass over many chains; ``first`` marks the words that begin one.

    Words are cut into blocks. The product of a block's matrices carries messages
    across it, so that all blocks move together and long chains cost no more.
    """
    n, k = emission.shape
    pad = -n % _BLOCK
    e = np.ascontiguousarray(np.concatenate([emission, np.ones((pad, k))]).reshape(-1, _BLOCK, k).transpose(1, 0, 2))
    new = np.concatenate([first, np.ones(pad, bool)]).reshape(-1, _BLOCK)
    begins = [np.flatnonzero(x) for x in new.T]
    blocks = e.shape[1]
    over = np.tile(np.eye(k), (blocks, 1, 1))
    for t in range(_BLOCK):
        moved = (over.reshape(-1, k) @ transition).reshape(over.shape)
        moved[begins[t]] = over[begins[t]].sum(axis=2, keepdims=True) / k
        over = moved * e[t][:, None]
        if t % 16 == 15:
            over /= over.max(axis=(1, 2), keepdims=True)
    before, after = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        x = before[b - 1] @ over[b - 1]
        before[b] = x / x.sum()
        x = over[-b] @ after[-b]
        after[-b - 1] = x / x.sum()
    ahead = np.empty_like(e)
    for t in range(_BLOCK):
        moved = before @ transition
        moved[begins[t]] = before[begins[t]].sum(axis=1, keepdims=True) / k
        before = moved * e[t]
        if t % 16 == 15:
            before /= before.sum(axis=1, keepdims=True)
        ahead[t] = before
    for t in range(_BLOCK - 1, -1, -1):
        ahead[t] *= after
        here = after * e[t]
        after = here @ transition.T
        after[begins[t]] = here[begins[t]].sum(axis=1, keepdims=True) / k
        if t % 16 == 0:
            after /= after.sum(axis=1, keepdims=True)
    ahead = ahead.transpose(1, 0, 2).reshape(-1, k)[:n]
    return ahead / ahead.sum(axis=1, keepdims=True)


def pair_probabilities(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains of equal length ``(chain, word, label)``: each word's label probabilities, and the sum over all neighbours of the
    probability of each pair of labels."""
    scaled = lambda x: x / x.sum(axis=-1, keepdims=True)
    ahead, after = np.empty_like(emission), np.ones_like(emission)
    ahead[:, 0] = scaled(emission[:, 0])
    for t in range(1, emission.shape[1]):
        ahead[:, t] = scaled(ahead[:, t - 1] @ transition * emission[:, t])
    for t in range(emission.shape[1] - 1, 0, -1):
        after[:, t - 1] = scaled((after[:, t] * emission[:, t]) @ transition.T)
    pairs = np.zeros_like(transition)
    for t in range(1, emission.shape[1]):  # one place at a time keeps the arrays small
        joint = ahead[:, t - 1, :, None] * transition * (emission[:, t] * after[:, t])[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return scaled(ahead * after), pairs


def transition_gradient(moves: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Slope of the log-likelihood in ``moves``, given how often pairs of labels were seen and how often the model expects them."""
    excess = seen - expected
    return excess - _softmax(moves) * excess.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights per feature slot and language, and the transitions between the languages of neighbouring words."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for each word of all texts, and each text's number of words."""
        flat, counts = words(texts)
        if not len(flat) or not self.languages:
            return np.zeros((len(flat), len(self.languages))), counts
        coded = flat.dictionary_encode()
        slots, starts = word_features(coded.dictionary)
        emission = _softmax(np.add.reduceat(self.weights[slots], starts, axis=0))[coded.indices.to_numpy()]
        first = np.zeros(len(flat), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        return forward_backward(emission, self.transition, first), counts

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's main language and the share of its words in it; ``und`` and 0 for null or no letter."""
        import pyarrow.compute as pc

        probability, counts = self.word_probabilities(texts)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (counts > 0) & bool(self.languages)
        before = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(probability, axis=0)])
        ends = np.cumsum(counts)
        share = (before[ends] - before[ends - counts]) / np.maximum(counts, 1)[:, None]
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        best = share.argmax(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True) + 1e-5


def _fair(order: np.ndarray, sizes: np.ndarray, language: np.ndarray, most: int) -> np.ndarray:
    """The stretches of ``order`` that come first if the language with the fewest words so far is always next, up to ``most`` words."""
    before = np.zeros(len(order), np.int64)
    for k in np.unique(language):
        own = np.flatnonzero(language[order] == k)
        before[own] = np.cumsum(sizes[order[own]]) - sizes[order[own]]
    turn = np.argsort(before, kind="stable")
    return order[turn][(np.cumsum(sizes[order[turn]]) <= most) | (before[turn] == 0)]


def fit(texts: list[str], languages: list[str], turns: int = 20, length: int = 64, seed: int = 7, most: int = WORDS) -> LanguageModel:
    """Fit the model by gradient steps on the likelihood of switching sequences cut from the texts.

    The sequences have ``length`` words each and about ``most`` words together. If the
    texts have more, all languages get equal parts, or all their words if these are
    fewer; each gets one stretch of words at least.
    """
    names = sorted(set(languages))
    k = len(names)
    if not k:
        return LanguageModel([], np.zeros((_SLOTS, 0)), np.zeros((0, 0)))
    random = np.random.default_rng(seed)
    flat, counts = words(pa.array(texts, pa.string()))
    label = np.repeat([names.index(x) for x in languages], counts)
    # Stretches of 8 to 64 words, shuffled and joined, then cut into sequences of equal length.
    edges = np.unique(np.concatenate([[0], np.cumsum(random.integers(8, 65, len(flat) // 8 + 1)), np.cumsum(counts)]))
    edges = edges[edges <= len(flat)]
    order = random.permutation(len(edges) - 1)
    if len(flat) > most:
        order = random.permutation(_fair(order, np.diff(edges), label[edges[:-1]], most))
    at = spans(edges[:-1][order], np.diff(edges)[order])
    at = np.resize(at, -(-len(at) // length) * length).reshape(-1, length)  # the last sequence is filled up from the first
    coded = flat.dictionary_encode()
    word, truth = coded.indices.to_numpy()[at], label[at]
    slots, starts = word_features(coded.dictionary)
    owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(slots)))
    weights, moves = np.zeros((_SLOTS, k)), np.zeros((k, k))
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    goal = np.eye(k)[truth.reshape(-1)]
    seen = sum(np.eye(k)[truth[:, t - 1]].T @ np.eye(k)[truth[:, t]] for t in range(1, length))
    for _ in range(turns if word.size else 0):
        scores = np.add.reduceat(weights[slots], starts, axis=0)
        transition = _softmax(moves)
        emission = _softmax(scores)[word.reshape(-1)]
        probability, expected = pair_probabilities(emission.reshape(-1, length, k), transition)
        pull = goal - probability.reshape(-1, k)
        own = np.stack([np.bincount(word.reshape(-1), pull[:, j], len(starts)) for j in range(k)], axis=1) / len(goal)
        step = np.stack([np.bincount(slots, own[owner, j], _SLOTS) for j in range(k)], axis=1) - 1e-7 * weights
        squares += step**2
        weights += 0.2 * step / np.sqrt(squares)
        step = transition_gradient(moves, seen, expected) / len(goal)
        move_squares += step**2
        moves += 0.2 * step / np.sqrt(move_squares)
    return LanguageModel(names, weights.astype(np.float32), _softmax(moves))


def fit_from(docs: DataFrame, label: str = "lang", rows: int = SAMPLE, most: int = WORDS) -> LanguageModel:
    """Fit the model on about ``rows`` labelled documents of each language and ``most`` words at most.

    Rows without a label or text are left out. A language with fewer documents gives all.
    """
    known = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", label)
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    shares = known.sparkSession.createDataFrame([(name, rows / n) for name, n in counts.items()], "_known string, _share double")
    found = known.join(F.broadcast(shares), F.col(label) == F.col("_known")).where(place("doc_id") < F.col("_share")).select("text", label).collect()
    if missing := counts.keys() - {r[1] for r in found}:
        raise ValueError(f"no labelled document was sampled of {sorted(missing)}: are the doc_id values distinct?")
    return fit([r[0] for r in found], [r[1] for r in found], most=most)


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, the language of its whole text (``_lang``) and the share of words in it (``_score``).

    Each row is judged by itself: repeated rows give repeated results, an empty table gives none. ``keep``
    must not name the added columns; other columns may have any name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return extend(docs, text, keep, "_lang string, _score double", lambda batch: list(shared.value.predict(batch.column(batch.num_columns - 1))))


def drop_unknown(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """The documents with a main language that at least the share ``least`` of their words is in, with all their columns.

    A model that was fitted without any labels knows no language and rejects nothing.
    """
    if not model.languages:
        return docs
    plain, text = numbered(docs)
    return with_language(plain, model, plain.columns, text).where((F.col("_lang") != UNKNOWN) & (F.col("_score") >= least)).select(*plain.columns).toDF(*docs.columns)
