"""Token ids of many texts with the ``tokenizers`` library, each distinct piece encoded once.

The tokenizers used here ignore case and white space, and never join text
across white space or across the end of a letter run. So a text's ids are those
of its pieces, cut at these places, one after the other. Most pieces of a
corpus repeat; a worker keeps the ids of those it has met. Added tokens, such as
``<|endoftext|>``, are found before all this: a text that holds one is encoded whole.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa

from lumicat.llm.arrow import spans, utf8

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = np.isin(_BYTES, [9, 10, 13, 32])
_LETTER = (_BYTES >= 97) & (_BYTES <= 122)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~((_BYTES >= 65) & (_BYTES <= 90))
#: Second UTF-8 bytes of the letters U+00DF to U+00FF (without the division sign); their first byte is C3.
_LATIN = (_BYTES >= 0x9F) & (_BYTES <= 0xBF) & (_BYTES != 0xB7)

#: Pieces whose ids a worker keeps; beyond that it starts afresh.
KEPT_PIECES = 250_000


def tokenizer_path(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts' pieces with A-Z lower-cased, one text after the other, and the number of pieces of each text."""
    flat, offsets = utf8(texts)
    flat = _LOWER[flat]
    solid = ~_SPACE[flat]
    letter = _LETTER[flat]
    letter[1:] |= (flat[:-1] == 0xC3) & _LATIN[flat[1:]]
    first = solid.copy()
    first[1:] &= ~solid[:-1] | (letter[:-1] & _MARK[flat[1:]])
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    place = np.concatenate([[0], np.cumsum(solid)])
    ends = np.append(place[starts], place[-1]).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(flat[solid]))
    return pieces, np.diff(np.searchsorted(starts, offsets))


class _Alphabet(dict):
    """The letters that a byte-level model has for each character, asked of the library once."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = "".join(x for x, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code)))
        return self[code]


class Encoder:
    """Encodes Arrow arrays of texts."""

    _shared: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()
        self.alphabet = _Alphabet()
        text = "Don't join, (or split) the étude's words."
        if self._encode([text])[0] != self.encode(pa.array([text]))[0].tolist():
            raise ValueError(f"{path}: this tokenizer keeps white space or case")

    @classmethod
    def shared(cls, path: str) -> Encoder:
        """The worker's encoder for this file; it outlives a task."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _learn(self, pieces: list[str]) -> None:
        tokenize, alphabet = self.tokenizer.model.tokenize, self.alphabet
        flat: list[int] = []
        lengths = []
        order, rest = [], []
        for piece in pieces:
            # A run of lower-case letters passes the normaliser and the splitter unchanged: only the model has work to do.
            if piece.isalpha() and (piece.isascii() or piece.islower() and unicodedata.is_normalized("NFC", piece)):
                tokens = tokenize(piece if piece.isascii() else piece.translate(alphabet))
                flat += [token.id for token in tokens]
                lengths.append(len(tokens))
                order.append(piece)
            else:
                rest.append(piece)
        for ids in self._encode(rest):
            flat += ids
            lengths.append(len(ids))
        pieces = order + rest
        first, n = len(self.known), len(pieces)
        while first + n > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.lengths[first : first + n] = lengths
        self.starts[first : first + n] = self.used + np.cumsum(lengths) - self.lengths[first : first + n]
        self.used += len(flat)
        self.known.update(zip(pieces, range(first, first + n)))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32), one text after the other, and the number of ids of each text.

        Null counts as empty. ``end_id``, if given, follows the ids of every text.
        """
        import pyarrow.compute as pc

        # In any case of letters: pieces are lower-cased, and one could become an added token by that.
        whole = pc.fill_null(pc.match_substring_regex(texts, self.added, ignore_case=True), False) if self.added else pa.array(np.zeros(len(texts), bool))
        any_whole = pc.any(whole).as_py()
        ids, n = self._encode_pieces(pc.if_else(whole, None, texts) if any_whole else texts)
        if any_whole:
            found = self._encode(texts.filter(whole).to_pylist())
            at, lengths = np.flatnonzero(whole.to_numpy(zero_copy_only=False)), np.array([len(x) for x in found])
            ids = np.insert(ids, np.repeat(np.cumsum(n)[at], lengths), np.concatenate(found).astype(np.uint32))
            n[at] = lengths
        if end_id is None:
            return ids, n
        return np.insert(ids, np.cumsum(n), np.uint32(end_id)), n + 1

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without added tokens, and the number of ids of each text."""
        pieces, counts = cut(texts)
        words = pieces.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(distinct) > KEPT_PIECES:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        at = own[words.indices.to_numpy()]
        lengths, starts = self.lengths[at], self.starts[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        n = before[ends] - before[ends - counts]
        return self.ids[spans(starts, lengths)], n
