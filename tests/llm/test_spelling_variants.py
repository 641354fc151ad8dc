"""Groups of spelling variants. Misspelled words are made up for the tests."""

import random

import pytest

from lumicat.llm.spelling_variants import FILTER_BYTES, near_words, spelling_variants

LETTERS = [chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)]]


def neighbours(word, known):
    """Near words by trying every edit."""
    cut = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    tried = {a + b[1:] for a, b in cut if b} | {a + x + b[1:] for a, b in cut if b for x in LETTERS} | {a + x + b for a, b in cut for x in LETTERS}
    return {w for w in tried if w in known and w != word}


@pytest.mark.parametrize("most", [FILTER_BYTES, 256])
def test_near_words_are_complete(spark, most):
    """Also with filters so small that each length needs several."""
    draw = random.Random(3)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaab", "ÿÿÿÿÿÿÿ", "ÿÿÿÿÿÿé", "zebra"}
    for _ in range(150):
        word = "".join(draw.choices(LETTERS, k=draw.randint(7, 10)))
        words |= {word, word[:3] + word[4:], word[:2] + draw.choice(LETTERS) + word[3:], draw.choice(LETTERS) + word}
    table = spark.createDataFrame([(w, k) for k, w in enumerate(sorted(words))], "word string, n long")
    found = [(r.word, r.other) for r in near_words(table, most).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(w, o) for w in words for o in neighbours(w, words)}


def test_forms_and_roots(spark):
    texts = ["Vegetable " * 100, "vegetabel vegetible\tVEGETIBLE " * 2, "vegetibles " * 2, "vegetable.vegetable", None, "", "short short", "lonesome", "élégante élégante"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "vegetable": (None, "vegetable", 102, 1, None),
        "vegetabel": (None, "vegetabel", 2, 0, None),  # two letters differ
        "vegetible": ("vegetable", "vegetable", 4, 2, 102),
        "vegetibles": (None, "vegetibles", 2, 1, None),  # its near word is only twice as frequent
        "élégante": (None, "élégante", 2, 0, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0


def test_chain_of_forms_in_a_very_long_text(spark):
    chain = ["alphabets", "alphabetz", "alphabetzz", "alphabetzzz", "alphabetzzzz"]
    text = " ".join(w for k, w in enumerate(chain) for _ in range(2 * 10 ** (4 - k)))
    found = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert found == {w: (chain[k - 1] if k else None, "alphabets") for k, w in enumerate(chain)}
