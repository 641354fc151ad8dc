"""Signatures of weighted shingles agree as often as their probability Jaccard similarity says."""

import numpy as np

from lumicat.llm.near_copies import signatures


def probability_jaccard(x, y):
    both = [k for k in x if k in y]
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in {**x, **y}) for i in both)


def agreement(x, y, registers=20_000):
    text = np.repeat([0, 1], [len(x), len(y)])
    shingle = np.array([*x, *y], np.uint64)
    one, other = signatures(text, shingle, np.array([*x.values(), *y.values()]), 2, registers)
    return (one == other).mean()


def test_agreement_is_the_probability_jaccard_similarity():
    rng = np.random.default_rng(5)
    names = rng.integers(1, 1 << 32, 60).tolist()
    even = [dict.fromkeys(part, 1) for part in (names[:50], names[10:])]
    assert abs(probability_jaccard(*even) - 40 / 60) < 1e-9
    repeated = [{k: int(rng.integers(1, 30)) for k in part} for part in (names[:50], names[10:])]
    scaled = [repeated[0], {k: 3 * n for k, n in repeated[0].items()}]
    for x, y in (even, repeated, scaled, (even[0], repeated[0])):
        assert abs(agreement(x, y) - probability_jaccard(x, y)) < 0.02
