"""Find images that show the same picture at another size or in another encoding.

A picture is cut into 8 by 8 equal cells, whatever its size. Its signature holds the mean red,
green and blue of each cell. Two pictures differ by the largest difference of any of these
values.

The search parts the pictures in two again and again, each time by the one value that parts them best,
until groups are small. A picture lies in one group, and asks all groups that a picture within the
allowed difference can lie in: seldom more than a few. The groups are planned on a sample, and
each task goes on parting what it gets. The choice only changes the speed: every pair is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.operators.decode import Measure
from lumicat.operators.similarity import DEFAULT_BLOCK, tiled_compare

CELLS = 8
#: Pictures that the groups are planned on, the fewest of them in a group, and the pictures wanted in a group.
SAMPLE, LEAST, WANTED = 8000, 40, 4000
#: Pairs that are compared at once.
PAIRS = 50_000


def _shares(pixels: int) -> np.ndarray:
    """For each cell along a side of ``pixels``, the share that each pixel has in it."""
    edges = np.arange(CELLS + 1) * pixels / CELLS
    at = np.arange(pixels)
    overlap = np.minimum(at + 1, edges[1:, None]) - np.maximum(at, edges[:-1, None])
    return np.clip(overlap, 0, None) * CELLS / pixels


def signature(rgb: np.ndarray) -> np.ndarray:
    """The cells' mean red, green and blue (192 values, 9 decimals) of ``(h, w, 3)`` pixels."""
    down, across = _shares(rgb.shape[0]), _shares(rgb.shape[1])
    return np.round(np.einsum("ih,hwc,jw->ijc", down, rgb.astype(np.float64), across, optimize=True).reshape(-1), 9)


SIGNATURES = Measure({"cells": pa.list_(pa.float64())}, lambda images: [[signature(rgb) for rgb, _ in images]])


def parting(sample: np.ndarray, reach: float) -> tuple[int, float] | None:
    """The value (its place and a cut) that leaves the fewest pairs to compare; None if no cut of the ``sample`` saves a twentieth."""
    best, n = (0.95 * len(sample) ** 2, None), len(sample)
    for place in np.argsort(-sample.std(axis=0))[:24]:
        ordered = np.sort(sample[:, place])
        cuts = ordered[max(1, n // 50) :: max(1, n // 50)]
        lower = np.searchsorted(ordered, cuts)
        pairs = lower * np.searchsorted(ordered, cuts + reach) + (n - lower) * (n - np.searchsorted(ordered, cuts - reach))
        if pairs.min() < best[0]:
            best = (pairs.min(), (int(place), float(cuts[pairs.argmin()])))
    return best[1]


def _sides(rows: np.ndarray, which: np.ndarray, place: int, cut: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``which`` that have rows within ``reach`` below the cut, and from it on."""
    value = rows[which, place]
    return which[value - reach < cut], which[value + reach >= cut]


def plan_groups(sample: np.ndarray, reach: float, least: int) -> list[tuple]:
    """Each parting as ``(place, cut, lower, upper)``, the last two being places in this list; an empty tuple is a group."""
    plan, waiting = [()], [(0, np.arange(len(sample)))]
    while waiting:
        at, which = waiting.pop()
        found = parting(sample[which], reach) if len(which) >= 2 * least else None
        if found:
            plan[at] = (*found, len(plan), len(plan) + 1)
            waiting += zip(plan[at][2:], _sides(sample, which, *found, 0.0))
            plan += [(), ()]
    return plan


def groups_within(plan: list[tuple], rows: np.ndarray, reach: float) -> list[list[int]]:
    """The groups that rows within ``reach`` of each row can lie in; its own one for a reach of 0."""
    found, waiting = [[] for _ in rows], [(0, np.arange(len(rows)))]
    while waiting:
        at, which = waiting.pop()
        if plan[at]:
            place, cut, *sides = plan[at]
            waiting += zip(sides, _sides(rows, which, place, cut, reach))
        else:
            for k in which:
                found[k].append(at)
    return found


def near_rows(q: np.ndarray, c: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of ``q`` and ``c`` whose values differ by at most ``reach``."""
    found, waiting = [(np.zeros(0, int), np.zeros(0, int))], [(np.arange(len(q)), np.arange(len(c)))]
    columns = np.arange(q.shape[1]).reshape(-1, CELLS).T.ravel() if q.shape[1] % CELLS == 0 else np.arange(q.shape[1])
    while waiting:
        i, j = waiting.pop()
        if not len(i) or not len(j):
            continue
        if len(i) * len(j) > PAIRS:
            cut = parting(c[j[:: max(1, len(j) // 200)]], reach) if len(j) > LEAST else None
            if cut:
                waiting += zip(_sides(q, i, *cut, reach), _sides(c, j, *cut, 0.0))
                continue
            if len(i) > 1:
                waiting += [(part, j) for part in np.array_split(i, min(len(i), len(i) * len(j) // PAIRS + 1))]
                continue
        near = np.ones((len(i), len(j)), bool)
        for column in columns[:4]:  # most pairs are out after a few values
            near &= np.abs(q[i, column][:, None] - c[j, column]) <= reach
        a, b = np.nonzero(near)
        a, b = i[a], j[b]
        for part in np.array_split(columns[4:], 8):
            close = (np.abs(q[a][:, part] - c[b][:, part]) <= reach).all(axis=1)
            a, b = a[close], b[close]
        found.append((a, b))
    return tuple(np.concatenate(side) for side in zip(*found))


def same_pictures(pictures: DataFrame, most: float = 8.0, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pairs ``(url_a < url_b, difference)`` of ``pictures`` (``image_url``, ``vec``) that differ by at most ``most``."""
    total, reach = max(pictures.count(), 1), most + 1e-9
    sample = pictures.sample(min(1.0, SAMPLE / total), seed=5).select("vec").limit(2 * SAMPLE).collect()
    plan = plan_groups(np.array([r.vec for r in sample]), reach, max(LEAST, WANTED * len(sample) // total)) if sample else [()]

    def groups(reach: float):
        @F.pandas_udf("array<int>")
        def run(vecs: pd.Series) -> pd.Series:
            return pd.Series(groups_within(plan, np.stack(vecs), reach) if len(vecs) else [], dtype=object)

        return run("vec")

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        q, c = np.stack(queries["vec"]), np.stack(others["vec"])
        i, j = near_rows(q, c, reach)
        a, b = queries["image_url"].to_numpy()[i], others["image_url"].to_numpy()[j]
        once = np.flatnonzero(a < b)
        parts = np.array_split(once, len(once) // PAIRS + 1)
        far = np.concatenate([np.abs(q[i[part]] - c[j[part]]).max(axis=1) for part in parts])
        return pd.DataFrame({"url_a": a[once], "url_b": b[once], "difference": np.round(far, 9)})

    queries = pictures.select("image_url", "vec", F.explode(groups(reach)).alias("grp"))
    others = pictures.select("image_url", "vec", groups(0.0)[0].alias("grp"))
    return tiled_compare(queries, others, compare, "url_a string, url_b string, difference double", block, few_groups=True, chunks=1)
