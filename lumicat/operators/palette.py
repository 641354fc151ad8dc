"""Dominant colours by median cut, one pass over each image.

Steps, for ``color_count`` colours and ``quality`` sampling:

1. Sample every ``quality``-th pixel; drop alpha below 128 and near-white
   (all channels above 250).
2. Histogram on 5-bit cells ``(r>>3, g>>3, b>>3)`` with exact channel sums.
   All cells start in box 0.
3. ``color_count - 1`` rounds. Each picks, among boxes of two or more
   cells, the largest population, or from ``ceil(0.75 * color_count)`` boxes
   on the largest population times bounding volume in cells; ties take the
   lowest box id.
4. The box is cut on its longest cell axis (ties R, G, B) at the first
   coordinate where twice the running count reaches the population, capped
   at the box maximum minus one. Cells above the cut get the next box id.
5. A box's colour is the floor of its mean per channel; colours are ordered
   by population descending, then ``(r, g, b)``.

An image has at most 32,768 cells. Everything happens in the task that decodes
the image, so no pixel and no cell is ever shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from lumicat.operators.decode import Measure


def colour_cells(rgb: np.ndarray, alpha: np.ndarray | None, quality: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells ``(n, 3)``, pixel counts ``(n,)`` and channel sums ``(n, 3)`` of the usable pixels."""
    pixels = rgb.reshape(-1, 3)[::quality]
    usable = ~(pixels > 250).all(axis=1)
    if alpha is not None:
        usable &= alpha.reshape(-1)[::quality] >= 128
    pixels = pixels[usable].astype(np.int64)
    keys = (pixels >> 3) @ np.array([1024, 32, 1])
    found, cell, counts = np.unique(keys, return_inverse=True, return_counts=True)
    sums = np.stack([np.bincount(cell, weights=pixels[:, c], minlength=len(found)) for c in range(3)], axis=1)
    return np.stack([found >> 10, (found >> 5) & 31, found & 31], axis=1), counts, sums.astype(np.int64)


def _cut_cells(cells: np.ndarray, cnt: np.ndarray, sums: np.ndarray, color_count: int) -> list[list[int]]:
    """Median cut of one image's cells (see the module notes), exact integer arithmetic."""
    box = np.zeros(len(cnt), dtype=np.int64)
    volume_from = math.ceil(0.75 * color_count)
    for round_no in range(1, color_count):
        best = None
        for b in range(round_no):
            m = box == b
            if m.sum() < 2:
                continue
            pop = int(cnt[m].sum())
            lo, hi = cells[m].min(axis=0), cells[m].max(axis=0)
            priority = pop * int(np.prod(hi - lo + 1)) if round_no >= volume_from else pop
            if best is None or priority > best[0]:
                best = (priority, b, lo, hi, pop)
        if best is None:
            break
        _, b, lo, hi, pop = best
        axis = int(np.argmax(hi - lo))
        members = np.flatnonzero(box == b)
        coords = cells[members, axis]
        values, inverse = np.unique(coords, return_inverse=True)
        running = np.cumsum(np.bincount(inverse, weights=cnt[members]).astype(np.int64))
        first = int(values[int(np.argmax(2 * running >= pop))])
        cut = min(first, int(hi[axis]) - 1)
        box[members[coords > cut]] = round_no
    colours = []
    for b in np.unique(box):
        m = box == b
        pop = int(cnt[m].sum())
        r, g, bl = (int(v) // pop for v in sums[m].sum(axis=0))
        colours.append((-pop, r, g, bl))
    return [[r, g, bl] for _, r, g, bl in sorted(colours)]


def palette(color_count: int = 6, quality: int = 1) -> Measure:
    """The ``palette`` of each image; ``[]`` when no pixel is usable."""
    if color_count < 1 or quality < 1:
        raise ValueError("color_count and quality must be at least 1")

    def cut(images) -> list[list]:
        return [[_cut_cells(*colour_cells(rgb, alpha, quality), color_count) for rgb, alpha in images]]

    return Measure({"palette": pa.list_(pa.list_(pa.int32()))}, cut)
