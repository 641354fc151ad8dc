"""A stored similarity index that takes new vectors without being rebuilt.

The index is a folder. ``books`` has what was learned once, from a bounded sample of the first
vectors: the centres of coarse cells, and for product quantisation the centres of each
short part of a vector. ``entries`` only grows: each vector with its cell and its code, one byte
for each part.

A search looks at the cells nearest to a query. There it estimates cosines from the codes, by
adding up one table entry for each part. Only the best estimates are computed exactly from the
vectors, in the same task, so that only neighbours leave it. Queries that find too few neighbours this way are compared with all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.operators.similarity import PAIR_SCHEMA, _rank, _steady_cosines, exact_top_k, visit_cells
from lumicat.session import new_run_dir
from lumicat.sources.tables import table_exists

#: Vectors that the books are learned from.
SAMPLE = 20_000
#: Values of a vector that one byte of its code stands for.
PART = 4
#: Best estimates of each query that are computed exactly.
CHECKED = 100


def _unit(vectors) -> np.ndarray:
    m = np.stack([np.asarray(v, np.float64) for v in vectors])
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _nearest(data: np.ndarray, centres: np.ndarray, n: int = 1) -> np.ndarray:
    """The ``n`` nearest centres of each row, in any order."""
    far = (centres * centres).sum(axis=1) - 2 * data @ centres.T
    return far.argmin(axis=1)[:, None] if n == 1 else np.argpartition(far, min(n, len(centres)) - 1, axis=1)[:, :n]


def _centres(data: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters, or fewer if there are fewer different rows."""
    different = np.unique(data, axis=0)
    centres = different[np.random.default_rng(1).permutation(len(different))[:k]]
    for _ in range(turns):
        own = _nearest(data, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, data)
        count = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def _learn(vectors: DataFrame, path: str) -> None:
    """Learn cells and codes from a sample, and how many cells hold 97% of its vectors' nearest neighbours."""
    total = vectors.count()
    rows = vectors.select("vec").sample(min(1.0, SAMPLE / total), seed=2).limit(2 * SAMPLE).collect() if total > SAMPLE else vectors.select("vec").collect()
    data = _unit([r.vec for r in rows])
    cells = _centres(data, max(1, int(math.sqrt(total) / 2)) if total < 4_000_000 else 1000)
    asked = data[:: max(1, len(data) // 400)]
    cosines = asked @ data.T
    best = np.argsort(-cosines, axis=1)[:, 1:6]
    home = _nearest(data, cells)[:, 0]
    far = (cells * cells).sum(axis=1) - 2 * asked @ cells.T
    needed = (far[:, None, :] <= np.take_along_axis(far, home[best], axis=1)[:, :, None]).sum(axis=2)
    probes = int(np.ceil(np.quantile(needed, 0.97))) if needed.size else 1
    books = [_centres(data[:, k : k + PART], 256).tolist() for k in range(0, data.shape[1], PART)]
    spark = vectors.sparkSession
    schema = "cells array<array<double>>, books array<array<array<double>>>, probes int"
    spark.createDataFrame([(cells.tolist(), books, probes)], schema).write.parquet(f"{path}/books")


def _books(spark: SparkSession, path: str) -> tuple[np.ndarray, list[np.ndarray], int]:
    row = spark.read.parquet(f"{path}/books").first()
    return np.array(row.cells), [np.array(b) for b in row.books], row.probes


def add_vectors(vectors: DataFrame, path: str) -> DataFrame:
    """Add the ``vectors`` (``image_url``, ``vec``) that the index at ``path`` lacks; returns these.

    The first vectors found the index. Entries that it has stay as they are.
    """
    spark = vectors.sparkSession
    fresh = new_run_dir(spark, "new-vectors")
    if table_exists(spark, f"{path}/entries"):
        vectors = vectors.join(spark.read.parquet(f"{path}/entries").select("image_url"), "image_url", "left_anti")
    vectors.select("image_url", "vec").write.parquet(fresh)
    vectors = spark.read.parquet(fresh)
    if vectors.isEmpty():
        return vectors
    if not table_exists(spark, f"{path}/books"):
        _learn(vectors, path)
    shared = spark.sparkContext.broadcast(_books(spark, path)[:2])

    def encode(frames):
        cells, books = shared.value
        for frame in frames:
            if len(frame):
                data = _unit(frame["vec"])
                codes = np.column_stack([_nearest(data[:, PART * k : PART * (k + 1)], book)[:, 0] for k, book in enumerate(books)]).astype(np.uint8)
                yield frame.assign(cell=_nearest(data, cells)[:, 0].astype(np.int32), code=[c.tobytes() for c in codes])

    entries = vectors.mapInPandas(encode, "image_url string, vec array<double>, cell int, code binary")
    entries.write.mode("append").parquet(f"{path}/entries")
    return vectors


def _first(i: np.ndarray, j: np.ndarray, by: np.ndarray, n: int, usable: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """The ``n`` usable pairs of each ``i`` that are lowest in ``by``, ties to the smaller ``j``; with their values in ``more``."""
    order = np.lexsort((j, by, i))
    order = order[usable[order]]
    order = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < n]
    return [values[order] for values in (i, j, *more)]


def search(queries: DataFrame, path: str, k: int = 5, checked: int = CHECKED) -> DataFrame:
    """For each of ``queries`` (``image_url``, ``vec``) its ``k`` most similar other entries: ``image_url, rank, neighbour_url, cosine``."""
    spark = queries.sparkSession
    if not table_exists(spark, f"{path}/entries"):
        return spark.createDataFrame([], "image_url string, rank int, neighbour_url string, cosine double")
    entries = spark.read.parquet(f"{path}/entries")
    cells, books, probes = _books(spark, path)
    shared = spark.sparkContext.broadcast((cells, books))

    @F.pandas_udf("array<int>")
    def near_cells(vecs: pd.Series) -> pd.Series:
        return pd.Series(_nearest(_unit(vecs), shared.value[0], probes).tolist(), dtype=object)

    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The best ``k`` by cosine of the ``checked`` best estimates among the visited cells."""
        others = others.sort_values(["cell", "image_url"])
        data, vectors, own = _unit(asked["vec"]), np.stack(others["vec"]), np.stack(asked["vec"])
        codes = np.frombuffer(b"".join(others["code"]), np.uint8).reshape(len(others), -1)
        names, other_names = asked["image_url"].to_numpy(), others["image_url"].to_numpy()
        visited, (held, starts) = np.stack(asked["cells"]), np.unique(others["cell"].to_numpy(), return_index=True)
        parts = []
        for rows in np.array_split(np.arange(len(data)), len(data) // 1000 + 1):
            likely = []
            for cell, start, end in zip(held, starts, [*starts[1:], len(others)]):
                who = rows[(visited[rows] == cell).any(axis=1)]
                cosines = sum((data[who, PART * p : PART * (p + 1)] @ book.T)[:, codes[start:end, p]] for p, book in enumerate(shared.value[1]))
                cosines[names[who][:, None] == other_names[None, start:end]] = -np.inf
                best = np.argpartition(-cosines, min(checked, end - start) - 1, axis=1)[:, :checked]
                likely.append((who.repeat(best.shape[1]), start + best.ravel(), np.take_along_axis(cosines, best, axis=1).ravel()))
            i, j, cosines = (np.concatenate(x) for x in zip(*likely))
            i, j = _first(i, j, -cosines, checked, np.isfinite(cosines))
            cosines = _steady_cosines(own[i], vectors[j])
            i, j, cosines = _first(i, j, -cosines, k, np.ones(len(i), bool), cosines)
            parts.append(pd.DataFrame({"image_url": names[i], "neighbour_url": other_names[j], "cosine": cosines}))
        return pd.concat(parts)

    asked = queries.select("image_url", "vec", near_cells("vec").alias("cells"))
    ranked = _rank(visit_cells(asked, entries, compare, PAIR_SCHEMA), k)
    found = new_run_dir(spark, "neighbours")
    ranked.select("image_url", "rank", "neighbour_url", "cosine").write.parquet(found)
    ranked = spark.read.parquet(found)
    enough = ranked.filter(F.col("rank") == k).select("image_url")
    missing = queries.join(enough, "image_url", "left_anti")
    if missing.isEmpty():
        return ranked
    return ranked.join(enough, "image_url", "left_semi").unionByName(exact_top_k(entries.select("image_url", "vec"), k, queries=missing))
