"""Catalog enrichment: typed palette, embedding and best-label columns per row.

Work happens once per distinct image (see :class:`ImageRun`); the per-image
results are then joined back to every catalog row with that location, so the
row count and all input columns are kept. A location shared by a large share
of the catalog is one row on the result side; Spark's adaptive skew handling
splits the catalog side of that join.

Error policy ``null`` keeps every row: a NULL location gives NULL outputs and
no error; bytes that cannot be obtained give NULL outputs and the fetch or
read error code in ``image_error``; bytes that do not decode give an empty
palette, NULL model columns and ``undecodable``. With ``file_palettes``, a local
file that is missing or empty gives an empty palette as well. Policy ``fail`` raises on
the first location that yields no model output.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.functions.storage_json import features_json, label_json, palette_json
from lumicat.operators import labels
from lumicat.operators.inference import ModelSource
from lumicat.plans.images import ImageRun

ALL_COLUMNS = ("palette", "features", "image_labels")


def empty_palette():
    return F.array().cast("array<array<int>>")


class ImageFailure(RuntimeError):
    """A location could not be fetched, read or decoded under policy ``fail``."""


def location_results(
    run: ImageRun,
    model: ModelSource | None,
    dictionary_df: DataFrame | None,
    columns=ALL_COLUMNS,
    on_error: str = "null",
    file_palettes: bool = False,
) -> DataFrame:
    """Per distinct location: requested columns plus ``image_error``."""
    columns = tuple(columns)
    unknown = set(columns) - set(ALL_COLUMNS)
    if not columns or unknown:
        raise ValueError(f"columns must be a non-empty subset of {ALL_COLUMNS}, got {columns}")
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    needs_model = "features" in columns or "image_labels" in columns
    if needs_model and model is None:
        raise ValueError("a model is needed for features or image_labels")
    if "image_labels" in columns and dictionary_df is None:
        raise ValueError("a label dictionary is needed for image_labels")
    if on_error == "fail":
        bad = run.location_outcomes().filter(F.col("image_error").isNotNull()).select("image_url", "image_error").limit(1).collect()
        if bad:
            raise ImageFailure(f"{bad[0].image_url}: {bad[0].image_error}")
    found = run.reduced(palettes="palette" in columns, model=model if needs_model else None)  # everything in one pass
    wanted = [c for c, asked in (("palette", "palette" in columns), ("features", needs_model), ("scores", needs_model)) if asked]
    out = run.location_outcomes(found.select("content_sha256", *wanted))
    if "palette" in columns:
        no_file = F.col("image_error").isin("missing_file", "empty_file") & F.lit(file_palettes)
        out = out.withColumn("palette", F.when(F.col("decodable"), F.col("palette")).when(F.col("error").isNull() | no_file, empty_palette()))
    if "image_labels" in columns:
        out = labels.with_top1(out, dictionary_df, "scores").withColumn("image_labels", F.when(F.col("decodable"), F.struct("score", "tag")))
    return out.select("image_url", "is_remote", "error", "decodable", *columns, "image_error")


HOT_LOCATION_ROWS = 100_000
MAX_HOT_LOCATIONS = 10_000


def join_per_location(rows: DataFrame, results: DataFrame, hot_threshold: int = HOT_LOCATION_ROWS) -> DataFrame:
    """Left-join per-location ``results`` (unique ``image_url``) to catalog ``rows``.

    Locations shared by at least ``hot_threshold`` rows and by one row in
    ``MAX_HOT_LOCATIONS`` are split off. There can be no more than
    ``MAX_HOT_LOCATIONS`` of them, so their results are broadcast and those rows
    never meet in one shuffle partition. Rows with a NULL location get NULL
    results without a shuffle; all other rows take the ordinary shuffle join.
    """
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in results.schema.fields if f.name != "image_url"]
    without = rows.filter(F.col("image_url").isNull()).select("*", *blank)
    rows = rows.filter(F.col("image_url").isNotNull())
    counts = rows.groupBy("image_url").agg(F.count("*").alias("__n"))
    least = max(hot_threshold, -(-rows.count() // MAX_HOT_LOCATIONS))
    hot_keys = counts.filter(F.col("__n") >= least).select("image_url").collect() if hot_threshold > 0 else []
    if not hot_keys:
        return rows.join(results, "image_url", "left").unionByName(without)
    # From an Arrow table, so that executors start no Python processes to read it.
    keys = rows.sparkSession.createDataFrame(pa.table({"image_url": pa.array([r.image_url for r in hot_keys], pa.string())}))
    hot_results = results.join(F.broadcast(keys), "image_url", "left_semi")
    is_hot = rows.join(F.broadcast(keys.withColumn("__hot", F.lit(True))), "image_url", "left")
    hot_rows = is_hot.filter(F.col("__hot").isNotNull()).drop("__hot")
    cold_rows = is_hot.filter(F.col("__hot").isNull()).drop("__hot")
    return hot_rows.join(F.broadcast(hot_results), "image_url", "left").unionByName(
        cold_rows.join(results, "image_url", "left")
    ).unionByName(without)


def enrich(
    catalog: DataFrame,
    run: ImageRun,
    model: ModelSource | None,
    dictionary_df: DataFrame | None,
    columns=ALL_COLUMNS,
    on_error: str = "null",
    hot_threshold: int = HOT_LOCATION_ROWS,
    file_palettes: bool = False,
) -> DataFrame:
    """Every catalog row with the requested columns and ``image_error`` added."""
    columns = tuple(columns)
    results = location_results(run, model, dictionary_df, columns, on_error, file_palettes).select("image_url", *columns, "image_error")
    base = catalog.drop(*[c for c in (*columns, "image_error") if c in catalog.columns])
    return join_per_location(base, results, hot_threshold).select(*base.columns, *columns, "image_error")


def to_storage(enriched: DataFrame) -> DataFrame:
    """JSON text for the typed enrichment columns that are present."""
    out = enriched
    if "palette" in out.columns:
        out = out.withColumn("palette", palette_json("palette"))
    if "features" in out.columns:
        out = out.withColumn("features", features_json("features"))
    if "image_labels" in out.columns:
        out = out.withColumn("image_labels", label_json("image_labels"))
    return out


def append_rows(df: DataFrame, target: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``target`` and return the table.

    Repeated saves append the rows again; there is no key or upsert.
    """
    df.write.mode("append").parquet(target)
    return df.sparkSession.read.option("mergeSchema", "true").parquet(target)
