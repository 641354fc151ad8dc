"""The standard inputs of a catalog folder, wired into the library's operators.

A folder holds the catalog (``product_images``), recorded web answers
(``web_objects``), the local file store (``image_files``), raw label-file
lines (``class_map_lines``, ``label_text_lines``), stored model outputs
(``image_scores``), a saved enriched table (``enriched_images``) and the
catalog change feed (``image_changes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.operators import labels
from lumicat.operators.fetch import MAX_BYTES, TableTransport
from lumicat.operators.inference import QuadrantModel, ModelSource, ship_bytes
from lumicat.plans.images import ImageRun
from lumicat.sources import label_files
from lumicat.sources.tables import Tables

DEFAULT_CLASS_MAP = "classes_v1.pbtxt"


class CatalogInputs:
    """``allowed``, a condition on ``image_url``, keeps image runs from opening other locations.

    With ``image_store``, a folder, all image runs share the bytes they obtain.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        class_map_file: str = DEFAULT_CLASS_MAP,
        allowed: Column | None = None,
        image_store: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.class_map_file = class_map_file
        self.allowed = allowed
        self.image_store = image_store
        self._model = None

    def catalog(self) -> DataFrame:
        return self.tables.product_images

    def transport(self) -> TableTransport:
        return TableTransport(self.tables.web_objects)

    def file_store(self) -> DataFrame:
        return self.tables.image_files

    def image_run(self, catalog: DataFrame | None = None, max_bytes: int = MAX_BYTES) -> ImageRun:
        catalog = self.catalog() if catalog is None else catalog
        return ImageRun(self.spark, catalog, self.transport(), self.file_store(), max_bytes, allowed=self.allowed, store=self.image_store)

    def class_map(self, file_name: str | None = None) -> DataFrame:
        return label_files.class_map(self.tables.class_map_lines, file_name or self.class_map_file)

    def label_text(self) -> DataFrame:
        return label_files.label_text(self.tables.label_text_lines)

    def dictionary(self, file_name: str | None = None, check: bool = True) -> DataFrame:
        return labels.dictionary(self.class_map(file_name), self.label_text(), check=check)

    def model(self) -> ModelSource:
        if self._model is None:
            self._model = ship_bytes(self.spark, QuadrantModel.default_weights().to_bytes())
        return self._model

    def scores(self) -> DataFrame:
        """``image_scores`` as stored: rows resent with equal url, version and time are copies."""
        return self.tables.image_scores

    def latest_scores(self, version: str = "v1", least: int = 0, **values: Column) -> DataFrame:
        """Per image_url, ``values`` of the latest stored row of ``version`` with at least ``least`` scores, not NULL.

        Rank or reduce the scores in ``values``: only those results are shuffled.
        """
        s = self.scores().filter((F.col("model_version") == version) & (F.size("scores") >= least))
        return s.groupBy("image_url").agg(*[F.max_by(value, "scored_at").alias(name) for name, value in values.items()])


def rows_per_location(catalog: DataFrame, *keys: str) -> DataFrame:
    """Catalog rows counted per exact location (and ``keys``), repeated rows included.

    Aggregating first keeps a location shared by a large share of the
    catalog down to one row per group before any join.
    """
    return catalog.groupBy(*keys, "image_url").agg(F.count("*").alias("catalog_rows"))
