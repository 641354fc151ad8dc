"""One image run: obtain, stage, decode and reduce every distinct image once.

The run works on the distinct locations of a catalog. It obtains bytes (fetch
for remote, file store for local) and stores them in a table. A
:class:`PixelReader` decodes each distinct content from there. Contents that it
does not accept are written to a folder under their SHA-256 and decoded by Spark's
image source. One pass computes the palettes, channel sums and model outputs that
are asked for. Results reach locations and catalog rows through joins on small,
already-reduced tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.operators import decode as dec
from lumicat.operators.fetch import MAX_BYTES, distinct_locations, obtain
from lumicat.operators.inference import ModelSource, model_outputs
from lumicat.operators.palette import palette
from lumicat.operators.pixels import PNG, PixelReader, decode_contents, measure_contents, measure_decoded
from lumicat.operators.same_picture import SIGNATURES
from lumicat.operators.staging import open_filesystem
from lumicat.session import new_run_dir, small_batches
from lumicat.sources.tables import table_exists


def _write_files(contents: DataFrame, folder: str) -> DataFrame:
    """Write each content to ``folder`` under its digest unless it is there; one row ``(sub, files)`` per task and sub-folder."""

    def run(batches):
        filesystem, root = open_filesystem(folder)
        made = {}
        for batch in batches:
            for key, content in zip(batch.column("content_sha256").to_pylist(), batch.column("content")):
                sub = f"{root.rstrip('/')}/{key[:2]}"
                if key[:2] not in made:
                    filesystem.create_dir(sub, recursive=True)
                made[key[:2]] = made.get(key[:2], 0) + 1
                if filesystem.get_file_info(f"{sub}/{key}").type.name != "NotFound":
                    continue
                tmp = f"{sub}/.{key}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(tmp, f"{sub}/{key}")
        yield pa.RecordBatch.from_pydict({"sub": pa.array(made.keys(), pa.string()), "files": pa.array(made.values(), pa.int64())})

    return contents.select("content_sha256", "content").mapInArrow(run, "sub string, files long")


class ImageRun:
    """Image work for one catalog; each step runs at most once per run.

    ``reader`` decodes the contents it accepts where they are; with None, and for all
    other contents, Spark's image source decodes files. ``store`` is the folder of the
    obtained bytes and these files. Runs over the same images can share one: a later run
    obtains and writes only what the store lacks, and with ``retry`` also locations that
    failed before. Each pass reads sub-folders of about ``files_per_listing``
    files in turn, so Spark never lists the whole store at once. With ``allowed``, a condition on
    ``image_url``, other locations are never opened; their error is ``not_allowed``.

    Bytes never move once they are stored: tasks decode them where they lie, and only
    results meet by digest.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: DataFrame,
        transport,
        file_store: DataFrame,
        max_bytes: int = MAX_BYTES,
        folder: str | None = None,
        color_count: int = 6,
        quality: int = 1,
        store: str | None = None,
        files_per_listing: int = 100_000,
        allowed: Column | None = None,
        reader: PixelReader | None = PNG,
        retry: bool = False,
    ):
        self.spark = spark
        self.catalog = catalog
        self.transport = transport
        self.file_store = file_store
        self.max_bytes = max_bytes
        self.folder = folder or new_run_dir(spark, "image-run")
        self.color_count = color_count
        self.quality = quality
        self.store = store or f"{self.folder}/stage"
        self.shared = store is not None
        self.retry = retry
        self.files_per_listing = files_per_listing
        self.allowed = allowed
        self.reader = reader
        self._contents: DataFrame | None = None
        self._listings: list[list[str]] | None = None
        self._reduced: dict = {}

    @property
    def locations(self) -> DataFrame:
        return distinct_locations(self.catalog)

    def obtained(self, locations: DataFrame | None = None) -> DataFrame:
        """Per distinct location: ``image_url, is_remote, content, error``; nothing is stored."""
        locations = self.locations if locations is None else locations
        if self.allowed is None:
            return obtain(locations, self.transport, self.file_store, self.max_bytes)
        marked = locations.withColumn("allowed", F.coalesce(self.allowed, F.lit(False)))
        blocked = marked.filter(~F.col("allowed")).select(
            "image_url", "is_remote", F.lit(None).cast("binary").alias("content"), F.lit("not_allowed").alias("error")
        )
        return obtain(marked.filter("allowed"), self.transport, self.file_store, self.max_bytes).unionByName(blocked)

    def located_contents(self) -> DataFrame:
        """``metadata`` with ``content`` and ``in_place`` (whether ``reader`` decodes it), for all that the store holds."""
        if self._contents is None:
            path = f"{self.store}/contents"
            locations = None
            if self.shared and table_exists(self.spark, path):
                held = self.spark.read.parquet(path)
                held = held.filter(F.col("error").isNull()) if self.retry else held
                locations = self.locations.join(held.select("image_url"), "image_url", "left_anti")
            if locations is None or not locations.isEmpty():
                with small_batches(self.spark):
                    self._with_facts(self.obtained(locations)).write.mode("append").parquet(path)
            self._contents = self.spark.read.parquet(path)
        accepted = self.reader.accepts(F.col("content")) if self.reader else F.lit(False)
        return self._contents.withColumn("in_place", F.col("complete") & F.coalesce(accepted, F.lit(False)))

    @staticmethod
    def _with_facts(obtained: DataFrame) -> DataFrame:
        return dec.with_digest(obtained).select(
            "image_url",
            "is_remote",
            "error",
            "content_sha256",
            F.length("content").cast("long").alias("size_bytes"),
            F.lower(F.hex(F.substring("content", 1, 8))).alias("head_hex"),
            "complete",
            "content",
        )

    def metadata(self) -> DataFrame:
        """Per distinct location: ``is_remote, error, content_sha256, size_bytes, head_hex, complete``."""
        facts = self.located_contents().drop("content", "in_place")
        if not self.shared:
            return facts
        own = facts.join(self.locations.select("image_url"), "image_url", "left_semi")
        row = F.struct(*[c for c in facts.columns if c != "image_url"])
        best = own.groupBy("image_url").agg(F.min_by(row, F.col("error").isNotNull()).alias("row"))  # a later success counts
        return best.select("image_url", "row.*")

    def _whole_contents(self, in_place: bool) -> DataFrame:
        """The complete contents as they lie; bytes found at several locations may occur more than once."""
        return self.located_contents().filter(F.col("complete") & (F.col("in_place") == in_place)).select("content_sha256", "content")

    def listings(self) -> list[list[str]]:
        """The sub-folders with this run's files, written on the first call, in listings of bounded size."""
        if self._listings is not None:
            return self._listings
        written = _write_files(self._whole_contents(in_place=False), f"{self.store}/files")
        with small_batches(self.spark):
            sizes = written.groupBy("sub").agg(F.sum("files").alias("files")).orderBy("sub").collect()
        groups, files = [], 0
        for row in sizes:  # at most 256
            if not groups or files + row.files > self.files_per_listing:
                groups.append([])
                files = 0
            groups[-1].append(f"{self.store}/files/{row['sub']}")
            files += row.files
        self._listings = groups
        return groups

    def _decoded_files(self, folders: list[str]) -> DataFrame:
        # Starting from the top of a small store is much faster than from each sub-folder.
        start = f"{self.store}/files" if len(self.listings()) == 1 else folders
        images = self.spark.read.format("image").option("recursiveFileLookup", "true").load(start)
        return images.select(
            F.regexp_extract("image.origin", r"([0-9a-f]{64})$", 1).alias("content_sha256"),
            F.col("image.width").alias("width"),
            F.col("image.height").alias("height"),
            F.col("image.nChannels").alias("channels"),
            F.col("image.data").alias("data"),
        ).filter(F.col("width") > 0)

    def decoded_parts(self) -> list[DataFrame]:
        """The decodable contents, in tables to be read one after the other: ``content_sha256, width, height, channels, data``.

        A content that several tasks read occurs once for each.
        """
        in_place = [decode_contents(self._whole_contents(in_place=True), self.reader)] if self.reader else []
        files = [self._decoded_files(folders) for folders in self.listings()]
        return in_place + files or [self.spark.createDataFrame([], dec.DECODED_SCHEMA)]

    def decoded(self) -> DataFrame:
        """All decodable contents: ``content_sha256, width, height, channels, data``."""
        return reduce(DataFrame.unionByName, self.decoded_parts())

    def reduced(self, palettes: bool = False, sums: bool = False, cells: bool = False, model: ModelSource | None = None, load_counter=None) -> DataFrame:
        """Per decodable content: ``content_sha256, width, height, channels`` and what is asked for.

        ``palettes`` adds ``palette``, ``sums`` adds ``sums`` (red, green, blue), ``cells``
        adds ``cells`` (the signature that tells the same picture at other sizes),
        ``model`` adds ``features`` and ``scores``. One pass decodes each image
        and computes all of them; later calls read the stored values, as long as
        they ask for no more.
        """
        wanted = {name for name, asked in (("palette", palettes), ("sums", sums), ("cells", cells)) if asked}
        if model is not None:
            wanted.add(model.identity())
        for have, table in self._reduced.items():
            if wanted <= have:
                return table
        path = f"{self.folder}/reduced-{len(self._reduced)}"
        measures = []
        if palettes:
            measures.append(palette(self.color_count, self.quality))
        if sums:
            measures.append(dec.CHANNEL_SUMS)
        if cells:
            measures.append(SIGNATURES)
        if model is not None:
            measures.append(model_outputs(model, load_counter))
        parts = [measure_contents(self._whole_contents(in_place=True), self.reader, measures)] if self.reader else []
        parts += [measure_decoded(self._decoded_files(folders), measures) for folders in self.listings()]
        for number, part in enumerate(parts or [measure_decoded(self.spark.createDataFrame([], dec.DECODED_SCHEMA), measures)]):
            with small_batches(self.spark):
                part.dropDuplicates(["content_sha256"]).write.parquet(f"{path}/part={number}")
        self._reduced[frozenset(wanted)] = self.spark.read.parquet(path).drop("part")
        return self._reduced[frozenset(wanted)]

    def palettes(self) -> DataFrame:
        """``(content_sha256, palette)``"""
        return self.reduced(palettes=True).select("content_sha256", "palette")

    def model_outputs(self, source: ModelSource, load_counter=None) -> DataFrame:
        """``(content_sha256, features, scores)``"""
        return self.reduced(model=source, load_counter=load_counter).select("content_sha256", "features", "scores")

    def location_outcomes(self, results: DataFrame | None = None) -> DataFrame:
        """Per distinct location: ``metadata`` columns with ``decodable`` and ``image_error``.

        ``image_error`` is the fetch or read error, ``undecodable`` for bytes
        that do not decode, else NULL. ``results``, what a pass found for each decodable
        content, adds its columns, NULL for other locations.
        """
        results = self.reduced().select("content_sha256") if results is None else results
        added = [c for c in results.columns if c != "content_sha256"]
        facts = self.metadata()
        # Locations without bytes have no digest; in the join they would all meet in one task.
        blank = [F.lit(None).cast(results.schema[c].dataType).alias(c) for c in added]
        without = facts.filter(F.col("content_sha256").isNull()).select("*", *blank, F.lit(None).cast("boolean").alias("__ok"))
        found = facts.filter(F.col("content_sha256").isNotNull()).join(results.withColumn("__ok", F.lit(True)), "content_sha256", "left")
        decodable = F.col("error").isNull() & F.coalesce("__ok", F.lit(False))
        return found.unionByName(without).select(
            "image_url",
            "is_remote",
            "error",
            "content_sha256",
            "size_bytes",
            "head_hex",
            decodable.alias("decodable"),
            F.when(F.col("error").isNotNull(), F.col("error")).when(~decodable, F.lit("undecodable")).alias("image_error"),
            *added,
        )


class FolderRun(ImageRun):
    """Image work for files ``(path, content)`` without a catalog; ``image_url`` is the file's path."""

    def __init__(self, spark: SparkSession, files: DataFrame, **settings):
        super().__init__(spark, files.select(F.col("path").alias("image_url")), None, files, **settings)

    def obtained(self, locations: DataFrame | None = None) -> DataFrame:
        files = self.file_store if locations is None else self.file_store.join(locations.select(F.col("image_url").alias("path")), "path", "left_semi")
        empty = F.coalesce(F.length("content"), F.lit(0)) == 0
        return files.select(
            F.col("path").alias("image_url"),
            F.lit(False).alias("is_remote"),
            F.when(~empty, F.col("content")).alias("content"),
            F.when(empty, F.lit("empty_file")).alias("error"),
        )
