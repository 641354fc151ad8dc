"""Stage remote images: fetch each distinct location once and keep its bytes.

Bodies are written to a staging folder under the SHA-256 of the location
text, and a manifest (``_manifest``, Parquet, appended per run) records each
location's digest, size and fetch error. A rerun fetches only locations that
have neither a staged file nor a manifest record, so a stopped run restarts
without fetching anything twice; the staged set equals that of one
uninterrupted run.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumicat.functions.locations import is_remote
from lumicat.operators.fetch import MAX_BYTES, fetch
from lumicat.operators.staging import open_filesystem, staged_files, with_staged_content
from lumicat.plans.inputs import CatalogInputs
from lumicat.session import new_run_dir

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("image_url", T.StringType()),
        T.StructField("url_sha256", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/_manifest"


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    filesystem, root = open_filesystem(_manifest_path(folder))
    if filesystem.get_file_info(root).type.name == "NotFound":
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(folder))


def _write_bodies(fetched: DataFrame, folder: str) -> DataFrame:
    def run(batches):
        filesystem, root = open_filesystem(folder)
        made = set()
        for pdf in batches:
            sizes = []
            for key, content in zip(pdf["url_sha256"], pdf["content"]):
                if content is None:
                    sizes.append(None)
                    continue
                content = bytes(content)
                sizes.append(len(content))
                sub = f"{root.rstrip('/')}/{key[:2]}"
                target = f"{sub}/{key}"
                if filesystem.get_file_info(target).type.name != "NotFound":
                    continue
                if sub not in made:
                    filesystem.create_dir(sub, recursive=True)
                    made.add(sub)
                tmp = f"{sub}/.{key}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(content)
                filesystem.move(tmp, target)
            yield pd.DataFrame(
                {
                    "image_url": pdf["image_url"],
                    "url_sha256": pdf["url_sha256"],
                    "size_bytes": pd.array(sizes, dtype="Int64"),
                    "error": pdf["error"],
                }
            )

    return fetched.select("image_url", "url_sha256", "content", "error").mapInPandas(run, MANIFEST_SCHEMA)


def stage_remote(spark: SparkSession, locations: DataFrame, transport, folder: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Fetch and stage the remote locations not yet staged; return the staged view of ``locations``.

    Output: ``image_url, url_sha256, size_bytes, content, error`` per distinct
    remote location of ``locations``.
    """
    wanted = (
        locations.select("image_url")
        .filter(F.col("image_url").isNotNull() & is_remote("image_url"))
        .distinct()
        .withColumn("url_sha256", F.sha2(F.col("image_url"), 256))
    )
    recorded = read_manifest(spark, folder).select("image_url")
    missing = wanted.join(recorded, "image_url", "left_anti")
    # A stop between writing a body and recording it leaves a file without a row; it is recorded now.
    on_disk = staged_files(spark, folder).select(F.col("key").alias("url_sha256"), "size_bytes")
    found = missing.join(on_disk, "url_sha256").select("image_url", "url_sha256", "size_bytes", F.lit(None).cast("string").alias("error"))
    todo = missing.join(on_disk, "url_sha256", "left_anti")
    fetched = fetch(todo, transport, max_bytes).withColumn("url_sha256", F.sha2(F.col("image_url"), 256))
    found.write.mode("append").parquet(_manifest_path(folder))  # first, as it would also find the files that are written next
    _write_bodies(fetched, folder).write.mode("append").parquet(_manifest_path(folder))
    return staged_view(spark, wanted, folder)


def staged_view(spark: SparkSession, wanted: DataFrame, folder: str) -> DataFrame:
    manifest = read_manifest(spark, folder).dropDuplicates(["image_url"]).select("image_url", "size_bytes", "error")
    out = with_staged_content(wanted.select("image_url", "url_sha256").join(manifest, "image_url", "left"), folder, "url_sha256")
    return out.select(
        "image_url",
        "url_sha256",
        F.when(F.col("error").isNull(), F.coalesce("size_bytes", F.length("content").cast("bigint"))).alias("size_bytes"),
        F.when(F.col("error").isNull(), F.col("content")).alias("content"),
        "error",
    )


def stage_remote_images(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return stage_remote(spark, inputs.catalog(), inputs.transport(), folder or new_run_dir(spark, "remote-stage"))
