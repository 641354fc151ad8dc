"""Files in a shared folder, named by a hex digest and grouped in two-character sub-folders.

The folder may be any URI that ``pyarrow.fs`` understands (a local or mounted
path, ``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of files that a task holds before it passes them on.
READ_BYTES = 8 << 20


def open_filesystem(folder: str):
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = folder[len("file:"):]
        while folder.startswith("//"):
            folder = folder[1:]
    if "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)


def staged_files(spark, folder: str) -> DataFrame:
    """``(key, size_bytes)`` of the files in a staging folder; an absent folder gives none.

    Tasks list the sub-folders, so no list of all files reaches the driver.
    """

    def run(batches):
        from pyarrow import fs

        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for number in batch.column(0).to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{root.rstrip('/')}/{number:02x}", allow_not_found=True))
                found = [f for f in found if f.type == fs.FileType.File and not f.base_name.startswith(".")]
                yield pa.RecordBatch.from_pydict({"key": pa.array([f.base_name for f in found], pa.string()), "size_bytes": pa.array([f.size for f in found], pa.int64())})

    return spark.range(256).mapInArrow(run, "key string, size_bytes long")


def with_staged_content(rows: DataFrame, folder: str, key: str) -> DataFrame:
    """``rows`` with ``content``, the bytes of the file that ``key`` names, or NULL without such a file."""

    def run(batches):
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            start, size, contents = 0, 0, []
            for name in batch.column(key).to_pylist():
                try:
                    with filesystem.open_input_stream(f"{root.rstrip('/')}/{name[:2]}/{name}") as source:
                        contents.append(source.read())
                except FileNotFoundError:
                    contents.append(None)
                size += len(contents[-1] or b"")
                if size >= READ_BYTES or start + len(contents) == batch.num_rows:
                    part = batch.slice(start, len(contents))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], [*part.schema.names, "content"])
                    start, size, contents = start + len(contents), 0, []

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("content", T.BinaryType())]))
