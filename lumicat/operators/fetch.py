"""Obtain image bytes: remote fetches and file-store reads, one per distinct location.

Two transports resolve remote locations:

* :class:`TableTransport` answers each request from a table of recorded
  responses ``(url, status, location, body)``. Redirects are followed with a
  short chain of joins on the narrow ``(url, status, location)`` columns, and
  bodies are joined once, for final 2xx answers only.
* :class:`HttpTransport` downloads with ``urllib`` inside ``mapInPandas``
  tasks, with a User-Agent, timeout, bounded retries and a size cap. The
  opener is injectable so tests never open a socket.

Both give the same columns, from which :func:`fetch` derives one error code
per location: ``no_response``, ``too_many_redirects``, ``http_<status>``,
``empty_body`` or ``too_large``.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumicat.functions.locations import file_uri, is_remote
from lumicat.operators.staging import open_filesystem

MAX_REDIRECTS = 5
MAX_BYTES = 100_000
DEFAULT_USER_AGENT = "lumicat-image-fetcher/0.1"

RESOLVED_SCHEMA = T.StructType(
    [
        T.StructField("image_url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("hops", T.IntegerType()),
        T.StructField("final_status", T.IntegerType()),
        T.StructField("too_many_redirects", T.BooleanType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def distinct_locations(catalog: DataFrame, col: str = "image_url") -> DataFrame:
    """Distinct non-NULL locations, exact text, with ``is_remote``."""
    return (
        catalog.select(F.col(col).alias("image_url"))
        .filter(F.col("image_url").isNotNull())
        .distinct()
        .withColumn("is_remote", is_remote("image_url"))
    )


@dataclass
class TableTransport:
    """Answers request ``u`` with the response-table row whose ``url`` equals ``u``."""

    responses: DataFrame
    max_redirects: int = MAX_REDIRECTS

    def requests(self, locations: DataFrame) -> list[DataFrame]:
        """The requests of each hop, ``image_url, hop, url, status``: those of the locations, then of their redirects."""
        answers = self.responses.select(F.col("url").alias("__url"), F.col("status").cast("int").alias("status"), F.col("location").alias("__next"))
        asked = locations.select("image_url", F.col("image_url").alias("url"))
        hops = []
        for hop in range(self.max_redirects + 1):
            answered = asked.join(answers, F.col("url") == F.col("__url"), "left")
            hops.append(answered.select("image_url", F.lit(hop).alias("hop"), "url", "status"))
            asked = answered.filter(F.col("status").between(300, 399) & F.col("__next").isNotNull()).select("image_url", F.col("__next").alias("url"))
        return hops

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Follow each request with one join for each hop and one for the final body."""
        answers = self.responses.select(
            F.col("url").alias("__url"), F.col("status").cast("int").alias("__status"), F.col("location").alias("__location")
        )
        rows = requests.select(
            "image_url",
            F.col("image_url").alias("final_url"),
            F.lit(0).alias("hops"),
            F.lit(None).cast("int").alias("final_status"),
            F.lit(False).alias("redirected"),
            F.lit(True).alias("open"),
        )
        for hop in range(self.max_redirects + 1):
            # Finished requests get keys of their own that match nothing, so they stay spread out.
            key = F.when(F.col("open"), F.col("final_url")).otherwise(F.concat(F.lit("\0"), F.col("image_url")))
            redirected = F.col("open") & F.coalesce(F.col("__status").between(300, 399) & F.col("__location").isNotNull(), F.lit(False))
            follow = redirected & F.lit(hop < self.max_redirects)
            rows = rows.withColumn("__key", key).join(answers, F.col("__key") == F.col("__url"), "left").select(
                "image_url",
                F.when(follow, F.col("__location")).otherwise(F.col("final_url")).alias("final_url"),
                (F.col("hops") + follow.cast("int")).alias("hops"),
                F.when(F.col("open"), F.col("__status")).otherwise(F.col("final_status")).alias("final_status"),
                redirected.alias("redirected"),
                follow.alias("open"),
            )
        resolved = rows.withColumnRenamed("redirected", "too_many_redirects").drop("open")
        bodies = self.responses.select(F.col("url").alias("__final"), F.col("body"))
        ok = F.col("final_status").between(200, 299) & ~F.col("too_many_redirects")
        with_body = resolved.join(bodies, (resolved["final_url"] == bodies["__final"]) & ok, "left")
        return with_body.select(*RESOLVED_SCHEMA.fieldNames())


def _urllib_open(url: str, headers: dict, timeout: float, max_bytes: int):
    """One request without following redirects: ``(status, location, body)``."""
    import urllib.error
    import urllib.request

    class _NoRedirect(urllib.request.HTTPRedirectHandler):
        def redirect_request(self, *args, **kwargs):
            return None

    opener = urllib.request.build_opener(_NoRedirect)
    request = urllib.request.Request(url, headers=headers)
    try:
        with opener.open(request, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Location"), resp.read(max_bytes + 1)
    except urllib.error.HTTPError as err:
        body = err.read(max_bytes + 1) if err.fp is not None else b""
        return err.code, err.headers.get("Location") if err.headers else None, body


@dataclass
class HttpTransport:
    """Real downloads, spread over ``partitions`` tasks by a hash of the URL."""

    user_agent: str = DEFAULT_USER_AGENT
    timeout: float = 10.0
    retries: int = 2
    backoff: float = 0.5
    max_bytes: int = MAX_BYTES
    max_redirects: int = MAX_REDIRECTS
    partitions: int | None = None
    opener: Callable = field(default=_urllib_open)

    def _fetch_one(self, url: str):
        from urllib.parse import urljoin

        headers = {"User-Agent": self.user_agent}
        current, hops = url, 0
        while True:
            answer = None
            for attempt in range(self.retries + 1):
                try:
                    answer = self.opener(current, headers, self.timeout, self.max_bytes)
                    break
                except Exception:
                    if attempt < self.retries:
                        time.sleep(self.backoff * (2**attempt))
            if answer is None:
                return current, hops, None, False, None
            status, location, body = answer
            if 300 <= status <= 399 and location:
                if hops == self.max_redirects:
                    return current, hops, int(status), True, None
                current, hops = urljoin(current, location), hops + 1
                continue
            return current, hops, int(status), False, body if 200 <= status <= 299 else None

    def resolve(self, requests: DataFrame) -> DataFrame:
        transport = self

        def run(batches):
            for pdf in batches:
                rows = [transport._fetch_one(u) for u in pdf["image_url"]]
                out = pd.DataFrame(rows, columns=["final_url", "hops", "final_status", "too_many_redirects", "body"])
                out.insert(0, "image_url", pdf["image_url"].values)
                out["hops"] = out["hops"].astype("int32")
                out["final_status"] = out["final_status"].astype("Int32")
                yield out

        reqs = requests.select("image_url")
        n = self.partitions or max(requests.sparkSession.sparkContext.defaultParallelism, 1)
        return reqs.repartition(n, "image_url").mapInPandas(run, RESOLVED_SCHEMA)


def fetch_errors(resolved: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``(image_url, status, content, error)`` plus redirect details from a resolution."""
    size = F.length("body")
    error = (
        F.when(F.col("final_status").isNull(), F.lit("no_response"))
        .when(F.col("too_many_redirects"), F.lit("too_many_redirects"))
        .when(~F.col("final_status").between(200, 299), F.concat(F.lit("http_"), F.col("final_status").cast("string")))
        .when(F.col("body").isNull() | (size == 0), F.lit("empty_body"))
        .when(size > max_bytes, F.lit("too_large"))
    )
    return resolved.withColumn("error", error).select(
        "image_url",
        F.col("final_status").alias("status"),
        F.when(F.col("error").isNull(), F.col("body")).alias("content"),
        "error",
        "final_url",
        "hops",
    )


def fetch(locations: DataFrame, transport, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Fetch every distinct remote location once: ``image_url, status, content, error, final_url, hops``."""
    remote = locations.filter(is_remote("image_url")).select("image_url").distinct()
    if isinstance(transport, HttpTransport):
        transport = replace(transport, max_bytes=max_bytes)  # one limit, so that no cut body passes as whole
    return fetch_errors(transport.resolve(remote), max_bytes)


def read_files(locations: DataFrame, file_store: DataFrame) -> DataFrame:
    """Bytes of every distinct local location from a file store ``(path, content)``.

    ``error`` is ``missing_file`` when the location has no ``file:/`` form or
    no file has that path, ``empty_file`` for zero bytes, else NULL.
    """
    local = (
        locations.filter(~F.coalesce(is_remote("image_url"), F.lit(False)))
        .select("image_url")
        .distinct()
        .withColumn("path", file_uri("image_url"))
    )
    files = file_store.select(F.col("path").alias("__path"), F.col("content").alias("__content"))
    joined = local.join(files, local["path"] == files["__path"], "left")
    error = (
        F.when(F.col("__path").isNull(), F.lit("missing_file"))
        .when(F.col("__content").isNull() | (F.length("__content") == 0), F.lit("empty_file"))
    )
    return joined.select(
        "image_url",
        "path",
        F.when(error.isNull(), F.col("__content")).alias("content"),
        error.alias("error"),
    )


def scan_file_store(spark, root: str) -> DataFrame:
    """A file store ``(path, modified_at, size_bytes, content)`` of all files in a folder tree.

    Spark's own file sources leave out names starting with ``_`` or ``.``, so one
    task lists the tree and passes the names on, and all tasks read the files.
    ``root`` is a path or URI that every executor can read.
    """
    local = "://" not in root or root.startswith("file:")

    def names(batches):
        from pyarrow import fs

        filesystem, top = open_filesystem(root)
        for _ in batches:
            waiting = [top]
            while waiting:
                entries = filesystem.get_file_info(fs.FileSelector(waiting.pop()))
                waiting += [e.path for e in entries if e.type == fs.FileType.Directory]
                files = [e for e in entries if e.type == fs.FileType.File]
                yield pd.DataFrame({"name": [e.path for e in files], "modified_at": pd.to_datetime([e.mtime for e in files], utc=True), "size_bytes": [e.size for e in files]}).astype({"name": "object", "size_bytes": "int64"})

    def contents(batches):
        filesystem, _ = open_filesystem(root)
        for pdf in batches:
            for _, row in pdf.iterrows():
                with filesystem.open_input_stream(row["name"]) as source:
                    content = source.read()
                path = "file:" + row["name"] if local else f"{root.split('://')[0]}://{row['name']}"
                yield pd.DataFrame({"path": [path], "modified_at": [row["modified_at"]], "size_bytes": [row["size_bytes"]], "content": [content]})

    found = spark.range(1, numPartitions=1).mapInPandas(names, "name string, modified_at timestamp, size_bytes long")
    spread = found.repartition(spark.sparkContext.defaultParallelism, "name")
    return spread.mapInPandas(contents, "path string, modified_at timestamp, size_bytes long, content binary")


def obtain(locations: DataFrame, transport, file_store: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Bytes of every distinct location: ``image_url, is_remote, content, error``."""
    fetched = fetch(locations, transport, max_bytes).select(
        "image_url", F.lit(True).alias("is_remote"), "content", "error"
    )
    read = read_files(locations, file_store).select("image_url", F.lit(False).alias("is_remote"), "content", "error")
    return fetched.unionByName(read)
