"""Parse the two label files: the class map and the label text.

Both parsers take a table of raw lines ``(file_name, line_no, line)``; use
:func:`read_lines` to get one from text files. Everything is expressed with
built-in functions; the only window is per file, ordered by line, and a label
file has one line per class at most a few times over.

Class map: ``entry { target_class: <node> target_class_string: "<uid>" }``
blocks. A ``target_class`` line sets the current node; a later
``target_class_string`` line assigns its uid to that node; the last
assignment of a node wins.

Label text: ``<uid><TAB><label>`` lines. The label ends at the next tab,
carriage return or line end; the last line of a uid wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CLASS_LINE = r"^\s*target_class:\s*(-?[0-9]+)\s*$"
UID_LINE = r'^\s*target_class_string:\s*"([^"]*)"\s*$'


class LabelFileError(ValueError):
    """A label file is missing, empty or inconsistent."""


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of text files as ``(file_name, line_no, line)``, 1-based line numbers.

    Each file is read whole so that line order is kept; label files are small.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"), F.col("value")
    )
    lines = raw.select(
        "file_name",
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n")).alias("n"),
    )
    # A final newline leaves one empty trailing piece that is not a line.
    lines = lines.filter(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _require_lines(lines: DataFrame, what: str) -> None:
    if lines.limit(1).count() == 0:
        raise LabelFileError(f"{what}: no lines")


def _class_assignments(lines: DataFrame) -> DataFrame:
    """Every uid assignment ``(file_name, line_no, node_id, uid)`` in file order."""
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    parsed = (
        lines.dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", text.alias("text"))
        .filter(~F.col("text").rlike(r"^\s*(#.*)?$"))
        .select(
            "file_name",
            "line_no",
            F.when(F.col("text").rlike(CLASS_LINE), F.regexp_extract("text", CLASS_LINE, 1).cast("int")).alias("set_node"),
            F.when(F.col("text").rlike(UID_LINE), F.regexp_extract("text", UID_LINE, 1)).alias("uid"),
        )
        .filter(F.col("set_node").isNotNull() | F.col("uid").isNotNull())
    )
    upto_here = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    current = parsed.withColumn("node_id", F.last("set_node", ignorenulls=True).over(upto_here))
    return current.filter(F.col("uid").isNotNull() & F.col("node_id").isNotNull()).select(
        "file_name", "line_no", "node_id", "uid"
    )


def class_map(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """``(node_id int, uid string)``, one row per mapped node, last assignment winning."""
    if file_name is not None:
        lines = lines.filter(F.col("file_name") == file_name)
    _require_lines(lines, f"class map {file_name or ''}".strip())
    return (
        _class_assignments(lines)
        .groupBy("node_id")
        .agg(F.max_by("uid", "line_no").alias("uid"))
        .select(F.col("node_id").cast("int"), "uid")
    )


def class_map_conflicts(lines: DataFrame) -> DataFrame:
    """Nodes a file assigns two or more times, with the uid that wins."""
    return (
        _class_assignments(lines)
        .groupBy("file_name", "node_id")
        .agg(
            F.count("*").cast("int").alias("n_assignments"),
            F.countDistinct("uid").cast("int").alias("n_uids"),
            F.max_by("uid", "line_no").alias("kept_uid"),
        )
        .filter(F.col("n_assignments") >= 2)
        .select("file_name", F.col("node_id").cast("int"), "n_assignments", "n_uids", "kept_uid")
    )


def _label_lines(lines: DataFrame) -> DataFrame:
    has_tab = F.col("line").contains("\t")
    return (
        lines.dropDuplicates(["file_name", "line_no"])
        .filter(~F.col("line").rlike(r"^\s*$"))
        .select(
            "line_no",
            F.when(has_tab, F.substring_index("line", "\t", 1))
            .otherwise(F.regexp_replace("line", r"\r$", ""))
            .alias("uid"),
            F.when(has_tab, F.regexp_extract("line", r"^[^\t]*\t([^\t\r]*)", 1)).otherwise(F.lit("")).alias("label"),
        )
    )


def label_text(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """``(uid string, label string)``, one row per uid, last line winning."""
    if file_name is not None:
        lines = lines.filter(F.col("file_name") == file_name)
    _require_lines(lines, "label text")
    return _label_lines(lines).groupBy("uid").agg(F.max_by("label", "line_no").alias("label"))


def label_text_conflicts(lines: DataFrame) -> DataFrame:
    """Uids listed on two or more lines, how many labels disagree and which wins."""
    return (
        _label_lines(lines)
        .groupBy("uid")
        .agg(
            F.count("*").cast("int").alias("n_lines"),
            F.countDistinct("label").cast("int").alias("n_labels"),
            F.max_by("label", "line_no").alias("kept_label"),
        )
        .filter(F.col("n_lines") >= 2)
    )
