"""Label dictionary, integrity check, node lookup and top-k labels.

The dictionary maps class node ids to text tags. It is built by joining the
class map to the label text on uid, and it is as small as the model's class
count, so lookups broadcast it (behind a size check) instead of shuffling
the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.functions.ranking import best_class
from lumicat.operators.broadcast import small_side


class MissingLabelsError(ValueError):
    """Mapped class nodes whose uid has no line in the label text."""

    def __init__(self, missing: list[tuple[int, str]]):
        self.missing = missing
        uids = ", ".join(sorted({u for _, u in missing}))
        super().__init__(f"{len(missing)} mapped classes have no label text: uids {uids}")


def missing_labels(class_map: DataFrame, label_text: DataFrame) -> DataFrame:
    """Mapped ``(node_id, uid)`` whose uid is absent from the label text."""
    return class_map.join(small_side(label_text.select("uid")), "uid", "left_anti").select("node_id", "uid")


def check_labels(class_map: DataFrame, label_text: DataFrame) -> None:
    """Raise :class:`MissingLabelsError` if any mapped class lacks label text.

    The offenders form a small list (at most the class count), so they are
    brought to the driver only to name them in the error.
    """
    offenders = missing_labels(class_map, label_text).collect()
    if offenders:
        raise MissingLabelsError([(r.node_id, r.uid) for r in offenders])


def dictionary_with_uids(class_map: DataFrame, label_text: DataFrame, check: bool = True) -> DataFrame:
    """``(node_id, uid, tag)`` per mapped node; unused labels are dropped."""
    if check:
        check_labels(class_map, label_text)
    return class_map.join(small_side(label_text), "uid", "inner").select(
        F.col("node_id").cast("int"), "uid", F.col("label").alias("tag")
    )


def dictionary(class_map: DataFrame, label_text: DataFrame, check: bool = True) -> DataFrame:
    """``(node_id int, tag string)``; raises when a mapped uid has no label."""
    return dictionary_with_uids(class_map, label_text, check).select("node_id", "tag")


def lookup(df: DataFrame, dictionary_df: DataFrame, node_col: str = "node_id", tag_col: str = "tag") -> DataFrame:
    """Add the tag of ``node_col``: ``''`` for unknown nodes, NULL for a NULL node id.

    Every input row is kept exactly once (the dictionary has one row per node).
    """
    d = small_side(dictionary_df.select(F.col("node_id").alias("__node"), F.col("tag").alias("__tag")))
    joined = df.join(d, df[node_col] == d["__node"], "left")
    tag = F.when(F.col(node_col).isNotNull(), F.coalesce(F.col("__tag"), F.lit("")))
    return joined.withColumn(tag_col, tag).drop("__node", "__tag")


def with_best(df: DataFrame, dictionary_df: DataFrame, best_col: str = "best") -> DataFrame:
    """Replace ``best_col`` (of :func:`~lumicat.functions.ranking.best_class`) by ``node_id``, ``score`` and ``tag``."""
    out = df.select("*", F.col(f"{best_col}.node_id").alias("node_id"), F.col(f"{best_col}.score").alias("score"))
    return lookup(out.drop(best_col), dictionary_df)


def with_top1(df: DataFrame, dictionary_df: DataFrame, scores_col: str = "scores") -> DataFrame:
    """Add ``node_id``, ``score`` and ``tag`` of each row's best class."""
    return with_best(df.withColumn("__best", best_class(scores_col)), dictionary_df, "__best")


def with_ranked(df: DataFrame, dictionary_df: DataFrame, top_col: str = "top") -> DataFrame:
    """One row per class in ``top_col`` (of :func:`~lumicat.functions.ranking.top_classes`): ``rank``, ``node_id``, ``score``, ``tag``."""
    ranked = df.select("*", F.posexplode(top_col).alias("__pos", "__cls")).select(
        *[c for c in df.columns if c != top_col],
        (F.col("__pos") + 1).cast("int").alias("rank"),
        F.col("__cls.node_id").alias("node_id"),
        F.col("__cls.score").alias("score"),
    )
    return lookup(ranked, dictionary_df)
