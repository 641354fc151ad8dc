"""JSON text forms of the enrichment columns, for stores without array types.

``palette`` is a JSON list of ``[r, g, b]`` lists, ``features`` a JSON list of
numbers (each float32 widened to double, so it reads back exactly), and
``image_labels`` a JSON object whose ``score`` is a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PALETTE_TYPE = "array<array<int>>"
FEATURES_TYPE = "array<float>"
LABEL_TYPE = "struct<score:float,tag:string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def palette_json(palette) -> Column:
    return F.to_json(_col(palette))


def features_json(features) -> Column:
    return F.to_json(_col(features).cast("array<double>"))


def score_text(score) -> Column:
    """The float32 score as a decimal string that reads back as the same float32."""
    s = _col(score)
    return (
        F.when(F.isnan(s), F.lit("nan"))
        .when(s == float("inf"), F.lit("inf"))
        .when(s == float("-inf"), F.lit("-inf"))
        .otherwise(s.cast("float").cast("string"))
    )


def label_json(label) -> Column:
    """``{"score": "<text>", "tag": "<tag>"}`` from a ``struct<score, tag>``."""
    lab = _col(label)
    return F.when(
        lab.isNotNull(),
        F.to_json(F.struct(score_text(lab["score"]).alias("score"), lab["tag"].alias("tag"))),
    )


def parse_palette(text) -> Column:
    """Typed palette, NULL unless the text is a list of integer triples."""
    parsed = F.from_json(_col(text), PALETTE_TYPE)
    ok = F.forall(parsed, lambda c: (F.size(c) == 3) & F.forall(c, lambda v: v.isNotNull()))
    return F.when(ok, parsed)


def parse_features(text) -> Column:
    """Typed embedding; the bare token NaN reads as NaN; malformed text gives NULL."""
    parsed = F.from_json(_col(text), FEATURES_TYPE)
    return F.when(F.forall(parsed, lambda v: v.isNotNull()), parsed)


def parse_label(text) -> Column:
    """Typed ``struct<score float, tag string>`` from the stored label object."""
    parsed = F.from_json(_col(text), "struct<score:string,tag:string>")
    score = parsed["score"].try_cast("float")
    ok = parsed.isNotNull() & score.isNotNull() & parsed["tag"].isNotNull()
    return F.when(ok, F.struct(score.alias("score"), parsed["tag"].alias("tag")))
