"""Allow or block web addresses: rules first, then gradient-boosted trees over how an address looks.

A rule such as ``example.com/de/`` fits its host and all subdomains, if the path
starts with the rule's; the longest that fits decides. The addresses that rules
judge are the labelled ones, from which the trees learn to judge the others.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumicat.llm.samples import sampled
from lumicat.llm.tables import stored

#: Verdicts by rule, host and path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled addresses that the trees are fitted on, at most about.
SAMPLE = 10_000
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked", "suffix_seen"]


def host_and_path() -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of ``url``; empty for null or an address without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(own & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _lexical() -> dict[str, Column]:
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    size = F.greatest(F.length(host), F.lit(1))
    shares = [(F.length(host) - F.length(F.replace(host, F.lit(c), F.lit("")))) / size for c in "abcdefghijklmnopqrstuvwxyz0123456789-."]
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "depth": F.size(F.split("path", "/")) - 1,
        "digits": F.length(F.regexp_replace(url, "[^0-9]+", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": reduce(add, [F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in shares]),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "labels": F.size(F.split("host", r"\.")),
        "hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit(""))),
    }


def judged(pages: DataFrame, keep: list[str], rules: dict[str, str] = RULES, rows: int = SAMPLE) -> DataFrame:
    """The columns ``keep`` of every page, and ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of its ``url``.

    If the rules allow or block none of the addresses, all others get the only
    verdict there is, or ``allow``. ``keep`` must not hold the added names.
    """
    host, path = host_and_path()
    table = pages.select(*keep, F.col("url").alias("_url"), host.alias("host"), path.alias("path"))
    table = table.withColumn("rule", fitting_rule(rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()])
    labelled = table.where("rule is not null").select(F.col("_url").alias("url"), "host", "path", (by_rule == "block").cast("double").alias("label"))
    sample = stored(sampled(labelled, "url", rows).repartition(2), "labelled-addresses")
    labels = [r[0] for r in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return table.withColumn("verdict", F.coalesce(by_rule, F.lit("block" if labels == [1.0] else "allow"))).drop("_url")
    suffix = F.substring_index("host", ".", -1)
    known = sample.groupBy(suffix.alias("suffix")).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_seen"))

    def described(df: DataFrame) -> DataFrame:
        df = df.withColumn("suffix", suffix).join(known, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df.withColumns(_lexical()))

    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(described(sample))
    found = trees.transform(described(table.withColumnRenamed("_url", "url")))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return found.select(*keep, "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"))
