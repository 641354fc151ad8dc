"""Join words to the known ones that they spell, exactly or with one wrong character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shortest words that are taken for misspelled ones.
LEAST = 5


def words_of(text: str) -> Column:
    """The distinct words of a text, lower-cased: longest runs of letters, combining marks and digits of any script."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def _shortened(word: str) -> Column:
    """The word, and the word without each of its characters. Two words one edit apart have one of these in common."""
    without = lambda k: F.concat(F.substring(word, F.lit(1), k), F.substring(word, k + 2, F.length(word)))
    return F.array_distinct(F.concat(F.array(word), F.transform(F.sequence(F.lit(0), F.length(word) - 1), without)))


def meant_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, meant)``: each of ``words`` that is ``known`` means itself; others mean all known words one insertion, deletion or
    replacement away, if both have at least ``LEAST`` characters. Both tables have a column ``word``.
    """
    words, known = words.select("word").distinct(), known.select("word").distinct()
    same = words.join(known, "word", "left_semi").select("word", F.col("word").alias("meant"))
    long = F.length("word") >= LEAST
    asked = words.join(known, "word", "left_anti").filter(long).select("word", F.explode(_shortened("word")).alias("part"))
    near = known.filter(long).select(F.col("word").alias("meant"), F.explode(_shortened("word")).alias("part"))
    found = asked.join(near, "part").filter(F.levenshtein("word", "meant") == 1).select("word", "meant").distinct()
    return same.unionByName(found)
