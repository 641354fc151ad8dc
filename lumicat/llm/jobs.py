"""Jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns a result per row of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.llm import contamination, copies, language, main_text, near_copies, packing, personal_data, quality, similar_prints, token_files, url_filter
from lumicat.llm.samples import remainder
from lumicat.llm.token_ids import tokenizer_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of at most 4096 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to compressed files, and what the files hold of each document."""
    docs = _table(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path(), end_id=2), docs.schema["doc_id"].dataType.simpleString())


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return copies.exact_copies(_table(spark, folder, "documents")).drop("text_key")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether that is enough to call it contaminated."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_hit").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return near_copies.near_copies(_table(spark, folder, "documents")).drop("text_key")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and the smallest ``doc_id`` among all that chains of similar fingerprints join to it."""
    found = similar_prints.similar_groups(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted on three of four folds."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = language.with_language(docs, language.fit_from(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model fitted on four of five folds of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    found = quality.with_quality(docs, quality.fit_from(docs, _table(spark, folder, "labels").where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= 0.3).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.with_main_text(_table(spark, folder, "pages"), ["page_id", "url"])
    return found.select("page_id", "url", F.col("_main_text").alias("text"), F.length("_main_text").cast("long").alias("n_chars"))


def page_address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judged(_table(spark, folder, "pages"), ["page_id"])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2("base_text", 256).alias("base_sha256"), F.col("all_text").alias("spans"))
