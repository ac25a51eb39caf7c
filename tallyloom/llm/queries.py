"""Ready-made jobs over a folder of corpus tables, one function for each operator.

Each takes the session and a folder that holds ``<table>.parquet``, works on every
row of its tables, and returns the operator's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (bpe, decontamination, exact_dedup, id_files, language, ranked_search, shards, toxicity,
                           whitening)
from tallyloom.llm.samples import fold
from tallyloom.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return bpe.encode_documents(_documents(spark, folder), bpe.default_ranks(), with_ids=False)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of each exact text, for every document."""
    return exact_dedup.duplicate_groups(_documents(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = decontamination.find_passages(
        _documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and say where each lies."""
    path = new_work_dir(spark, "id-files")
    id_files.write_id_files(_documents(spark, folder), path, id_files.default_tokenizer())
    return id_files.read_id_files(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 5) == 0
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 4) == 2
    model = toxicity.fit(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 39 and a place in it for every document; shards have equal bytes."""
    placed = shards.assign_shards(_documents(spark, folder), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 main components, each with variance one."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
