"""Token counts through a cache of digests: only texts that were never counted are encoded."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tokenizer import default_path, encoder
from clinlake.session import ensure_checkpoint_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file, so that counts of another version are never taken."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def content_digest(text: Column) -> Column:
    """The SHA-256 digest of a text; null counts as empty. Texts are told apart by any difference."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _read_cache(docs: DataFrame, path: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version, one row for each digest."""
    return (docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(path)
            .where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))


def _encode_missing(missing: DataFrame, tokenizer_path: str) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": [len(encode(t)) for t in batch["text"]]})

    return missing.mapInPandas(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, cache_path: str | None = None, tokenizer_path: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): n_bytes, n_tokens and over_limit.

    Counts are joined from the Parquet table at ``cache_path`` by the digests of the content and of
    the tokenizer file. Each distinct text that it lacks is encoded once and appended; the folder
    is made when it is missing. Without ``cache_path`` a new cache is begun in the checkpoint folder.
    Null texts count as empty, with 0 bytes and tokens. Two runs that append at once
    may store a text twice, which readers of the cache allow for.
    """
    spark = docs.sparkSession
    path = tokenizer_path or default_path()
    version = tokenizer_version(path)
    cache_path = cache_path or f"{ensure_checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", content_digest(F.col("text")))
    # One row stands for all copies of a text, chosen by digests alone so that no text is shuffled twice.
    unknown = texts.join(_read_cache(docs, cache_path, version), "digest", "left_anti")
    missing = unknown.groupBy("digest").agg(F.first("text").alias("text"))
    _encode_missing(missing, path).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode(
        "append").parquet(cache_path)
    counted = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return counted.join(_read_cache(docs, cache_path, version), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
