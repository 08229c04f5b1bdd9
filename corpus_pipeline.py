"""Prepares a corpus for training: one stage after the other, each written before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.decontamination import find_contamination
from clinlake.llm.languages import fit_language_model, identify_languages
from clinlake.llm.line_dedup import remove_repeated_lines
from clinlake.llm.near_duplicates import group_near_duplicates
from clinlake.llm.packing import pack_documents
from clinlake.session import ensure_checkpoint_dir, new_run_id
from clinlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those unlike every language of the corpus.

    Without any labelled text no language is known, so only documents without letters go. Repeated rows
    and rows without an id are judged like others.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    # Whole rows go through in one column, so that none of theirs is taken for a result.
    judged = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where(~F.col("rejected")).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves each passage in the first document that holds it, and drops documents that held nothing else.

    Rows that repeat an id and text keep the same lines each. Documents without an id come last.
    """
    own = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_lines(docs.select(*(c for c in docs.columns if c not in own), F.struct(F.lit(0), *own).alias("own")))
    kept = cut.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return kept.select(*(F.col(f"own.{c}").alias(c) if c in own else F.col(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, and all without an id."""
    repeated = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten neighbouring words of a benchmark text, or all words of a shorter one.

    Documents without an id stay.
    """
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    leaked = found.where("contaminated").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places what is left in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; what each one returns is kept beside the checkpoints."""
    root = f"{ensure_checkpoint_dir(spark)}/{new_run_id('corpus')}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
