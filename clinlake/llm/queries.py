"""The corpus jobs with their production settings: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.decontamination import find_contamination
from clinlake.llm.language_scores import score_texts
from clinlake.llm.languages import fit_language_model, identify_languages
from clinlake.llm.line_dedup import remove_repeated_lines
from clinlake.llm.near_duplicates import group_near_duplicates
from clinlake.llm.packing import pack_documents
from clinlake.llm.quality_rules import apply_quality_rules
from clinlake.llm.token_counts import count_tokens
from clinlake.llm.toxicity import fit_toxicity_model, score_toxicity
from clinlake.llm.url_filter import judge_urls
from clinlake.sources.tables import read_table

TOXIC_FROM = 0.3


def held_out() -> Column:
    """A quarter of all documents, by their ids, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Says of each document how many words it shares with benchmark texts, and with which."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures each document and says whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of each document from a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts passages from each document that occurred before."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share four fifths of their runs of four words."""
    return group_near_duplicates(read_table(spark, folder, "documents"), run=4)


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Counts the tokens of each document."""
    return count_tokens(read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks each page by its address."""
    return judge_urls(read_table(spark, folder, "pages"))


def predict_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each document for toxicity with a model of the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Gives each document its probability under a word model of six sevenths of all documents."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_table(spark, folder, "documents"), learned).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
