"""Every operator and the whole pipeline on tables without rows, without labels and with odd rows; all texts are made up."""

import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinlake.llm import queries
from clinlake.llm.languages import fit_language_model, identify_languages
from clinlake.llm.secrets import find_candidates, fit_secret_filter, scan_secrets

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, removed_lines string"
JOBS = [queries.pack_corpus, queries.find_benchmark_leaks, queries.judge_quality, queries.predict_languages,
        queries.remove_repeated_passages, queries.find_near_duplicates, queries.count_corpus_tokens, queries.filter_urls,
        queries.predict_toxicity, queries.score_corpus, corpus_pipeline.run]


def write_tables(spark, scratch, documents):
    folder = f"{scratch}/corpus-{uuid.uuid4().hex[:8]}"
    layouts = {"documents": (documents, DOCUMENTS), "labels": ([], "doc_id long, quality int, toxic int"),
               "benchmark": ([], "item_id string, text string"), "pages": ([], "page_id long, url string, html string")}
    for name, (rows, schema) in layouts.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, scratch):
    return write_tables(spark, scratch, [])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_in_no_rows_out(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_pipeline_on_odd_rows(spark, scratch):
    words = "the river ran past an old stone mill while seven children counted boats under a grey and windy sky".split()
    text = lambda k: " ".join(words[k % 7:] + words[:k % 7] + [f"number{k}x{j}" for j in range(9)])
    rows = [(k, text(k), "en", None, len(text(k)), "mine", "yours") for k in range(30)]
    rows += [(100, text(3), None, None, None, None, None), (101, None, "en", None, None, None, None), (102, "", None, None, 0, None, None),
             (103, "123 456", None, None, 7, None, None), rows[5], (None, text(99), "en", "x", 9, None, None)]
    folder = write_tables(spark, scratch, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), DOCUMENTS)
        assert {r.score for r in docs.where("doc_id < 30").collect()} == {"mine"}
        assert {r.removed_lines for r in docs.where("doc_id < 30").collect()} == {"yours"}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {*range(30), None}


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[3:] for r in identify_languages(docs, fit_language_model(docs)).collect()] == [("und", 0.0, 0.0, True)]


@pytest.mark.parametrize("label, verdict", [(None, True), (True, True), (False, False)])
def test_secrets_with_labels_of_one_class_or_none(spark, label, verdict):
    docs = spark.createDataFrame([(1, "the key is token=a8f5f167f44f4964e6c998dee827110c today")], "doc_id long, text string")
    model = fit_secret_filter(find_candidates(docs).withColumn("is_secret", F.lit(label).cast("boolean")))
    assert [r.is_secret for r in scan_secrets(docs, model).collect()] == [verdict]
    assert scan_secrets(docs.where("false"), model).collect() == []
