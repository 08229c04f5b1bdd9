"""CSV records parsed from raw lines: quoting, malformed records and the manifest."""

import os
import uuid

import pytest

from clinlake.sources import csv_lines, files
from clinlake.sources.sinks import write_parquet
from clinlake.sources.tables import STAGING_LAYOUTS, read_staging
from tests.helpers import bag


def lines(spark, texts, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


HEADER = "BILL_ID,BILL_DATE,PATIENT_ID,SERVICE_CODE,SERVICE_DESC,DEPARTMENT,GROSS,DISCOUNT,TAX,NET,MODE,INSURER"


def test_quoting_nulls_and_rejects(spark):
    texts = [HEADER,
             '1,2025-01-01,p,S,"Desc, with comma",Dept,10.00,1.00,0.50,9.50,Cash,',
             ',2025-01-01,p,S,"say ""hi""",Dept,10,1,1,10,"","Ins"\r',
             '',
             '3,2025-01-01,p,S,"open,Dept,10,1,1,10,Cash,Ins',
             '4,2025-01-01,p,S,D,Dept,10,1,1,10,Cash',
             '5,2025-01-01,p,S,D,Dept,10,1,1,10,Cash,Ins,extra',
             '6,2025-01-01,p,S,D,Dept,10,1,1,10,Cash,Ins\r']
    df = lines(spark, texts)
    ok = {r["line_no"]: r for r in csv_lines.load_csv_lines(df).collect()}
    assert set(ok) == {2, 3, 8}
    assert ok[2]["service_desc"] == "Desc, with comma" and ok[2]["insurer_name"] is None
    assert ok[3]["bill_id"] is None and ok[3]["service_desc"] == 'say "hi"'
    assert ok[3]["payment_mode"] == "" and ok[3]["insurer_name"] == "Ins"
    assert ok[8]["insurer_name"] == "Ins"
    bad = {r["line_no"]: r["reason"] for r in csv_lines.reject_csv_lines(df).collect()}
    assert bad == {4: "EMPTY", 5: "UNCLOSED_QUOTE", 6: "FIELD_COUNT", 7: "FIELD_COUNT"}


def test_loaded_and_rejected_cover_every_body_line(spark, small):
    df = spark.read.parquet(f"{small}/bill_upload_lines.parquet")
    body = df.where("line_no <> 1").select("file_name", "line_no")
    loaded = csv_lines.load_csv_lines(df).select("file_name", "line_no")
    rejected = csv_lines.reject_csv_lines(df).select("file_name", "line_no")
    both = loaded.unionByName(rejected)
    assert both.count() == body.count() and both.exceptAll(body).count() == 0


def test_manifest_counts_bytes_with_line_feeds(spark):
    df = lines(spark, ["ab", "é", ""], "x.csv")
    row = csv_lines.file_manifest(df).first()
    assert (row["lines"], row["bytes"]) == (3, 3 + 3 + 1)


@pytest.fixture
def upload(scratch):
    """A made-up upload: a record over three lines, one with an open quote, a short and a long one."""
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "upload.csv"), "w", newline="") as file:
        file.write('A,B,C\n1,x,"q,1"\n2,"first\n\nthird ""line""",\r\n3,z,w,extra\n4,,""\n5,y\n6,"open,a\n7,b,c\n')
    return folder


def test_records_may_span_lines_and_rejects_keep_their_place(spark, upload):
    got = {r["line_no"]: tuple(r)[2:] for r in files.load_csv(spark, upload, ["a", "b", "c"]).collect()}
    assert got == {2: ("1", "x", "q,1"), 3: ("2", 'first\n\nthird "line"', None), 7: ("4", None, ""), 10: ("7", "b", "c")}
    bad = files.reject_csv(spark, upload, ["a", "b", "c"]).collect()
    assert {(r["line_no"], r["line"], r["reason"]) for r in bad} == {
        (6, "3,z,w,extra", "FIELD_COUNT"), (8, "5,y", "FIELD_COUNT"), (9, '6,"open,a', "UNCLOSED_QUOTE")}
    assert all(r["file_name"].endswith("upload.csv") for r in bad)


def test_lines_are_numbered_across_the_splits_of_a_file(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    for name, count in (("long.csv", 3000), ("short.csv", 2)):
        with open(os.path.join(folder, name), "w") as file:
            file.writelines(f"line {k}\n" for k in range(1, count + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert files.read_lines(spark, folder).select("file_name").rdd.getNumPartitions() > 3
        read = files.read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(read) == 3002 and all(r["line"] == f"line {r['line_no']}" for r in read)


def test_csv_files_give_back_every_value(spark, odd, scratch):
    for name, columns in STAGING_LAYOUTS.items():
        table = read_staging(spark, odd, name)
        path = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
        table.write.options(header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False,
                            ignoreTrailingWhiteSpace=False).csv(path)
        assert files.reject_csv(spark, path, columns).count() == 0
        assert bag(files.load_csv(spark, path, columns).select(*columns).collect()) == bag(table.collect())


def test_files_are_listed(spark, upload):
    listing = files.list_files(spark, upload, "*.csv").collect()
    assert len(listing) == 1 and listing[0]["length"] > 0


def test_lines_are_not_shuffled_to_number_and_join_them(spark, upload, scratch):
    lines = files.read_lines(spark, upload)
    parts, _ = write_parquet(csv_lines.split_records(lines), f"{scratch}/parts-{uuid.uuid4().hex}")
    for found in (lines, csv_lines.join_split_records(lines, parts)):
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert parts.count() > 0
    assert bag(csv_lines.join_split_records(lines, parts).collect()) == bag(csv_lines.join_split_records(lines).collect())
