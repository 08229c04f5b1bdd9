import datetime as dt
import os
import uuid
from decimal import Decimal

from clinlake.plans import streams
from clinlake.streaming.merge import billing_upload_stream

LINES = "file_name string, line_no long, line string"


def record(bill, date="2025-03-01", patient="p", gross="10", mode="cash"):
    return f"{bill},{date},{patient},S1,Check,Eye,{gross},0,0,{gross},{mode},"


ARRIVALS = [  # made-up upload lines; the later file comes first
    [("b.csv", 1, record("header")), ("b.csv", 2, record("known", gross="30")), ("b.csv", 3, record("new2", patient="stranger")),
     ("b.csv", 4, "too,short\r")],
    [("a.csv", 2, record("known", gross="20")), ("a.csv", 3, record("trusted", gross="99")), ("a.csv", 4, record("new1", gross="-5")),
     ("a.csv", 5, record("")), ("a.csv", 6, '"open')],
    [("c.csv", 2, record("new1", date="", gross="7")), ("c.csv", 3, record("new3"))],
]


def run_uploads(spark, scratch, arrivals):
    """The fact and the kept lines after files have arrived one by one, with a restart of the stream for each."""
    place = os.path.join(scratch, f"uploads-{uuid.uuid4().hex}")
    march = dt.date(2025, 3, 1)
    tables = {
        "fact": ([(1, "known", 5, march, Decimal("1.00"), "CASH"), (2, "other", None, None, None, None), (9, "trusted", 5, march, Decimal("2.00"), "CASH")],
                 "bill_key long, bill_id string, patient_key long, bill_date date, net_amount decimal(18,2), payment_mode string"),
        "master": ([("known", "dirty_source"), ("other", "dirty_source"), ("trusted", "clean_source")], "bill_id string, data_source string"),
        "patients": ([(5, "p")], "patient_key long, patient_id string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{place}/{name}")
    os.makedirs(f"{place}/incoming")
    stream = billing_upload_stream(f"{place}/incoming", spark.createDataFrame([], LINES).schema, f"{place}/state",
                                   *(f"{place}/{name}" for name in tables))
    for rows in arrivals:
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{place}/incoming")
        stream.start(spark, "availableNow").awaitTermination()
    stream.start(spark, "availableNow").awaitTermination()  # nothing new
    return sorted(map(tuple, stream.current(spark, None).collect())), sorted(map(tuple, stream.consumed(spark).collect()))


def test_uploads_give_the_same_fact_in_any_order_of_arrival(spark, scratch):
    fact, kept = run_uploads(spark, scratch, ARRIVALS)
    march = dt.date(2025, 3, 1)
    by_bill = {r[1]: (r[0], *r[2:]) for r in fact}
    assert len(by_bill) == len(fact) == 6
    assert by_bill["known"] == (1, 5, march, Decimal("30.00"), "CASH")
    assert by_bill["other"] == (2, None, None, None, None) and by_bill["trusted"] == (9, 5, march, Decimal("2.00"), "CASH")
    assert by_bill["new1"][1:] == (5, None, Decimal("7.00"), "CASH") and by_bill["new2"][1:] == (None, march, Decimal("10.00"), "CASH")
    assert {by_bill[b][0] for b in ("new1", "new2", "new3")} == {10, 11, 12}
    # rejected lines and the bills without an id or with a negative amount are kept, older records and headers aren't
    assert {r[:2] for r in kept} == {("b.csv", 2), ("b.csv", 3), ("b.csv", 4), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("a.csv", 6),
                                     ("c.csv", 2), ("c.csv", 3)}
    together = run_uploads(spark, scratch, [[row for rows in reversed(ARRIVALS) for row in rows]])
    assert together == (fact, kept)


def test_uploaded_files_leave_one_row_for_each_bill(spark, odd):
    found = streams.stream_billing_uploads(spark, odd)
    assert found.count() == found.select("bill_id").distinct().count() == found.select("bill_key").distinct().count()
