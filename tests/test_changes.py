"""Change capture and merges against brute-force references; the stream against the batch merge."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.operators.changes import (APPOINTMENT_MERGE, appointment_history, capture_changes, change_feed, compact_changes,
                                        merge_appointment_changes, merge_batch_log)
from clinlake.operators.kpi import dept_appt_summary, dept_appt_summary_steps
from clinlake.streaming.merge import appointment_merge_stream, CommitLog, FactMergeStream

FACT = "appt_key long, appt_id string, patient_key long, doctor_key long, appt_date date, slot string, status string"
CHANGES = ("appt_id string, appt_date date, patient_id string, doctor_id string, doctor_name string, department string, "
           "slot string, status string, action string, is_update boolean, seq long, captured_at timestamp")
T0 = dt.datetime(2026, 7, 1, 10, 0, 0)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def change(seq, appt_id, action, when, patient="p1", doctor="D1", date=dt.date(2026, 8, 1), slot="9:00", status="SCHEDULED"):
    return (appt_id, date, patient, doctor, "n", "d", slot, status, action, True, seq, when)


FACT_ROWS = [(1, "a1", 1, 1, dt.date(2026, 1, 1), "9:00", "COMPLETED"),
             (2, "a1", 1, 2, dt.date(2026, 1, 1), "9:00", "COMPLETED"),
             (3, "a2", 2, 3, dt.date(2026, 1, 2), "10:00", "SCHEDULED")]
DIM_PATIENT = [(1, "p1"), (2, "p2")]
DIM_DOCTOR = [(1, "D1"), (2, "D1"), (3, "D2")]
CHANGE_ROWS = [
    change(1, "a1", "INSERT", at(0, 10), status="CANCELLED"),
    change(2, "a1", "DELETE", at(1)),                              # same batch, larger seq: ignored
    change(3, "a3", "INSERT", at(2)),                              # new id, doctor with two rows
    change(4, "a2", "INSERT", at(6), slot=None),                   # update to NULL
    change(5, "a3", "INSERT", at(7), status="COMPLETED"),          # update of a new id
    change(6, "a4", "INSERT", at(12), patient="zz", doctor="D9"),  # unknown patient and doctor
    change(6, "a4", "INSERT", at(12), patient="zz", doctor="D9"),  # redelivered copy
    change(7, "a5", "INSERT", at(3), patient="p2", doctor=None),   # late: captured in the first batch
    change(8, "a2", "DELETE", at(13)),                             # delete: captured, not applied
]


def sequential(fact, changes, dim_patient, dim_doctor):
    """Brute force: apply the five-minute batches one after another."""
    fact = [list(r) for r in fact]
    once = {c[10]: c for c in changes}.values()
    batches = {}
    for c in once:
        batches.setdefault(int(c[11].timestamp()) // 300, []).append(c)
    pk = dict((p, k) for k, p in dim_patient)
    for w in sorted(batches):
        last = {}
        for c in sorted(batches[w], key=lambda c: c[10]):
            last[c[0]] = c
        new = []
        for appt_id, c in last.items():
            if c[8] != "INSERT":
                continue
            rows = [r for r in fact if r[1] == appt_id]
            if rows:
                for r in rows:
                    r[4], r[5], r[6] = c[1], c[6], c[7]
            else:
                doctors = [k for k, d in dim_doctor if d == c[3]] or [None]
                new += [[None, appt_id, pk.get(c[2]), d, c[1], c[6], c[7]] for d in doctors]
        top = max(r[0] for r in fact)
        new.sort(key=lambda r: (r[1], r[3] is None, r[3] or 0))
        for i, r in enumerate(new):
            r[0] = top + i + 1
        fact += new
    return Counter(tuple(r) for r in fact)


def frames(spark):
    return (spark.createDataFrame(FACT_ROWS, FACT), spark.createDataFrame(CHANGE_ROWS, CHANGES),
            spark.createDataFrame(DIM_PATIENT, "patient_key long, patient_id string"),
            spark.createDataFrame(DIM_DOCTOR, "doctor_key long, doctor_id string"))


def test_merge_equals_sequential_batches(spark):
    fact, changes, dp, dd = frames(spark)
    got = Counter(tuple(r) for r in merge_appointment_changes(fact, changes, dp, dd).collect())
    assert got == sequential(FACT_ROWS, CHANGE_ROWS, DIM_PATIENT, DIM_DOCTOR)
    by_id = {r[1]: r for r in got}
    assert by_id["a1"][6] == "COMPLETED" and by_id["a2"][5] is None and by_id["a4"][2:4] == (None, None)


def test_replaying_changes_changes_nothing(spark):
    fact, changes, dp, dd = frames(spark)
    once = Counter(tuple(r) for r in merge_appointment_changes(fact, changes, dp, dd).collect())
    twice = Counter(tuple(r) for r in merge_appointment_changes(fact, changes.unionByName(changes), dp, dd).collect())
    assert once == twice


def test_as_of_applies_only_earlier_batches(spark):
    fact, changes, dp, dd = frames(spark)
    before = merge_appointment_changes(fact, changes, dp, dd, before=at(5))
    early = [c for c in CHANGE_ROWS if c[11] < at(5)]
    assert Counter(tuple(r) for r in before.collect()) == sequential(FACT_ROWS, early, DIM_PATIENT, DIM_DOCTOR)
    first = merge_appointment_changes(fact, changes, dp, dd, before=at(-60))
    assert Counter(tuple(r) for r in first.collect()) == Counter(FACT_ROWS)


def test_batch_log(spark):
    fact, changes, _, _ = frames(spark)
    log = {r["window_start"]: r for r in merge_batch_log(fact, changes, APPOINTMENT_MERGE).collect()}
    first = log[at(0)]
    assert (first["changes"], first["keys"], first["updated"], first["inserted"], first["ignored"]) == (4, 3, 0, 2, 1)
    second = log[at(5)]
    assert (second["updated"], second["inserted"]) == (2, 0)
    assert all(r["keys"] == r["updated"] + r["inserted"] + r["ignored"] for r in log.values())


def test_capture_changes_is_a_bag_difference(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("c", 4), ("d", 5), ("d", 5)], "k string, v int")
    got = Counter(tuple(r) for r in capture_changes(old, new).collect())
    assert got == Counter({("a", 1, "DELETE"): 1, ("c", 3, "DELETE"): 1, ("c", 4, "INSERT"): 1, ("d", 5, "INSERT"): 2})


def _write_chunks(spark, folder, chunks):
    for chunk in chunks:
        spark.createDataFrame(chunk, CHANGES).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    run = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    fact, changes, dp, dd = frames(spark)
    for name, df in (("fact", fact), ("dp", dp), ("dd", dd)):
        df.write.parquet(f"{run}/{name}")
    source = f"{run}/changes"
    schema = changes.schema
    # Arrivals out of capture order: the late row for the first batch comes last.
    order = [CHANGE_ROWS[i] for i in (0, 1, 2, 3)], [CHANGE_ROWS[i] for i in (4, 5)], [CHANGE_ROWS[i] for i in (6, 8, 7)]
    _write_chunks(spark, source, order[:2])
    stream = appointment_merge_stream(source, schema, f"{run}/state", f"{run}/fact", f"{run}/dp", f"{run}/dd")
    q = stream.start(spark, trigger="availableNow", max_files_per_trigger=1)
    q.awaitTermination()
    assert len(CommitLog(spark, f"{run}/state").entries()) == 2
    _write_chunks(spark, source, order[2:])
    q = stream.start(spark, trigger="availableNow", max_files_per_trigger=1)
    q.awaitTermination()
    entries = CommitLog(spark, f"{run}/state").entries()
    assert sorted(e.batch_id for e in entries) == [0, 1, 2]
    want = Counter(tuple(r) for r in merge_appointment_changes(fact, changes, dp, dd).collect())
    assert Counter(tuple(r) for r in stream.current(spark, fact).collect()) == want
    q = stream.start(spark, trigger="availableNow")
    q.awaitTermination()
    assert len(CommitLog(spark, f"{run}/state").entries()) == 3


def test_stream_dedup_restart_emits_no_row_twice(spark, scratch):
    from clinlake.streaming.monitor import change_volume, start_change_volume, start_dedup
    run = os.path.join(scratch, f"dedup-{uuid.uuid4().hex[:8]}")
    source = f"{run}/changes"
    schema = spark.createDataFrame([], CHANGES).schema
    _write_chunks(spark, source, [CHANGE_ROWS[:5]])
    start_dedup(spark, source, schema, f"{run}/out", f"{run}/ck").awaitTermination()
    # Redelivered copies arrive after the restart, together with new changes.
    _write_chunks(spark, source, [CHANGE_ROWS[3:]])
    start_dedup(spark, source, schema, f"{run}/out", f"{run}/ck").awaitTermination()
    out = spark.read.parquet(f"{run}/out")
    seqs = [r["seq"] for r in out.collect()]
    assert sorted(seqs) == sorted({c[10] for c in CHANGE_ROWS})
    start_change_volume(spark, "appointment", source, schema, "appt_id", f"{run}/vol", f"{run}/vck").awaitTermination()
    volume = {(r["window_start"], r["action"]): (r["changes"], r["keys"]) for r in change_volume(spark.read.parquet(f"{run}/vol")).collect()}
    assert volume[(at(0), "INSERT")] == (3, 3) and volume[(at(0), "DELETE")] == (1, 1)
    assert volume[(at(10), "INSERT")] == (1, 1) and volume[(at(10), "DELETE")] == (1, 1)


def test_stream_and_readers_stop_when_the_commit_log_is_lost(spark, scratch):
    feed = spark.createDataFrame([(1, "x")], "seq long, value string")
    keep, merge = (lambda changes: changes), (lambda _, consumed: consumed)
    stream = FactMergeStream("lost_log", "", feed.schema, f"{scratch}/lost-log", keep, merge)
    stream._apply(feed, 0)
    stream._apply(feed.selectExpr("seq + 1 AS seq", "value"), 1)
    assert stream.current(spark, feed).count() == 2
    emptied = FactMergeStream("lost_log", "", feed.schema, f"{scratch}/lost-log-emptied", keep, merge)
    assert emptied.current(spark, feed).count() == 1  # nothing was merged yet
    with pytest.raises(RuntimeError, match="knows 0 of 2 merged batches"):
        emptied._apply(feed, 2)
    # The stream's own checkpoint still tells that it finished two batches.
    os.makedirs(f"{emptied.state_dir}/_checkpoint/commits")
    for batch in range(2):
        with open(f"{emptied.state_dir}/_checkpoint/commits/{batch}", "w") as file:
            file.write("v1")
    with pytest.raises(RuntimeError, match="knows 0 of 2 merged batches"):
        emptied.current(spark, feed)


def test_compacted_deliveries_merge_like_the_whole_feed(spark):
    fact, changes, dp, dd = frames(spark)
    want = sequential(FACT_ROWS, CHANGE_ROWS, DIM_PATIENT, DIM_DOCTOR)
    for first in ("seq % 2 = 0", "seq % 2 = 1", "seq > 4"):
        log = compact_changes(changes.where(first), "appt_id")
        log = compact_changes(log.unionByName(changes.where(f"NOT ({first})")), "appt_id")
        again = compact_changes(log.unionByName(changes), "appt_id")
        assert log.count() == again.count() == 7  # of eight changes two fall into one batch of a1
        assert Counter(map(tuple, merge_appointment_changes(fact, log, dp, dd).collect())) == want


def test_history_holds_the_fact_of_any_time(spark):
    fact, changes, dp, dd = frames(spark)
    extra = [change(20, "a2", "INSERT", at(20), slot=None), change(21, "a1", "INSERT", at(21), date=dt.date(2026, 1, 1), status="COMPLETED"),
             change(22, "a1", "INSERT", at(31), status="NO-SHOW")]  # the first two leave their rows as they are
    changes = changes.unionByName(spark.createDataFrame(extra, CHANGES))
    history = appointment_history(fact, changes, dp, dd).persist()
    for minute in (-60, 1, 5, 6, 10, 13, 21, 31, 60):
        held = history.where((F.col("valid_from").isNull() | (F.col("valid_from") < F.lit(at(minute))))
                             & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(at(minute)))))
        want = merge_appointment_changes(fact, changes, dp, dd, before=at(minute))
        assert Counter(map(tuple, held.drop("valid_from", "valid_to").collect())) == Counter(map(tuple, want.collect())), minute
    spans = sorted((r["valid_from"], r["valid_to"]) for r in history.where("appt_key = 1 AND valid_from IS NOT NULL").collect()
                   if r["valid_to"])
    assert spans == [] and history.where("appt_key = 1").count() == 2


def test_department_summary_goes_on_with_each_batch(spark):
    fact, changes, dp, dd = frames(spark)
    departments = dd.withColumn("department", F.when(F.col("doctor_key") == 3, "Ear"))
    steps = dept_appt_summary_steps(appointment_history(fact, changes, dp, dd), departments).collect()
    assert len(steps) == len({(r["window_start"], r["department"]) for r in steps})
    for minute in (-60, 1, 6, 11, 60):
        latest = {}
        for row in sorted(steps, key=lambda r: (r["window_start"] is not None, r["window_start"])):
            if row["window_start"] is None or row["window_start"] < at(minute):
                latest[row["department"]] = tuple(row)[1:]
        want = dept_appt_summary(merge_appointment_changes(fact, changes, dp, dd, before=at(minute)), departments).collect()
        assert set(latest.values()) == set(map(tuple, want)), minute


def test_changes_between_exports_merge_as_one_batch(spark):
    layout = "appt_id string, appt_date date, patient_id string, doctor_id string, slot string, status string"
    day = dt.date(2026, 1, 1)
    old = [("a1", day, "p1", "D1", "9:00", "COMPLETED"), ("a2", dt.date(2026, 1, 2), "p2", "D2", "10:00", "SCHEDULED"),
           ("gone", day, "p1", "D1", "9:00", "SCHEDULED")]
    new = [old[0], (*old[1][:5], "CANCELLED"), (*old[1][:5], "COMPLETED"), ("a9", day, "p2", "D1", None, "SCHEDULED")]
    order = ["appt_date", "slot", "status", "patient_id", "doctor_id"]
    before, after = (spark.createDataFrame(rows, layout) for rows in (old, new))
    feed = change_feed(before, after, "appt_id", order, at(0), last_seq=10).orderBy("seq").collect()
    assert [(r["seq"], r["appt_id"], r["action"], r["is_update"], r["status"]) for r in feed] == [
        (11, "a2", "DELETE", True, "SCHEDULED"), (12, "a2", "INSERT", True, "CANCELLED"), (13, "a2", "INSERT", True, "COMPLETED"),
        (14, "a9", "INSERT", False, "SCHEDULED"), (15, "gone", "DELETE", False, "SCHEDULED")]
    fact, _, dp, dd = frames(spark)
    changes = change_feed(before, after, "appt_id", order, at(0))
    merged = merge_appointment_changes(fact, changes, dp, dd)
    want = Counter([*FACT_ROWS[:2], (3, "a2", 2, 3, dt.date(2026, 1, 2), "10:00", "COMPLETED"),
                    (4, "a9", 2, 1, day, None, "SCHEDULED"), (5, "a9", 2, 2, day, None, "SCHEDULED")])
    assert Counter(map(tuple, merged.collect())) == want
    assert Counter(map(tuple, merge_appointment_changes(merged, changes, dp, dd).collect())) == want
    none = change_feed(after, after, "appt_id", order, at(0))
    assert none.count() == 0 and Counter(map(tuple, merge_appointment_changes(merged, none, dp, dd).collect())) == want
