"""Streaming jobs over a staging folder's change feeds.

Each job builds what its stream needs, runs the stream over everything available (an
``availableNow`` trigger drains the feed and stops) and returns the result table. Running
continuously, the same streams use a five-minute processing-time trigger: pass
``trigger=FIVE_MINUTES`` to ``run_merge_streams`` or ``FactMergeStream.start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import star
from clinlake.operators.cleanse import quarantine_billing
from clinlake.plans.batch import build_star_schema
from clinlake.plans.context import StarBuild
from clinlake.sources.csv_lines import load_csv_lines, reject_csv_lines
from clinlake.sources.sinks import RunFolder
from clinlake.sources.tables import read_table
from clinlake.streaming import merge, monitor


# The appointment fact as its stream reads it: one row per appointment.
FOLDED_TABLE = "fact_appointment_folded"


def merge_streams(spark: SparkSession, folder: str, star: RunFolder) -> dict[str, merge.FactMergeStream]:
    """Both fact merges, each with its own state folder and checkpoint, over a built star schema."""
    state = f"{star.path}/streams"
    appt_schema = read_table(spark, folder, "appointment_changes").schema
    bill_schema = read_table(spark, folder, "billing_changes").schema
    return {
        "appointment": merge.appointment_merge_stream(
            merge.stream_path(folder, "appointment_changes"), appt_schema, f"{state}/appointment",
            star.table_path(FOLDED_TABLE), star.table_path("dim_patient"), star.table_path("dim_doctor")),
        "billing": merge.billing_merge_stream(
            merge.stream_path(folder, "billing_changes"), bill_schema, f"{state}/billing",
            star.table_path("fact_billing"), star.table_path("dim_patient")),
    }


def run_merge_streams(spark: SparkSession, folder: str, which=("appointment", "billing"),
                      trigger: str = "availableNow") -> tuple[RunFolder, dict]:
    """Run the chosen merge streams side by side.

    With ``availableNow`` both drain the available changes and stop; with a processing-time
    interval they keep running until a change-free trigger has passed, then stop.
    """
    build = StarBuild(spark, folder)
    star = build_star_schema(spark, folder, build=build)
    star.write(build.folded_appointments, FOLDED_TABLE)
    streams = merge_streams(spark, folder, star)
    running = [streams[w].start(spark, trigger=trigger) for w in which]
    try:
        for q in running:
            if trigger == "availableNow":
                q.awaitTermination()
            else:
                q.processAllAvailable()
    finally:
        for q in running:
            q.stop()
    return star, streams


def stream_appointment_merge(spark: SparkSession, folder: str) -> DataFrame:
    """fact_appointment kept current by its change stream, while the billing stream runs beside it."""
    star, streams = run_merge_streams(spark, folder)
    return streams["appointment"].current(spark, star.read("fact_appointment"))


def stream_billing_merge(spark: SparkSession, folder: str) -> DataFrame:
    """fact_billing kept current by its change stream, while the appointment stream runs beside it."""
    star, streams = run_merge_streams(spark, folder)
    return streams["billing"].current(spark, star.read("fact_billing"))


def stream_billing_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """fact_billing after the upload files have arrived as a stream, with rejects and erroneous bills written beside it.

    Both come from the lines that the stream has kept, so they belong to the same state as the fact.
    """
    b, run = StarBuild(spark, folder), RunFolder.create(spark, folder, "billing_uploads")
    master, patients = run.write(b.billing_master, "billing_master"), run.write(b.dim_patient, "dim_patient")
    base = run.write(star.fact_billing(master, patients), "fact_billing")
    stream = merge.billing_upload_stream(
        merge.stream_path(folder, "bill_upload_lines"), read_table(spark, folder, "bill_upload_lines").schema, f"{run.path}/_stream",
        *map(run.table_path, ("fact_billing", "billing_master", "dim_patient")))
    stream.start(spark, "availableNow").awaitTermination()
    lines = stream.consumed(spark)
    run.write(reject_csv_lines(lines), "billing_rejects")
    run.write(quarantine_billing(load_csv_lines(lines)), "billing_error")
    return stream.current(spark, base)


def dedup_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The appointment change feed read as a stream, each change written once."""
    run = RunFolder.create(spark, folder, "dedup_change_feed")
    schema = read_table(spark, folder, "appointment_changes").schema
    q = monitor.start_dedup(spark, merge.stream_path(folder, "appointment_changes"), schema,
                            run.table_path("appointment_changes_dedup"), f"{run.path}/_checkpoint")
    q.awaitTermination()
    return run.read("appointment_changes_dedup")


def change_volume_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Change volume per feed, five-minute window and action, from both feeds read as streams."""
    run = RunFolder.create(spark, folder, "change_volume")
    feeds = (("appointment", "appointment_changes", "appt_id"), ("billing", "billing_changes", "bill_id"))
    queries = []
    for feed, table, idc in feeds:
        schema = read_table(spark, folder, table).schema
        queries.append(monitor.start_change_volume(spark, feed, merge.stream_path(folder, table), schema, idc,
                                                   run.table_path(f"{feed}_changes"),
                                                   f"{run.path}/_checkpoint_{feed}"))
    for q in queries:
        q.awaitTermination()
    tagged = run.read("appointment_changes").unionByName(run.read("billing_changes"))
    return monitor.change_volume(tagged)
