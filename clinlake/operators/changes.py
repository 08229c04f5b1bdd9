"""Change capture and incremental upserts into the facts.

Plain Parquet has no MERGE, so an upsert is a join of the previous fact with the changes,
written as a new complete snapshot.

The change feed is applied in five-minute batches of ``captured_at``. Within a batch each
id keeps its change with the largest ``seq``; a kept INSERT is applied, a kept DELETE is
ignored. Applying the batches one after another is equivalent to one set-based pass,
which is how it is computed here (a feed spans thousands of batches):

* an id present in the fact takes the updated columns of its latest kept INSERT;
* an id absent from the fact is created from its first kept INSERT (keys are looked up
  from that row image) and then carries the updated columns of its latest kept INSERT;
* new surrogate keys continue from the fact's maximum in (batch, id, ...) order.

Only the last change of each id and batch counts, so a feed can be compacted to these rows:
merging the compacted feed gives the same fact, whatever was compacted when.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.keys import assign_keys
from clinlake.operators.star import FOLDED_COLUMNS, doctor_lists, folded_rows, lookup
from clinlake.session import ensure_checkpoint_dir

BATCH_INTERVAL = "5 minutes"
INSERT = "INSERT"
DELETE = "DELETE"


def capture_changes(old: DataFrame, new: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Net row changes from ``old`` to ``new`` as a bag difference, NULL equal to NULL.

    A row image occurring k more times in old gives k DELETE rows, k more times in new gives
    k INSERT rows; an update therefore shows as a DELETE plus an INSERT. The images are
    grouped (with map-side partial counts), so a frequent image costs one row per task.
    """
    cols = columns or old.columns
    signed = (old.select(*cols, F.lit(1).alias("__d"))
              .unionByName(new.select(*cols, F.lit(-1).alias("__d"))))
    net = signed.groupBy(*cols).agg(F.sum("__d").alias("__net")).where(F.col("__net") != 0)
    return net.select(*cols,
                      F.when(F.col("__net") > 0, F.lit(DELETE)).otherwise(F.lit(INSERT)).alias("action"),
                      F.explode(F.sequence(F.lit(1), F.abs(F.col("__net")).cast("int"))).alias("__copy")
                      ).drop("__copy")


def change_feed(old: DataFrame, new: DataFrame, id_column: str, order: list[str], captured_at: _dt.datetime,
                last_seq: int = 0) -> DataFrame:
    """The changes from one snapshot to the next as a feed that a merge takes in as one batch.

    Adds is_update (the id has rows of both actions), seq and captured_at to what ``capture_changes``
    finds. ``seq`` goes on from ``last_seq``; the DELETE rows of an id come before its INSERT rows,
    and these in ``order``, ascending with NULL first, so that the last of several applies.
    """
    found = capture_changes(old, new)
    per_id = Window.partitionBy(id_column)
    both = F.min("action").over(per_id) != F.max("action").over(per_id)
    sequence = [F.col(id_column).asc(), F.col("action").asc(), *(F.col(c).asc_nulls_first() for c in order)]
    numbered = assign_keys(found.withColumn("is_update", both), "seq", sequence, start=last_seq)
    return numbered.select(*found.columns, "is_update", "seq", F.lit(captured_at).alias("captured_at"))


@dataclass(frozen=True)
class MergeSpec:
    """How a change feed maps onto a fact."""

    fact: str                      # name used in logs
    id_column: str                 # natural key of the change feed and the fact
    key_column: str                # surrogate key of the fact
    update_columns: tuple          # columns a matched change overwrites, NULL included
    fact_columns: tuple            # output column order
    folded: bool = False           # one row stands for several of the fact, with as many keys


APPOINTMENT_MERGE = MergeSpec("appointment", "appt_id", "appt_key", ("appt_date", "slot", "status"),
                              ("appt_key", "appt_id", "patient_key", "doctor_key", "appt_date", "slot", "status"))
FOLDED_MERGE = MergeSpec("appointment", "appt_id", "appt_key", ("appt_date", "slot", "status"), tuple(FOLDED_COLUMNS), True)
BILLING_MERGE = MergeSpec("billing", "bill_id", "bill_key", ("bill_date", "net_amount", "payment_mode"),
                          ("bill_key", "bill_id", "patient_key", "bill_date", "net_amount", "payment_mode"))


def batch_changes(changes: DataFrame, interval: str = BATCH_INTERVAL) -> DataFrame:
    """Each change once (copies share ``seq``), tagged with the start of its captured_at window."""
    distinct = changes.dropDuplicates(["seq"])
    return distinct.withColumn("window_start", F.window("captured_at", interval).start)


def last_change_per_batch(batched: DataFrame, id_column: str) -> DataFrame:
    """Per (id, batch) the change with the largest seq."""
    w = Window.partitionBy(id_column, "window_start").orderBy(F.col("seq").desc())
    return batched.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")


def compact_changes(changes: DataFrame, id_column: str) -> DataFrame:
    """At most one change per id and batch, in the layout of the feed: all that a merge needs to know.

    A kept DELETE stays, since it keeps earlier INSERTs of its batch from applying when these arrive late.
    """
    return last_change_per_batch(batch_changes(changes), id_column).drop("window_start")


def applied_inserts(changes: DataFrame, id_column: str, before=None) -> DataFrame:
    """The changes that a merge applies: per id and batch the last one, where it is an INSERT."""
    batched = batch_changes(changes)
    if before is not None:
        batched = batched.where(F.col("window_start") < F.lit(before))
    return last_change_per_batch(batched, id_column).where(F.col("action") == INSERT)


def _insert_span(inserts: DataFrame, spec: MergeSpec, creation_columns: list[str]) -> DataFrame:
    """Per id: its first applied INSERT (creation image) and its latest one (values)."""
    first = F.min(F.struct(F.col("window_start").alias("w"), *[F.col(c) for c in creation_columns]))
    last = F.max(F.struct(F.col("window_start").alias("w"), *[F.col(c) for c in spec.update_columns]))
    return inserts.groupBy(spec.id_column).agg(first.alias("__first"), last.alias("__last"))


def _find_present(fact: DataFrame, ids: DataFrame, spec: MergeSpec) -> tuple[DataFrame, int]:
    """The ``ids`` that the fact holds, and its largest key, from one scan."""
    last_key = F.col(spec.key_column) + folded_rows() - 1 if spec.folded else F.col(spec.key_column)
    marked = fact.select(spec.id_column, last_key.alias(spec.key_column)).join(ids.withColumn("__hit", F.lit(True)), spec.id_column, "left")
    held = F.when(F.col("__hit"), F.col(spec.id_column)).alias(spec.id_column)
    found = marked.groupBy(held).agg(F.max(spec.key_column).alias("__top")).checkpoint()
    return found.where(F.col(spec.id_column).isNotNull()).select(spec.id_column), found.agg(F.max("__top")).first()[0] or 0


def _created(fact: DataFrame, span: DataFrame, spec: MergeSpec, creation_columns: list[str], look_up) -> DataFrame:
    """Rows for the ids that the fact lacks, with their keys and latest values. ``look_up`` adds the dimension keys."""
    present, top = _find_present(fact, span.select(spec.id_column), spec)
    fresh = span.join(present, spec.id_column, "left_anti").select(
        spec.id_column, F.col("__first.w").alias("__batch"), *[F.col(f"__first.{c}").alias(c) for c in creation_columns],
        *[F.col(f"__last.{c}").alias(c) for c in spec.update_columns])
    rows = look_up(fresh)
    keys = [c for c in spec.fact_columns if c not in (spec.key_column, *spec.update_columns)]
    order = [F.col("__batch").asc(), *(F.col(c).asc_nulls_last() for c in keys)]
    return assign_keys(rows.select("__batch", *keys, *spec.update_columns), spec.key_column, order, start=int(top),
                       width=folded_rows() if spec.folded else None)


def _apply(fact: DataFrame, inserts: DataFrame, spec: MergeSpec, creation_columns: list[str], look_up) -> DataFrame:
    ensure_checkpoint_dir(fact.sparkSession)
    span = _insert_span(inserts, spec, creation_columns).checkpoint()
    values = span.select(spec.id_column, F.lit(True).alias("__matched"),
                         *[F.col(f"__last.{c}").alias(f"__new_{c}") for c in spec.update_columns])
    updated = fact.join(values, spec.id_column, "left").select(*[
        (F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
         if c in spec.update_columns else F.col(c))
        for c in spec.fact_columns])
    return updated.unionByName(_created(fact, span, spec, creation_columns, look_up).select(*spec.fact_columns))


def _appointment_merge(fact: DataFrame) -> MergeSpec:
    return FOLDED_MERGE if "doctor_steps" in fact.columns else APPOINTMENT_MERGE


def _appointment_keys(spec: MergeSpec, dim_patient: DataFrame, dim_doctor: DataFrame):
    doctors = doctor_lists(dim_doctor) if spec.folded else lookup(dim_doctor, "doctor_id", "doctor_key")

    def look_up(rows: DataFrame) -> DataFrame:
        found = rows.join(lookup(dim_patient, "patient_id", "patient_key"), "patient_id", "left").join(doctors, "doctor_id", "left")
        return found.withColumn("copies", F.lit(1).cast("long")) if spec.folded else found
    return look_up


def merge_appointment_changes(fact: DataFrame, changes: DataFrame, dim_patient: DataFrame,
                              dim_doctor: DataFrame, before=None) -> DataFrame:
    """Upsert the appointment change feed, whole or compacted, into fact_appointment, batch by batch.

    ``before`` (a timestamp) applies only the batches whose window starts before it.
    A new appointment gets one row per doctor-dimension row of its doctor_id (one row with a
    NULL doctor key when there is none) and its patient key from the patient dimension.
    A folded fact gives a folded one, and moves many times fewer rows.
    """
    spec = _appointment_merge(fact)
    return _apply(fact, applied_inserts(changes, "appt_id", before), spec, ["patient_id", "doctor_id"],
                  _appointment_keys(spec, dim_patient, dim_doctor))


def merge_billing_changes(fact: DataFrame, changes: DataFrame, dim_patient: DataFrame, before=None) -> DataFrame:
    """Upsert the billing change feed, whole or compacted, into fact_billing, batch by batch.

    A new bill gets one row with its patient key looked up (NULL when unknown).
    """
    return _apply(fact, applied_inserts(changes, "bill_id", before), BILLING_MERGE, ["patient_id"],
                  lambda rows: rows.join(lookup(dim_patient, "patient_id", "patient_key"), "patient_id", "left"))


def appointment_history(fact: DataFrame, changes: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Every version that each row of fact_appointment passes through while the feed is merged.

    Adds valid_from and valid_to, the starts of the batches that began and ended a version: NULL for
    rows of ``fact`` as they are, and for versions that still hold. A batch that leaves all values as
    they were begins none. So the fact as of any time is a filter, and no past state is stored whole.
    A folded fact gives a folded history.
    """
    spec = _appointment_merge(fact)
    ensure_checkpoint_dir(fact.sparkSession)
    inserts = applied_inserts(changes, spec.id_column)
    values = F.struct(*spec.update_columns)
    in_time = Window.partitionBy(spec.id_column).orderBy("window_start")
    changed = F.lag("window_start").over(in_time).isNull() | ~F.lag("values").over(in_time).eqNullSafe(F.col("values"))
    steps = inserts.select(spec.id_column, "window_start", values.alias("values")).withColumn("changed", changed).where("changed")
    steps = steps.select(spec.id_column, "values", F.col("window_start").alias("valid_from"),
                         F.lead("window_start").over(in_time).alias("valid_to"),
                         (F.row_number().over(in_time) == 1).alias("first")).checkpoint()

    span = _insert_span(inserts, spec, ["patient_id", "doctor_id"]).checkpoint()
    created = _created(fact, span, spec, ["patient_id", "doctor_id"], _appointment_keys(spec, dim_patient, dim_doctor))
    keys = [c for c in spec.fact_columns if c not in spec.update_columns]
    standing = fact.select(*keys, values.alias("before"))
    first = steps.where("first").select(spec.id_column, F.struct("values", "valid_from", "valid_to").alias("step"))
    # The first step begins no version of a row that had its values already; the next one then ends the row as it was.
    unchanged = F.col("before").eqNullSafe(F.col("step.values"))
    as_it_was = standing.join(first, spec.id_column, "left").select(
        *keys, "before.*", F.lit(None).cast("timestamp").alias("valid_from"),
        F.when(unchanged, F.col("step.valid_to")).otherwise(F.col("step.valid_from")).alias("valid_to"))
    rows = standing.unionByName(created.select(*keys), allowMissingColumns=True)
    later = rows.join(steps, spec.id_column).where(~F.col("first") | ~F.col("before").eqNullSafe(F.col("values")))
    return as_it_was.unionByName(later.select(*keys, "values.*", "valid_from", "valid_to")).select(
        *spec.fact_columns, "valid_from", "valid_to")


def merge_batch_log(fact: DataFrame, changes: DataFrame, spec: MergeSpec) -> DataFrame:
    """What each batch did to a fact: changes, keys, updated, inserted and ignored ids."""
    ensure_checkpoint_dir(fact.sparkSession)
    batched = batch_changes(changes)
    kept = last_change_per_batch(batched, spec.id_column)
    first_insert = (kept.where(F.col("action") == INSERT).groupBy(spec.id_column)
                    .agg(F.min("window_start").alias("__created")))
    present = _find_present(fact, kept.select(spec.id_column).distinct(), spec)[0].withColumn("__present", F.lit(True))
    flagged = kept.join(first_insert, spec.id_column, "left").join(present, spec.id_column, "left")
    existed = F.coalesce(F.col("__present"), F.lit(False)) | (F.col("__created") < F.col("window_start"))
    is_insert = F.col("action") == INSERT
    per_batch = flagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(is_insert & existed).alias("updated"),
        F.count_if(is_insert & ~existed).alias("inserted"),
        F.count_if(~is_insert).alias("ignored"))
    volume = batched.groupBy("window_start").agg(F.count(F.lit(1)).alias("changes"))
    return volume.join(per_batch, "window_start").select(
        F.lit(spec.fact).alias("fact"), "window_start",
        *[F.col(c).cast("long").alias(c) for c in ("changes", "keys", "updated", "inserted", "ignored")])
