"""No-show risk: a logistic regression on past appointment outcomes, scoring scheduled visits.

Training rows are appointments that ended COMPLETED or NO-SHOW; the label is NO-SHOW.
Features: doctor department, weekday and hour of the slot, patient gender and age, and the
patient's no-shows on earlier dates. Training and scoring run on Spark ML, distributed over the fact's partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.star import lookup
from clinlake.session import ensure_checkpoint_dir

OUTCOMES = ("COMPLETED", "NO-SHOW")
CATEGORICAL = ("department", "weekday", "gender")
NUMERIC = ("slot_hour", "age", "prior_rate", "prior_visits")


def slot_hour(slot) -> F.Column:
    """Hour of day of a slot such as ``14:00``, ``9:30`` or ``2:30 PM`` (NULL when unreadable)."""
    m = F.regexp_extract(slot, r"\A\s*([0-9]{1,2}):[0-9]{2}\s*([AaPp][Mm])?\s*\z", 1)
    ap = F.upper(F.regexp_extract(slot, r"\A\s*[0-9]{1,2}:[0-9]{2}\s*([AaPp][Mm])\s*\z", 1))
    h = F.when(m != "", m.cast("int"))
    return (F.when(ap == "PM", F.when(h < 12, h + 12).otherwise(h))
            .when(ap == "AM", F.when(h == 12, F.lit(0)).otherwise(h))
            .otherwise(h))


def _one_row_each(fact_appointment: DataFrame) -> DataFrame:
    """One row per appointment: the fact repeats it for each spelling of its doctor. A finished row comes first."""
    columns = ["appt_key", "patient_key", "doctor_key", "appt_date", "slot", "status"]
    order = F.struct((~F.coalesce(F.col("status").isin(*OUTCOMES), F.lit(False))).alias("open"), *columns)
    return fact_appointment.groupBy("appt_id").agg(F.min(order).alias("row")).select("appt_id", *(f"row.{c}" for c in columns))


def _earlier_visits(appointments: DataFrame) -> DataFrame:
    """Per patient and date the number of finished appointments on earlier dates, and of those missed."""
    finished = F.col("status").isin(*OUTCOMES)
    days = appointments.where(F.col("patient_key").isNotNull() & F.col("appt_date").isNotNull()).groupBy(
        "patient_key", "appt_date").agg(F.count_if(finished).alias("n"), F.count_if(F.col("status") == "NO-SHOW").alias("missed"))
    before = Window.partitionBy("patient_key").orderBy("appt_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("patient_key", "appt_date", F.sum("n").over(before).alias("visits"), F.sum("missed").over(before).alias("missed"))


def appointment_features(fact_appointment: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """One row per appointment with model features and, for finished visits, the label.

    A patient's history ends on the day before the appointment, so no row knows its own outcome or a later one.
    """
    appointments = _one_row_each(fact_appointment)
    rows = (appointments
            .join(lookup(dim_doctor, "doctor_key", "department"), "doctor_key", "left")
            .join(dim_patient.select("patient_key", "gender", "dob"), "patient_key", "left")
            .join(_earlier_visits(appointments), ["patient_key", "appt_date"], "left"))
    n = F.coalesce("visits", F.lit(0))
    return rows.select(
        "appt_key", "appt_id", "patient_key", "doctor_key", "appt_date", "slot", "status",
        F.coalesce(F.col("department"), F.lit("unknown")).alias("department"),
        F.coalesce(F.dayofweek("appt_date").cast("string"), F.lit("unknown")).alias("weekday"),
        F.coalesce(F.col("gender"), F.lit("UNKNOWN")).alias("gender"),
        F.coalesce(slot_hour(F.col("slot")), F.lit(-1)).cast("double").alias("slot_hour"),
        F.coalesce(F.floor(F.months_between("appt_date", "dob") / 12), F.lit(-1)).cast("double").alias("age"),
        F.when(n > 0, F.col("missed") / n).otherwise(F.lit(-1.0)).cast("double").alias("prior_rate"),
        n.cast("double").alias("prior_visits"),
        F.when(F.col("status").isin(*OUTCOMES), (F.col("status") == "NO-SHOW").cast("double")).alias("label"))


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_no_show_model(features: DataFrame) -> PipelineModel:
    """Fit the model on finished appointments.

    The fitted model is returned as a copy, which drops the training summary: the summary
    holds the session and would otherwise travel with every scoring task.
    """
    return _pipeline().fit(features.where(F.col("label").isNotNull())).copy()


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``no_show_probability`` to each row."""
    scored = model.transform(features)
    return scored.withColumn("no_show_probability", vector_to_array("probability")[1])


def no_show_risk(fact_appointment: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Scheduled appointments with their predicted no-show probability and a risk band."""
    ensure_checkpoint_dir(fact_appointment.sparkSession)
    feats = appointment_features(fact_appointment, dim_patient, dim_doctor).checkpoint()  # the fit reads them many times
    model = train_no_show_model(feats)
    base_rate = F.lit(feats.agg(F.avg("label")).first()[0] or 0.0)
    scheduled = score(model, feats.where(F.col("status") == "SCHEDULED"))
    p = F.col("no_show_probability")
    band = F.when(p >= base_rate * 1.5, "HIGH").when(p >= base_rate, "MEDIUM").otherwise("LOW")
    return scheduled.select("appt_key", "appt_id", "patient_key", "doctor_key", "appt_date", "slot",
                            p.alias("no_show_probability"), band.alias("risk_band"))
