"""Erasure of patients from every table that knows them, and from changes that arrive later."""

from __future__ import annotations

from pyspark.sql import DataFrame


def erase_patients(tables: dict[str, DataFrame], patients: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the rows of ``patients`` (patient_id): by patient_id, and by patient_key in facts.

    All other rows stay as they are, keys included. A row without a patient is nobody's and stays.
    ``tables`` holds dim_patient, which tells the keys.
    """
    keys = tables["dim_patient"].join(patients, "patient_id", "left_semi").select("patient_key")

    def without(df: DataFrame) -> DataFrame:
        for column, erased in (("patient_id", patients), ("patient_key", keys)):
            if column in df.columns:
                return df.join(erased, column, "left_anti").select(*df.columns)
        return df

    return {name: without(df) for name, df in tables.items()}


def changes_to_keep(changes: DataFrame, patients: DataFrame, before: DataFrame, after: DataFrame, id_column: str) -> DataFrame:
    """``changes`` that can't bring an erased patient back.

    Dropped are those that name one of ``patients``, and those of ids whose rows were all erased: in the fact
    ``before`` the erasure, but not ``after`` it. Without that, a change would create such a row anew.
    """
    gone = before.select(id_column).join(after, id_column, "left_anti").distinct()
    return changes.join(patients, "patient_id", "left_anti").join(gone, id_column, "left_anti").select(*changes.columns)
