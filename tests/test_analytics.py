"""Approximate aggregates, identity clusters and the no-show model against exact or held-out checks."""

import datetime as dt
import random

from pyspark.sql import functions as F
from clinlake.operators.risk import appointment_features, score, train_no_show_model


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}


def _brute_force(rows):
    pairs = []
    for attr in ("phone", "email"):
        seen = {}
        for r in rows:
            v = r[attr]
            if v is not None and v != "":
                seen.setdefault(v, []).append(r["patient_id"])
        for ids in seen.values():
            pairs += [(ids[0], i) for i in ids[1:]]
    return _components(pairs, [r["patient_id"] for r in rows])


def test_features_know_neither_their_own_outcome_nor_later_ones(spark):
    def features(outcome):
        rows = [(k, f"a{k // 3}", 1, k % 3, dt.date(2025, 1, 1 + k // 3), "9:00", "NO-SHOW" if k // 3 < 2 else "COMPLETED")
                for k in range(15)]  # five appointments, each with three spellings of its doctor
        rows = [(*r[:6], outcome) if r[1] == "a2" else r for r in rows]
        fact = spark.createDataFrame(rows, "appt_key long, appt_id string, patient_key long, doctor_key long, "
                                           "appt_date date, slot string, status string")
        patients = spark.createDataFrame([(1, "MALE", None)], "patient_key long, gender string, dob date")
        doctors = spark.createDataFrame([(k, f"Dept{k}") for k in range(3)], "doctor_key long, department string")
        return {r["appt_id"]: r for r in appointment_features(fact, patients, doctors).collect()}

    came, missed = features("COMPLETED"), features("NO-SHOW")
    history = lambda found: {k: (r["prior_visits"], r["prior_rate"]) for k, r in found.items()}
    assert history(came) == {"a0": (0, -1), "a1": (1, 1), "a2": (2, 1), "a3": (3, 2 / 3), "a4": (4, 0.5)}
    assert {k for k in came if history(came)[k] != history(missed)[k]} == {"a3", "a4"}


def test_no_show_model_beats_chance_on_later_dates(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hour = rnd.choice([9, 10, 11, 15, 16, 17])
        late = hour >= 15
        status = "NO-SHOW" if rnd.random() < (0.6 if late else 0.1) else "COMPLETED"
        rows.append((i, f"a{i}", i % 300, i % 5, dt.date(2025, 1, 1) + dt.timedelta(days=i % 200), f"{hour}:00", status))
    fact = spark.createDataFrame(rows, "appt_key long, appt_id string, patient_key long, doctor_key long, "
                                       "appt_date date, slot string, status string")
    dp = spark.createDataFrame([(k, "FEMALE" if k % 2 else "MALE", dt.date(1980, 1, 1)) for k in range(300)],
                               "patient_key long, gender string, dob date")
    dd = spark.createDataFrame([(k, f"Dept{k}") for k in range(5)], "doctor_key long, department string")
    feats = appointment_features(fact, dp, dd)
    later = F.col("appt_date") >= dt.date(2025, 6, 1)
    train, test = feats.where(~later), feats.where(later)
    model = train_no_show_model(train)
    scored = score(model, test).select("label", "no_show_probability").collect()
    pos = [r["no_show_probability"] for r in scored if r["label"] == 1.0]
    neg = [r["no_show_probability"] for r in scored if r["label"] == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.7
