"""Links between bills and visits, people under several ids, and the extract for research."""

import collections
import datetime as dt
import hashlib
import hmac
from decimal import Decimal
from clinlake.operators.research import research_visits
from clinlake.operators.visits import link_bills_to_visits
from clinlake.plans.context import StarBuild

VISITS = ("appt_id string, appt_date date, patient_id string, doctor_id string, doctor_name string, department string, "
          "slot string, status string")


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_bills_belong_to_the_latest_visit_before_them(spark):
    visits = [("a3", day(5), "p"), ("a2", day(5), "p"), ("a2", day(5), "p"), ("a1", day(1), "p"), ("a9", day(9), "p"), ("b1", None, "q")]
    visits = [(i, d, p, None, None, None, None, "COMPLETED") for i, d, p in visits] + [("a7", day(7), "p", *[None] * 4, "NO-SHOW")]
    bills = [("1", "p", day(8)), ("2", "p", day(5)), ("3", "p", day(4)), ("4", "p", day(0)), ("5", "q", day(9)), ("6", None, day(9)),
             ("7", "p", None), ("8", "p", day(8))]
    billed = spark.createDataFrame([(*b, Decimal(i)) for i, b in enumerate(bills)],
                                   "bill_id string, patient_id string, bill_date date, net_amount decimal(18,2)")
    rows = link_bills_to_visits(billed, spark.createDataFrame(visits, VISITS)).collect()
    assert {r["bill_id"]: tuple(r)[4:] for r in rows} == {
        "1": ("a2", day(5), 3), "2": ("a2", day(5), 0), "3": ("a1", day(1), 3), "8": ("a2", day(5), 3),
        **{i: (None, None, None) for i in "4567"}}
    assert sum(r["net_amount"] for r in rows) == sum(range(8)) and len(rows) == 8


def test_bills_on_odd_rows(spark, odd):
    build = StarBuild(spark, odd)
    visits = collections.defaultdict(list)
    for row in build.appointments.where("status = 'COMPLETED' AND appt_date IS NOT NULL").collect():
        visits[row["patient_id"]].append((row["appt_date"], row["appt_id"]))
    for row in link_bills_to_visits(build.billing_master, build.appointments).collect():
        fitting = [v for v in visits[row["patient_id"]] if row["bill_date"] and v[0] <= row["bill_date"]]
        last = max((d for d, _ in fitting), default=None)
        want = (min(i for d, i in fitting if d == last), last) if fitting else (None, None)
        assert (row["appt_id"], row["visit_date"]) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected_clusters(rows):
    tidy = lambda name: " ".join(part for part in (name or "").lower().split(" ") if part)
    root = {r["patient_id"]: r["patient_id"] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for kind in ("phone", "email"):
        sharers = collections.defaultdict(list)
        for r in rows:
            if r[kind] and tidy(r["full_name"]):
                sharers[r[kind]].append((r["patient_id"], tidy(r["full_name"])))
        for group in sharers.values():
            for i, a in group:
                for j, b in group:
                    if i < j and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
                        low, high = sorted((find(i), find(j)))
                        root[high] = low
    sizes = collections.Counter(find(i) for i in root)
    return {(i, find(i), sizes[find(i)]) for i in root if sizes[find(i)] > 1}


def test_no_patient_stands_out_in_the_research_extract(spark):
    people = [(f"p{i}", dt.date(1980 + i % 10, 5, 1), "F", "North" if i < 12 else "South") for i in range(15)]
    people += [("q", dt.date(1950, 1, 1), "F", "North"), ("r", None, "F", "North"), ("unseen", dt.date(1950, 1, 1), "F", "North")]
    people += [(f"s{i}", dt.date(1991, 5, 1), None, f"State {i}") for i in range(10)]
    visits = [(f"v{p}", dt.date(2025, 3, 9), p, "D1", "Dr", "Eye", None, "COMPLETED") for p, *_ in people if p != "unseen"]
    visits += [("w", None, "p0", None, None, None, None, "COMPLETED"), visits[0], ("x", day(0), "p1", "D1", "Dr", "Eye", None, "NO-SHOW"),
               ("y", day(0), "stranger", "D1", "Dr", "Eye", None, "COMPLETED")]
    master = spark.createDataFrame(people, "patient_id string, dob date, gender string, state string")
    rows = research_visits(spark.createDataFrame(visits, VISITS), master, "made-up test secret").collect()
    token = lambda p: hmac.new(b"made-up test secret", p.encode(), hashlib.sha256).hexdigest()
    march = dt.date(2025, 3, 1)
    # The three patients of the south alone are too few, so they are left out even without their state.
    want = [(token(f"p{i}"), march, "Eye", 1980, "F", "North") for i in range(12)] + [(token("p0"), None, None, 1980, "F", "North")]
    want += [(token(f"s{i}"), march, "Eye", 1990, None, None) for i in range(10)]
    assert collections.Counter(map(tuple, rows)) == collections.Counter(want)
