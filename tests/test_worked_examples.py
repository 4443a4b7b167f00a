"""Test full report output on small datasets against hand-computed results, independent of the SQL definitions."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tests.compare import rows
from tests.network import NOON, bill, change, hospital, open_stay, patient, stay
from wardline.changes.feed import status_periods
from wardline.defaults import AS_OF
from wardline.reports import donors, hospitals, quality, returns, stays


def march(day: int) -> date:
    return date(2023, 3, day)


def test_bill_consistency_checks(tables_of):
    paid_fields = {
        "patient_paid": 100,
        "payment_status": "Paid",
        "payment_date": march(1),
    }
    billing = [
        bill(1, **paid_fields),
        bill(2, 1000, provider_id=1, insurance_covered=1000, patient_paid=None),
        bill(3, 0, payment_status=None, payment_date=march(2)),
        bill(4, "-0.01"),
        bill(5, insurance_covered=1),
        bill(6, 2000, provider_id=1, insurance_covered="1000.01"),
        bill(7, payment_status="Paid", patient_paid=None),
        bill(8, payment_status="Rejected", payment_date="2023-02-28"),
        bill(9, 2000, provider_id=77, insurance_covered=2000),
        bill(99, "99.99", **paid_fields),
    ]
    violations_df = quality.bill_consistency_checks(
        tables_of(admissions=[stay(n) for n in range(10)], billing=billing)
    )
    assert rows(violations_df) == [
        (4, "negative_total", 4, 1),
        (4, "overpaid", 4, 1),
        (5, "covered_without_insurer", 5, 1),
        (6, "covered_over_limit", 6, 1),
        (7, "paid_with_balance", 7, 1),
        (7, "paid_without_date", 7, 1),
        (8, "dated_but_unpaid", 8, 1),
        (8, "paid_before_admission", 8, 1),
        (99, "overpaid", 99, None),
    ]


def test_duplicate_stays(tables_of):
    non_duplicates = [
        {"patient_id": 2},
        {"admission_date": march(2)},
        {"medical_condition": "Flu "},
    ]
    tables = tables_of(
        admissions=[
            *(stay(3), stay(2, medical_condition="FLU", doctor_id=5), open_stay(4)),
            *(stay(5, hospital_id=2), stay(6, hospital_id=2)),
            *(stay(n, **overrides) for n, overrides in enumerate(non_duplicates, 7)),
        ],
        billing=[bill(2, 30), bill(3, 70), bill(7, 5)],
    )
    expected = [
        (1, 1, march(1), "flu", 2, 3, 2, 30),
        (1, 2, march(1), "flu", 5, 2, 0, 0),
    ]
    assert rows(quality.duplicate_stays(tables)) == expected


def test_change_feed_gaps(tables_of):
    changes = [
        change(1, "UPDATE", stay(1), old_status="Admitted"),
        change(2, "UPDATE", stay(1, status=None), old_status="Critical"),
        change(3, "DELETE", stay(1, status=None), old_status=None),
        change(4, "UPDATE", stay(1), old_status=None),
        change(5, "INSERT", open_stay(2)),
        change(6, "INSERT", open_stay(3)),
        change(7, "UPDATE", stay(3), old_status=None),
        change(8, "DELETE", stay(4), old_status="Discharged"),
    ]
    tables = tables_of(
        admissions=[open_stay(1), stay(2)], admission_changes=changes[::-1] * 2
    )
    assert rows(quality.change_feed_gaps(tables)) == [
        (2, 1, "update_missing", "Discharged", "Critical"),
        (4, 1, "insert_missing", None, None),
        (5, 2, "delete_missing", "Discharged", None),
        (7, 3, "update_missing", "Admitted", None),
        (8, 4, "insert_missing", None, "Discharged"),
    ]


def test_hospital_revenue(tables_of):
    tables = tables_of(
        hospitals=[hospital(1), hospital(2), hospital(3)],
        admissions=[
            stay(1, status="Critical"),
            stay(2, doctor_id=2),
            stay(3, hospital_id=2),
            stay(4, hospital_id=3),
        ],
        billing=[
            bill(1, 100, insurance_covered=60, patient_paid=None),
            bill(
                2,
                "50.01",
                insurance_covered=None,
                patient_paid=20,
                payment_status="Partially Paid",
            ),
            bill(3, 10, insurance_covered=None),
        ],
    )
    assert rows(
        hospitals.hospital_revenue(tables).drop(
            "hospital_name", "hospital_type", "state"
        )
    ) == [
        (
            1,
            10,
            2,
            1,
            2,
            Decimal("150.01"),
            60,
            20,
            Decimal("70.01"),
            Decimal("75.01"),
            1,
            1,
        ),
        (2, 10, 1, 1, 1, 10, None, 0, None, 10, 1, 0),
    ]


def test_care_episodes(tables_of):
    tables = tables_of(
        admissions=[
            stay(9),
            stay(
                2,
                admission_date="2023-04-03",
                discharge_date="2023-04-10",
                hospital_id=2,
            ),
            stay(3, admission_date="2023-05-11", discharge_date="2023-05-20"),
            open_stay(4, admission_date="2023-05-12"),
            stay(5, admission_date="2023-05-13", discharge_date="2023-05-14"),
            stay(6, patient_id=2),
        ],
        billing=[bill(9, 10), bill(2, 5), bill(4, 1)],
    )
    assert rows(returns.care_episodes(tables)) == [
        (3, 1, date(2023, 5, 11), None, 2, 1, 1),
        (5, 1, date(2023, 5, 13), date(2023, 5, 14), 1, 1, 0),
        (6, 2, march(1), march(4), 1, 1, 0),
        (9, 1, march(1), date(2023, 4, 10), 2, 2, 15),
    ]


def test_daily_bed_occupancy(tables_of):
    day_ranges = [(1, 4), (1, 2), (3, 3), (4, 3), (5, 9)]
    admissions = [
        stay(n, admission_date=march(a), discharge_date=march(b))
        for n, (a, b) in enumerate(day_ranges)
    ]
    tables = tables_of(
        hospitals=[hospital(1), hospital(2, bed_capacity=0)],
        admissions=[*admissions, open_stay(9, admission_date=march(3))],
    )
    assert rows(stays.daily_bed_occupancy(tables, march(2), march(4))) == [
        (1, march(2), 0, 1, 1, 0.1),
        (1, march(3), 2, 2, 2, 0.2),
        (1, march(4), 1, 1, 1, 0.1),
        *((2, march(day), 0, 0, 0, None) for day in (2, 3, 4)),
    ]


def test_open_stay_donor_supply(tables_of):
    patients = [
        patient(1, blood_type="A+", dob="2007-06-30"),
        patient(2, blood_type="O-", dob="1990-01-01"),
        patient(3, blood_type="A-", dob="1990-01-01"),
        patient(4, blood_type="O+", dob="1959-07-01"),
        patient(5, blood_type="O-", dob="1959-06-30"),
        patient(6, blood_type="O-", dob="2007-07-01"),
        patient(7, blood_type="B-"),
        patient(8, blood_type="O-"),
    ]
    closed_stays = [stay(n, patient_id=n) for n in (2, 3, 5, 7)]
    closed_stays += [stay(4, patient_id=4, hospital_id=2), stay(9, patient_id=2)]
    tables = tables_of(
        patients=patients,
        admissions=[
            open_stay(1),
            open_stay(6, patient_id=6, hospital_id=2),
            *closed_stays,
        ],
    )
    assert rows(donors.open_stay_donor_supply(tables, AS_OF)) == [
        (1, 1, 1, "A+", 3, 2, 2),
        (6, 6, 2, "O-", 1, 0, None),
    ]


def test_admission_status_history(tables_of):
    events = [
        ("INSERT", "Admitted"),
        ("UPDATE", "Admitted"),
        ("UPDATE", None),
        ("UPDATE", None),
        ("UPDATE", "Critical"),
        ("DELETE", "Critical"),
        ("INSERT", "Critical"),
    ]
    times = [NOON + timedelta(hours=n) for n in range(len(events))]
    changes = [
        change(n, op, stay(1, status=status), changed_at=times[n])
        for n, (op, status) in enumerate(events)
    ]
    assert rows(
        status_periods(tables_of(admission_changes=changes[::-1] * 2).admission_changes)
    ) == [
        (0, 1, "Admitted", times[0], times[2], 2),
        (2, 1, None, times[2], times[4], 2),
        (4, 1, "Critical", times[4], times[5], 1),
        (6, 1, "Critical", times[6], None, 1),
    ]
