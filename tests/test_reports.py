"""Test report boundary conditions, sort order and input validation against hand-computed cases."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import collect_as_dict, get_runnable_job, rows
from tests.network import bill, doctor, hospital, open_stay, patient, stay, treatment
from wardline import Tables, read_tables
from wardline.defaults import AS_OF
from wardline.errors import RequestError
from wardline.reports import (
    bills,
    conditions,
    donors,
    hospitals,
    quality,
    returns,
    search,
    stays,
)
from wardline.schema import BLOOD_TYPES


def billed(*amounts_and_stays: tuple[object, dict]) -> dict[str, list[dict]]:
    return {
        "admissions": [
            stay(n, **overrides)
            for n, (_, overrides) in enumerate(amounts_and_stays, 1)
        ],
        "billing": [
            bill(n, amount) for n, (amount, _) in enumerate(amounts_and_stays, 1)
        ],
    }


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("admission_summary", ["admission_date"], True),
        ("billing_breakdown", ["total_amount"], True),
        ("hospital_scorecard", ["total_revenue"], True),
        ("doctor_leaderboard", ["total_patients"], True),
        ("monthly_revenue_trend", ["payment_month"], False),
        ("readmissions", ["days_since_last_discharge"], False),
        ("bills_above_condition_avg", ["above_avg_by"], True),
        ("billing_reconciliation", ["unexplained_gap"], True),
        ("patient_spend_tiers", ["lifetime_spend"], True),
        ("admission_trends", ["adm_month"], False),
        ("seniority_ladder", ["band_level", "years_exp"], False),
        ("condition_severity", ["severity_rank"], False),
        ("condition_avg_billing", ["avg_billing"], True),
        ("patient_history", ["admission_date"], False),
        ("recent_audit", ["changed_at", "log_id"], True),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, tiny_slices, name, columns, descending):
    keys = [
        [row[column] for column in columns]
        for row in get_runnable_job(name)(spark, awkward_dir).collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys, reverse=descending)


def test_reports_run_on_plain_dataframes(spark, awkward_dir):
    stored_tables = read_tables(spark, awkward_dir)
    df_tables = Tables.of(
        admissions=stored_tables.admissions, billing=stored_tables.billing
    )
    assert rows(conditions.condition_avg_billing(df_tables)) == rows(
        conditions.condition_avg_billing(stored_tables)
    )


def test_open_stay_length_and_age_use_as_of_date(tables_of):
    tables = tables_of(admissions=[open_stay(1, test_results=None)])
    summary_df = stays.admission_summary(tables, date(2023, 3, 11))
    assert rows(summary_df, "los_days", "current_age", "clinical_action") == [
        (10, 43, "Awaiting Results")
    ]


def test_breakdown_includes_uninsured_zero_and_overpaid_bills(tables_of):
    tables = tables_of(
        admissions=[stay(1), stay(2), stay(3)],
        billing=[
            bill(1, 0, provider_id=99),
            bill(2, 80, provider_id=1, insurance_covered=81, payment_date="2023-04-05"),
            bill(3, 50, insurance_covered=None),
        ],
    )
    columns = (
        "bill_id",
        "insurer",
        "outstanding_balance",
        "insurance_coverage_pct",
        "payment_date",
    )
    assert rows(bills.billing_breakdown(tables), *columns) == [
        (1, None, 0, None, "Not Yet Paid"),
        (2, "Insurer 1", -1, Decimal("101.3"), "2023-04-05"),
        (3, None, None, None, "Not Yet Paid"),
    ]


def test_scorecard_requires_three_billed_stays(tables_of):
    table_rows = billed(
        *[(10, {"hospital_id": 1})] * 3, *[(10, {"hospital_id": 2})] * 2
    )
    table_rows["admissions"].append(stay(9, hospital_id=2))
    tables = tables_of(hospitals=[hospital(1), hospital(2)], **table_rows)
    assert collect_as_dict(
        hospitals.hospital_scorecard(tables, AS_OF), "hospital_id", "total_admissions"
    ) == {1: 3}


def test_readmission_flags_change_after_30_and_90_days(tables_of):
    gaps = [-1, 30, 31, 90, 91]
    admissions = []
    for n, gap in enumerate(gaps):
        admissions += [
            stay(n, patient_id=n),
            stay(
                n + 10, patient_id=n, admission_date=date(2023, 3, 4) + timedelta(gap)
            ),
        ]
    open_stay_pair = [open_stay(20, patient_id=5), stay(21, patient_id=5)]
    tables = tables_of(
        patients=[patient(n) for n in range(6)], admissions=admissions + open_stay_pair
    )
    assert collect_as_dict(
        returns.readmissions(tables), "days_since_last_discharge", "readmission_flag"
    ) == {
        -1: "🚨 30-Day Readmission",
        30: "🚨 30-Day Readmission",
        31: "⚠️  90-Day Readmission",
        90: "⚠️  90-Day Readmission",
        91: "Routine Admission",
    }


def test_bills_are_compared_with_unrounded_mean(tables_of):
    uppercase_flu = {"medical_condition": "FLU"}
    cold = {"medical_condition": "Cold"}
    tables = tables_of(
        **billed(
            ("1.00", {}), ("1.01", {}), ("1.01", uppercase_flu), (5, cold), (5, cold)
        )
    )
    above_avg_df = conditions.bills_above_condition_avg(tables)
    assert rows(
        above_avg_df, "medical_condition", "condition_avg_bill", "above_avg_by"
    ) == [
        ("FLU", Decimal("1.01"), 0),
        ("Flu", Decimal("1.01"), 0),
    ]


def test_gap_flags_change_above_3000_and_10000(tables_of):
    gaps = ["-1", "3000", "3000.01", "10000", "10000.01"]
    table_rows = billed(*[(Decimal(gap) + 10, {}) for gap in gaps], (1, {}))
    tables = tables_of(treatments=[treatment(n, n) for n in range(1, 6)], **table_rows)
    flags = [
        flag[0]
        for _, flag in rows(
            bills.billing_reconciliation(tables), "unexplained_gap", "gap_flag"
        )
    ]
    assert flags == ["🟢", "🟢", "🟡", "🟡", "🔴"]


def test_long_treatment_journey_is_truncated_without_affecting_totals(tables_of):
    tables = tables_of(
        treatments=[treatment(n, 1, treatment_name=f"T{n}") for n in range(1000)],
        **billed((1, {})),
    )
    journey = (
        " → ".join(f"T{n}" for n in range(1000)).encode()[:1024].decode(errors="ignore")
    )
    reconciled_df = bills.billing_reconciliation(tables)
    assert rows(
        reconciled_df, "num_treatments", "total_treatment_cost", "treatment_journey"
    ) == [(1000, 10_000, journey)]


def test_risk_thresholds_apply_to_rounded_scores(tables_of):
    scores = ["14.994", "14.995", "25", "40", "40"]
    same_day = {"discharge_date": "2023-03-01"}
    table_rows = billed(
        *[
            (Decimal(s) * 15_000, same_day | {"medical_condition": f"c{n}"})
            for n, s in enumerate(scores)
        ]
    )
    tables = tables_of(treatments=[treatment(n, n) for n in range(1, 6)], **table_rows)
    assert rows(
        conditions.condition_severity(tables, AS_OF),
        "severity_rank",
        "risk_classification",
    ) == [
        (1, "🔴 Critical Condition"),
        (1, "🔴 Critical Condition"),
        (3, "🟠 High Risk"),
        (4, "🟡 Moderate Risk"),
        (5, "🟢 Manageable"),
    ]


def test_year_without_stays_has_summary_but_no_monthly_rows(tables_of):
    tables = tables_of(**billed((10, {})))
    summary_df = hospitals.hospital_revenue_summary(tables, 1, 1999)
    assert rows(
        summary_df, "total_admissions", "gross_revenue", "outstanding_bills"
    ) == [(0, None, 0)]
    assert hospitals.hospital_revenue_monthly(tables, 1, 1999).isEmpty()


def test_blood_types_match_by_antigens():
    assert donors.compatible_donor_types("O-") == ["O-"]
    assert donors.compatible_donor_types("B+") == ["B+", "B-", "O+", "O-"]
    assert donors.compatible_donor_types("AB-") == ["A-", "B-", "AB-", "O-"]
    assert donors.compatible_donor_types("ab+") == []
    assert (
        sum(len(donors.compatible_donor_types(recipient)) for recipient in BLOOD_TYPES)
        == 27
    )


def test_donors_are_aged_18_to_65_and_sorted_by_same_hospital_then_age(tables_of):
    birth_dates = {
        2: "2007-07-01",
        3: "2007-06-30",
        4: "1959-07-01",
        5: "1959-06-30",
        6: "1990-01-01",
    }
    tables = tables_of(
        hospitals=[hospital(1), hospital(2)],
        patients=[patient(1), *(patient(n, dob=dob) for n, dob in birth_dates.items())],
        admissions=[
            stay(n, patient_id=n, hospital_id=2 if n == 3 else 1) for n in range(1, 7)
        ],
    )
    matches = donors.blood_donor_match(tables, 1, AS_OF).collect()
    assert [(row.donor_id, row.same_hospital, row.donor_age) for row in matches] == [
        (6, 1, 35),
        (4, 1, 65),
        (3, 0, 18),
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, [3, 1, 2]),
        (date(2023, 3, 2), None, [2]),
        (None, date(2023, 3, 1), [3, 1]),
    ],
)
def test_history_is_sorted_by_date_within_optional_bounds(
    tables_of, start, end, expected
):
    treatments = [
        treatment(1, 1, treatment_date="2023-03-02"),
        treatment(2, 2, treatment_date="2020-01-01"),
        treatment(3, 1, treatment_date="2023-03-01"),
    ]
    tables = tables_of(
        treatments=treatments, **billed((1, {}), (1, {"admission_date": "2023-03-02"}))
    )
    history_df = search.patient_history(tables, "PAT_ENT", AS_OF, start, end)
    assert [row.treatment_id for row in history_df.collect()] == expected


def test_lookups_reject_blank_names_and_unknown_ids(tables_of):
    tables = tables_of()
    for name in (None, "", "   "):
        with pytest.raises(
            RequestError, match=r"^Error: Patient name cannot be empty\.$"
        ):
            search.patient_history(tables, name, AS_OF)
    for unknown_id in (None, 99):
        with pytest.raises(RequestError, match=r"^Error: Patient not found\.$"):
            donors.blood_donor_match(tables, unknown_id, AS_OF)
        for report in (
            hospitals.hospital_revenue_summary,
            hospitals.hospital_revenue_monthly,
        ):
            with pytest.raises(RequestError, match=r"^Error: Hospital not found\.$"):
                report(tables, unknown_id)


def test_duplicate_patients_cluster_transitively_and_ignore_placeholders(tables_of):
    patients = [
        patient(5, full_name="Ann  Test "),
        patient(4, full_name="ann test", contact_phone="+1 23"),
        patient(3, contact_phone="1-2-3", contact_email="A@post.example"),
        patient(2, dob="1999-09-09", contact_email=" a@post.example"),
        patient(6, dob="1970-01-01", full_name="Ann Test", contact_phone="123"),
        patient(7, contact_phone="000", contact_email=""),
        patient(8, contact_phone="000", contact_email=""),
    ]
    clusters_df = quality.duplicate_patient_clusters(tables_of(patients=patients))
    assert collect_as_dict(clusters_df, "patient_id", "cluster_id") == {
        2: 2,
        3: 2,
        4: 2,
        5: 2,
        6: 6,
        7: 7,
        8: 8,
    }
