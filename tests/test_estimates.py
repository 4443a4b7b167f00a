"""Test that approximate reports stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.compare import run_sql
from wardline import read_tables
from wardline.plans.publish import PATIENT_SKETCHES, approx_unique_patients
from wardline.plans.reports import approx_bill_quantiles, approx_spend_tiers
from wardline.reports.conditions import QUANTILES

RANK_ERROR = 0.005


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward_dir


def query_exact_rows(sql: str, input_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def test_bill_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
        select lower(medical_condition), list(total_amount order by total_amount)
        from admissions join billing using (admission_id) group by 1
    """
    amounts_by_condition = dict(query_exact_rows(sql, folder))
    actual = approx_bill_quantiles(spark, folder).collect()
    assert sorted(row.medical_condition for row in actual) == sorted(
        amounts_by_condition
    )
    for row in actual:
        amounts = amounts_by_condition[row.medical_condition]
        assert (row.bills, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name])
                <= (quantile + RANK_ERROR) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - RANK_ERROR) * len(amounts) - 1
            )


def test_approx_spend_tiers_are_monotonic_and_within_rank_error_of_quartiles(
    spark, folder
):
    sql = "select patient_id, sum(total_amount) from admissions join billing using (admission_id) group by 1"
    patient_spends = query_exact_rows(sql, folder)
    actual = approx_spend_tiers(spark, folder).collect()
    assert sorted((row.patient_id, row.lifetime_spend) for row in actual) == sorted(
        patient_spends
    )
    tiers = sorted({(row.lifetime_spend, row.spend_quartile) for row in actual})
    assert [tier for _, tier in tiers] == sorted(
        (tier for _, tier in tiers), reverse=True
    )
    sorted_spends = sorted(spend for _, spend in patient_spends)
    count = len(patient_spends)
    for spend, tier in tiers:
        assert (
            count - bisect_right(sorted_spends, spend)
            <= (tier / 4 + RANK_ERROR) * count + 1
        )
        assert (
            count - bisect_left(sorted_spends, spend)
            >= ((tier - 1) / 4 - RANK_ERROR) * count - 1
        )


def test_distinct_patient_counts_merge_from_bounded_size_sketches(
    spark, folder, output_dir
):
    patient_ids_by_group = defaultdict(list)
    admissions = query_exact_rows(
        "select hospital_id, year(admission_date), patient_id from admissions", folder
    )
    for hospital_id, year, patient_id in admissions:
        for scope in (("hospital", hospital_id), ("network", None)):
            for period in (str(year), "all"):
                patient_ids_by_group[*scope, period].append(patient_id)
    actual = approx_unique_patients(spark, folder, output_dir).collect()
    assert len(actual) == len(patient_ids_by_group)
    for row in actual:
        patient_ids = patient_ids_by_group.pop((row.scope, row.hospital_id, row.period))
        assert row.stays == len(patient_ids)
        assert row.unique_patients == pytest.approx(
            len(set(patient_ids)), rel=0.05, abs=2
        )
    sketches = read_tables(spark, output_dir)[PATIENT_SKETCHES].collect()
    assert max(len(row.patients) for row in sketches) < 40_000
