"""Test that uniqueness and foreign key checks bound the keys per task, regardless of how well the keys compress."""

from __future__ import annotations

import pytest

from tests.compare import rows
from tests.network import bill, stay, treatment
from tests.usage import measured
from wardline import read_tables
from wardline.integrity.keys import find_violations
from wardline.plans import load, references
from wardline.schema import BILLING

KEYS_PER_TASK = 1000
STAY_IDS = range(1, 8001)


@pytest.fixture
def small_tasks(configure) -> None:
    """Lower the thresholds so that a few thousand rows exercise the large-table code paths."""
    configure(
        {
            "spark.wardline.maxTaskKeys": KEYS_PER_TASK,
            "spark.sql.autoBroadcastJoinThreshold": "2k",
        }
    )


def test_orphan_check_bounds_keys_per_task(spark, folder_of, output_dir, small_tasks):
    treated_stay_ids = [*STAY_IDS, *[1] * 2000, 9000, 9000, None]
    input_dir = folder_of(
        admissions=[stay(n) for n in [*STAY_IDS, 1, None]],
        treatments=[
            treatment(n, admission_id)
            for n, admission_id in enumerate(treated_stay_ids)
        ],
    )
    with measured(spark) as metrics:
        references.foreign_key_orphans(spark, input_dir, output_dir)
    assert rows(read_tables(spark, output_dir)[references.ORPHAN_FINDINGS]) == [
        ("treatments", "admission_id", 10_000, 9000),
        ("treatments", "admission_id", 10_001, 9000),
    ]
    assert 0 < metrics["most rows fetched"] < 3 * KEYS_PER_TASK


def test_load_validation_bounds_keys_per_task(spark, tables_of, small_tasks):
    invalid_bills = [bill(1, bill_id=9001), bill(9000), bill(None, bill_id=2)]
    tables = tables_of(
        admissions=[stay(n) for n in STAY_IDS],
        billing=[*map(bill, STAY_IDS), *invalid_bills],
    )
    with measured(spark) as metrics:
        assert rows(find_violations(tables.billing, BILLING, tables)) == [
            (2, "admission_id: required"),
            (2, "bill_id: duplicate"),
            (9000, "admission_id: orphan"),
            (9001, "admission_id: duplicate"),
        ]
    assert 0 < metrics["most rows fetched"] < 3 * KEYS_PER_TASK
