"""Test the physical plan properties that jobs need in order to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.compare import get_runnable_job
from wardline.operators.combine import join_lookup, filter_by_batch_keys
from wardline.operators.slices import SLICE
from wardline.plans import admissions, lookups, reports

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.fixture
def plans_of_job(spark, awkward_dir, monkeypatch):
    """Provide a function that runs a job and returns the physical plans of its intermediate writes and result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def get_job_plans(name: str) -> str:
        result_df = get_runnable_job(name)(spark, awkward_dir)
        return "\n".join([*plans, get_executed_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return get_job_plans


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("admissions_in_year", "GreaterThanOrEqual(admission_date,2023-01-01)"),
        ("patient_admissions", "EqualTo(patient_id,1)"),
        ("hospital_revenue_summary", "LessThanOrEqual(admission_date,2023-12-31)"),
        ("hospital_revenue_monthly", "EqualTo(hospital_id,4)"),
        ("critical_patients", "IsNull(discharge_date)"),
    ],
)
def test_filters_are_pushed_down(plans_of_job, name, pushed):
    assert pushed in plans_of_job(name)


def test_scans_prune_unused_columns(spark, awkward_dir):
    assert set(
        re.findall(
            r"ReadSchema: (\S+)",
            get_executed_plan(reports.condition_avg_billing(spark, awkward_dir)),
        )
    ) == {
        "struct<admission_id:bigint,medical_condition:string>",
        "struct<admission_id:bigint,total_amount:decimal(12,2)>",
    }


@pytest.mark.parametrize(
    "name",
    [
        "readmissions",
        "hospital_readmission_rates",
        "care_episodes",
        "stay_consistency_checks",
        "treatment_transitions",
        "change_feed_gaps",
        "patient_spend_tiers",
    ],
)
def test_windows_over_unbounded_input_are_partitioned_by_slice(
    plans_of_job, tiny_slices, name
):
    plan = plans_of_job(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all(SLICE in window for window in windows)


@pytest.mark.parametrize(
    "name", ["billing_reconciliation", "patient_dashboard", "open_stay_donor_supply"]
)
def test_top_k_per_group_is_applied_before_shuffle(plans_of_job, name):
    assert re.search(
        r"WindowGroupLimit .*, Partial|partial_collect_top_k", plans_of_job(name)
    )


@pytest.mark.parametrize(
    "name",
    ["admission_summary", "billing_breakdown", "blood_donor_match", "patient_history"],
)
def test_no_forced_broadcasts_or_cartesian_products(plans_of_job, configure, name):
    configure(NO_BROADCASTS)
    assert not re.search("Broadcast|Cartesian", plans_of_job(name))


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("billing_reconciliation", "treatments", 1),
        ("patient_dashboard", "admissions", 1),
        ("case_mix_cost_index", "admissions", 1),
        ("condition_severity", "treatments", 1),
        ("treatment_outcomes", "treatments", 2),
    ],
)
def test_large_tables_have_no_redundant_scans(plans_of_job, name, table, scans):
    assert plans_of_job(name).count(f"/{table}.parquet") == scans


def test_severity_is_ranked_over_distinct_scores_and_not_over_conditions(plans_of_job):
    window_pattern = r"Window .*\n.*Sort .*\n.*Exchange .*\n.*HashAggregate\(keys=\[severity_score#\d+\]"
    assert re.search(window_pattern, plans_of_job("condition_severity"))


def test_exact_spend_tiers_are_computed_and_sorted_in_one_shuffle(
    spark, awkward_dir, tiny_slices
):
    assert (
        get_executed_plan(reports.patient_spend_tiers(spark, awkward_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_accent_folding_uses_no_python_udf(spark, awkward_dir):
    assert "Python" not in get_executed_plan(
        lookups.patient_name_search(spark, awkward_dir, "é")
    )


def test_join_lookup_triggers_skew_optimization_unlike_plain_join(spark, configure):
    configure(
        NO_BROADCASTS
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", expr("if(id % 10 = 0, id, 1)")
    )
    lookup_df = facts_df.groupBy("key").agg(F.max("id").alias("highest"))

    def uses_skew_join(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(F.sum(col("highest") - col("id")))
        aggregated_df.collect()
        return "skew=true" in get_executed_plan(aggregated_df)

    assert uses_skew_join(join_lookup(facts_df, lookup_df, "key"))
    assert not uses_skew_join(facts_df.join(lookup_df, "key", "left"))


def test_small_batch_filters_large_table_before_aggregation(spark):
    counts_df = (
        spark.range(10**9).withColumn("key", col("id") % 10**8).groupBy("key").count()
    )
    plan = get_executed_plan(
        filter_by_batch_keys(counts_df, spark.range(3).toDF("key"), "key")
    )
    assert plan.index("partial_count") < plan.index("BroadcastHashJoin")
