"""Billing reports: payer breakdowns, revenue trends, reconciliation and receivables aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    try_divide,
    when,
)

from wardline.functions.dates import month_label, month_start
from wardline.functions.labels import count_matching, first_matching_label
from wardline.functions.money import (
    TOTAL_TYPE,
    balance,
    known_balance,
    mean,
    zero_if_null,
    percent,
    total,
)
from wardline.integrity.guard import treatment_totals
from wardline.sources.tables import Tables

UNPAID_LABEL = "Not Yet Paid"

# Flags for bills that exceed their treatment costs by more than each threshold, and the default flag.
GAP_FLAGS = {10_000: "🔴 High Gap — Audit Required", 3_000: "🟡 Moderate Gap"}
NORMAL_GAP_FLAG = "🟢 Within Normal Range"

# Aging buckets keyed by maximum days since discharge (inclusive), and the bucket for older balances.
AGING_BUCKETS = {30: "0-30", 90: "31-90"}
OLDEST_AGING_BUCKET = "over 90"


def billing_breakdown(tables: Tables) -> DataFrame:
    """Return each bill with its insurer (if known), outstanding balance and coverage percentage, largest first."""
    insurers = tables.insurance_providers.selectExpr(
        "provider_id", "provider_name as insurer", "coverage_type"
    )
    sort_keys = [desc("total_amount"), "bill_id"]
    # Range-partition before the joins widen the rows. Broadcast joins preserve the partitioning for the sort.
    return (
        tables.billed_patient_stays()
        .repartitionByRange(*sort_keys)
        .join(tables.hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .join(insurers, "provider_id", "left")
        .select(
            "bill_id",
            "patient_name",
            "medical_condition",
            "hospital_name",
            "insurer",
            "coverage_type",
            "total_amount",
            "insurance_covered",
            "patient_paid",
            balance().alias("outstanding_balance"),
            percent(col("insurance_covered"), col("total_amount"), 16, 1).alias(
                "insurance_coverage_pct"
            ),
            "payment_status",
            coalesce(col("payment_date").cast("string"), lit(UNPAID_LABEL)).alias(
                "payment_date"
            ),
        )
        .orderBy(*sort_keys)
    )


def monthly_revenue_trend(tables: Tables) -> DataFrame:
    """Return billed totals by payment month, with a running total and a trailing three-row moving average."""
    monthly_totals = (
        tables.billing.where("payment_date is not null")
        .groupBy(month_start("payment_date").alias("month"))
        .agg(total("total_amount").alias("monthly_total"))
    )
    # The aggregate has one row per calendar month, so the window needs no partitioning.
    running_window = Window.orderBy("month")
    moving_window = running_window.rowsBetween(-2, 0)
    moving_avg = mean(
        F.sum("monthly_total").over(moving_window), count("*").over(moving_window), 24
    )
    return monthly_totals.select(
        month_label("month").alias("payment_month"),
        "monthly_total",
        F.sum("monthly_total")
        .over(running_window)
        .cast(TOTAL_TYPE)
        .alias("running_total"),
        moving_avg.alias("moving_avg_3month"),
    ).orderBy("payment_month")


def billing_reconciliation(
    tables: Tables, flags: dict[int, str] = GAP_FLAGS
) -> DataFrame:
    """Reconcile each treated stay's bill against its treatment costs, largest unexplained gap first.

    `treatment_journey` is truncated like every list in a report; the count and costs cover all treatments.
    """
    gap = (col("total_amount") - col("treatment_total")).cast(TOTAL_TYPE)
    return (
        tables.treated_patient_stays()
        .orderBy(gap.desc(), "admission_id")
        .select(
            "admission_id",
            "patient_name",
            "medical_condition",
            "num_treatments",
            col("treatment_total").alias("total_treatment_cost"),
            col("total_amount").alias("billed_amount"),
            gap.alias("unexplained_gap"),
            first_matching_label(
                flags, lambda threshold: gap > threshold, NORMAL_GAP_FLAG
            ).alias("gap_flag"),
            "treatment_journey",
            "payment_status",
        )
    )


def underbilled_stays(tables: Tables) -> DataFrame:
    """Return stays whose treatment costs exceed the billed amount.

    The billing guard does not catch treatments inserted after the bill.
    """
    return (
        tables.admissions.join(tables.billing, "admission_id", "left")
        .join(treatment_totals(tables.treatments), "admission_id", "left")
        .select(
            "admission_id",
            "hospital_id",
            "bill_id",
            "total_amount",
            zero_if_null("num_treatments").alias("num_treatments"),
            zero_if_null("treatment_total").alias("treatment_total"),
            (zero_if_null("treatment_total") - zero_if_null("total_amount"))
            .cast(TOTAL_TYPE)
            .alias("shortfall"),
        )
        .where("shortfall > 0")
    )


def insurer_revenue(tables: Tables) -> DataFrame:
    """Summarize revenue, rejections and overpayments per insurer.

    Bills with no matching insurer are grouped into an additional "uninsured" row.
    """
    insurers = tables.insurance_providers
    coverage_limits = insurers.selectExpr(
        "provider_id", "provider_id as known_id", "max_coverage"
    )
    covered = col("insurance_covered")
    insurer_metrics = (
        tables.billing.join(coverage_limits, "provider_id", "left")
        .groupBy(col("known_id").alias("provider_id"))
        .agg(
            count("*").alias("bills"),
            total("total_amount").alias("billed"),
            total(covered).alias("covered"),
            total("patient_paid").alias("patient_paid"),
            count_matching("payment_status", "Rejected").alias("rejected_bills"),
            count_if(covered > col("max_coverage")).alias("over_limit_bills"),
            count_if(covered > col("total_amount")).alias("over_total_bills"),
        )
    )
    return insurers.join(insurer_metrics, "provider_id", "full").select(
        when(col("provider_id").isNull(), "uninsured")
        .otherwise("insurer")
        .alias("payer"),
        "provider_id",
        "provider_name",
        "coverage_type",
        *(
            zero_if_null(name).alias(name)
            for name in ("bills", "billed", "covered", "patient_paid")
        ),
        try_divide(
            zero_if_null("covered").cast("double"), col("billed").cast("double")
        ).alias("coverage_ratio"),
        *(
            zero_if_null(name).alias(name)
            for name in ("rejected_bills", "over_limit_bills", "over_total_bills")
        ),
    )


def receivables_aging(tables: Tables, as_of: date) -> DataFrame:
    """Bucket each hospital's positive balances by days since discharge. Null payments are treated as zero."""
    age_days = datediff(lit(as_of), "discharge_date")
    aging_bucket = when(age_days.isNull(), "open").otherwise(
        first_matching_label(
            AGING_BUCKETS, lambda max_days: age_days <= max_days, OLDEST_AGING_BUCKET
        )
    )
    return (
        tables.billing.select("admission_id", known_balance().alias("owed"))
        .where("owed > 0")
        .join(tables.admissions, "admission_id")
        .groupBy("hospital_id", aging_bucket.alias("age_band"))
        .agg(
            count("*").alias("bills"),
            count_distinct("patient_id").alias("patients"),
            total("owed").alias("balance"),
            F.max("owed").alias("largest_balance"),
        )
    )
