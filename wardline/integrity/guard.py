"""The billing guard: reject new bills whose total is below the stay's total treatment cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from wardline.functions.money import zero_if_null, total
from wardline.operators.combine import join_lookup
from wardline.sources.tables import Tables

BILL_BELOW_COST = "Error: Billing total cannot be less than sum of treatment costs."

# The same error as it appears in a quarantined row's rejection reasons.
BELOW_COST_REASON = "total_amount: below treatment cost"


def treatment_totals(treatments: DataFrame) -> DataFrame:
    """Return the treatment count and cost per treated stay. Partial aggregation runs before the shuffle."""
    return treatments.groupBy("admission_id").agg(
        count("*").alias("num_treatments"),
        total("treatment_cost").alias("treatment_total"),
    )


def with_treatment_total(bills: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each bill's `treatment_total` from `treatment_totals`, using 0 for an untreated or missing stay."""
    joined = join_lookup(
        bills, totals.select("admission_id", "treatment_total"), "admission_id"
    )
    return joined.withColumn("treatment_total", zero_if_null("treatment_total"))


def is_below_cost() -> Column:
    """Return whether `total_amount` is below `treatment_total`. A null total is validated separately."""
    return coalesce(col("total_amount") < col("treatment_total"), lit(False))


def billing_guard(tables: Tables) -> DataFrame:
    """Validate each submitted bill independently against its stay's treatment cost."""
    submissions = tables.bill_submissions.select(
        "submission_id", "admission_id", "total_amount"
    ).distinct()
    return with_treatment_total(
        submissions, treatment_totals(tables.treatments)
    ).select(
        "submission_id",
        "admission_id",
        "total_amount",
        "treatment_total",
        is_below_cost().alias("refused"),
        when(is_below_cost(), BILL_BELOW_COST).alias("message"),
    )
