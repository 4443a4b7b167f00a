"""Cost and severity reports by medical condition. Only billed stays are included."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    try_divide,
    when,
)

from wardline.functions.labels import first_matching_label
from wardline.functions.money import average, balance, exact_mean, mean, ratio, total
from wardline.functions.stays import condition_key, is_emergency, length_of_stay
from wardline.operators.combine import join_lookup
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables

# Risk classes keyed by minimum severity score (inclusive), and the class for lower scores.
RISK_CLASSES = {40: "🔴 Critical Condition", 25: "🟠 High Risk", 15: "🟡 Moderate Risk"}
LOWEST_RISK_CLASS = "🟢 Manageable"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MEAN_TYPE = "decimal(26,16)"


@dataclass(frozen=True)
class SeverityWeights:
    """Weights for the severity score.

    Each indicator's weight is the points awarded when all of a condition's cases have that indicator.
    `days_per_point` and `cost_per_point` are the average length of stay and cost that each add one point.
    """

    emergency: int = 30
    abnormal: int = 25
    critical: int = 25
    days_per_point: int = 3
    cost_per_point: int = 15_000


DEFAULT_WEIGHTS = SeverityWeights()


def condition_avg_billing(tables: Tables) -> DataFrame:
    """Compute the average bill amount per condition, highest first."""
    return (
        tables.billed_stays()
        .groupBy(condition_key().alias("medical_condition"))
        .agg(average("total_amount").alias("avg_billing"))
        .orderBy(desc("avg_billing"), "medical_condition")
    )


def bills_with_condition_avg(tables: Tables) -> DataFrame:
    """Return each bill that has a matching patient, with the average of all bills for its condition."""
    return (
        _with_condition_mean(tables.billed_stays(), tables)
        .join(tables.patients.select("patient_id", "full_name"), "patient_id")
        .select(
            "bill_id",
            "full_name",
            "medical_condition",
            "total_amount",
            col("rounded_mean").alias("condition_avg"),
        )
    )


def bills_above_condition_avg(tables: Tables) -> DataFrame:
    """Return bills strictly above the unrounded average for their condition, largest excess first."""
    return (
        _with_condition_mean(tables.billed_patient_stays(), tables)
        .where("total_amount > condition_mean")
        .join(tables.hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .select(
            "bill_id",
            "patient_name",
            "medical_condition",
            "hospital_name",
            col("total_amount").alias("this_bill"),
            col("rounded_mean").alias("condition_avg_bill"),
            (col("total_amount") - col("condition_mean"))
            .cast("decimal(14,2)")
            .alias("above_avg_by"),
            "payment_status",
        )
        .orderBy(desc("above_avg_by"), "bill_id")
    )


def case_mix_cost_index(tables: Tables) -> DataFrame:
    """Compare each hospital's observed billing with that expected for its case mix at network averages."""
    amount = col("total_amount")
    stay_count = col("count")
    billed_stays = tables.billed_stays().withColumn("condition", condition_key())
    amount_counts = materialize(
        billed_stays.groupBy("hospital_id", "condition", amount).count()
    )
    condition_means = amount_counts.groupBy("condition").agg(
        exact_mean(F.sum(amount * stay_count), F.sum(stay_count))
        .cast(_MEAN_TYPE)
        .alias("mean")
    )
    condition_totals = (
        join_lookup(amount_counts, condition_means, "condition", "inner")
        .groupBy("hospital_id", "condition", "mean")
        .agg(
            F.sum(stay_count).alias("stays"),
            total(amount * stay_count).alias("observed"),
            F.sum(when(amount > col("mean"), stay_count).otherwise(0)).alias("above"),
        )
    )
    # Round off the precision error in the means so that offsetting expected amounts sum to exactly 0.
    expected_total = F.round(
        F.sum(col("mean") * col("stays").cast("decimal(13,0)")), 12
    ).cast("double")
    return condition_totals.groupBy("hospital_id").agg(
        F.sum("stays").alias("stays"),
        total("observed").alias("observed_total"),
        expected_total.alias("expected_total"),
        try_divide(F.sum("observed").cast("double"), expected_total).alias(
            "cost_index"
        ),
        F.sum("above").alias("bills_above_expected"),
    )


def approx_bill_quantiles(tables: Tables, accuracy: int = 2_000) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of bill amounts per condition.

    The relative rank error is at most 1 / `accuracy`.
    """
    return (
        tables.billed_stays()
        .groupBy(condition_key().alias("medical_condition"))
        .agg(
            count("*").alias("bills"),
            F.min("total_amount").alias("min_amount"),
            percentile_approx("total_amount", list(QUANTILES.values()), accuracy).alias(
                "estimates"
            ),
            F.max("total_amount").alias("max_amount"),
        )
        .select(
            "medical_condition",
            "bills",
            "min_amount",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            "max_amount",
        )
    )


def condition_severity(
    tables: Tables, as_of: date, weights: SeverityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute a severity score, rank and risk class per condition, most severe first.

    Each treatment counts as one case, so stays are weighted by treatment count and untreated stays
    are excluded. The score uses the rounded averages shown in the output.
    """
    case_count = col("num_treatments")

    def count_cases_if(predicate: Column) -> Column:
        return F.sum(when(predicate, case_count).otherwise(0))

    def compute_weighted_mean(value: Column, precision: int, scale: int) -> Column:
        return mean(
            F.sum(value * case_count),
            count_cases_if(value.isNotNull()),
            precision,
            scale,
        )

    emergency, abnormal, critical = _severity_indicators()
    scored_conditions = materialize(
        tables.treated_stays()
        .groupBy(condition_key().alias("medical_condition"))
        .agg(
            F.sum(case_count).alias("total_cases"),
            compute_weighted_mean(length_of_stay(as_of), 10, 1).alias("avg_los"),
            compute_weighted_mean(col("total_amount"), 12, 2).alias("avg_cost"),
            count_cases_if(emergency).alias("emergency_count"),
            count_cases_if(abnormal).alias("abnormal_count"),
            count_cases_if(critical).alias("critical_count"),
            F.sum("num_failed").alias("failed_treatments"),
            compute_weighted_mean(balance(), 14, 2).alias("avg_outstanding_balance"),
        )
        .withColumn("severity_score", _exact_score(weights))
    )
    # Free-text conditions can be too numerous to rank in one task, so rank the low-cardinality rounded scores.
    score = col("severity_score")
    higher_score_count = F.sum("count").over(Window.orderBy(score.desc())) - col(
        "count"
    )
    ranks = (
        scored_conditions.groupBy(score)
        .count()
        .select(score, (higher_score_count + 1).alias("severity_rank"))
    )
    return (
        scored_conditions.join(ranks, "severity_score")
        .select(*scored_conditions.columns, "severity_rank")
        .withColumn(
            "risk_classification",
            first_matching_label(
                RISK_CLASSES, lambda threshold: score >= threshold, LOWEST_RISK_CLASS
            ),
        )
        .orderBy("severity_rank", "medical_condition")
    )


def condition_severity_per_stay(
    tables: Tables, as_of: date, weights: SeverityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute unrounded severity scores, counting each stay once so heavily treated stays cannot skew them."""
    failures = tables.treatments.where("outcome = 'Failed'").selectExpr(
        "admission_id", "true as failed"
    )
    emergency_count, abnormal_count, critical_count = map(
        count_if, _severity_indicators()
    )
    stay_count = count("*")
    avg_los = F.sum(length_of_stay(as_of)) / stay_count
    avg_cost = F.sum("total_amount").cast("double") / stay_count
    points = (
        emergency_count * weights.emergency
        + abnormal_count * weights.abnormal
        + critical_count * weights.critical
    )
    score = (
        points / stay_count
        + avg_los / weights.days_per_point
        + avg_cost / weights.cost_per_point
    )
    return (
        tables.billed_stays()
        .join(failures.distinct(), "admission_id", "left")
        .groupBy(condition_key().alias("medical_condition"))
        .agg(
            stay_count.alias("stays"),
            count("failed").alias("stays_with_failure"),
            avg_los.alias("avg_los"),
            avg_cost.alias("avg_cost"),
            score.alias("severity_score"),
        )
    )


def _severity_indicators() -> tuple[Column, Column, Column]:
    """Return predicates for emergency admission, abnormal test results, and critical or deceased status."""
    return (
        is_emergency(),
        col("test_results") == "Abnormal",
        col("status").isin("Critical", "Deceased"),
    )


def _exact_score(weights: SeverityWeights) -> Column:
    """Sum the score's three terms over a common denominator so that it is rounded only once."""
    points = (
        col("emergency_count") * weights.emergency
        + col("abnormal_count") * weights.abnormal
        + col("critical_count") * weights.critical
    ).cast("decimal(20,0)")
    scale_factor = weights.days_per_point * weights.cost_per_point
    scaled_los_and_cost = (
        col("avg_los") * weights.cost_per_point
        + col("avg_cost") * weights.days_per_point
    )
    case_count = col("total_cases")
    return ratio(
        points * scale_factor + scaled_los_and_cost * case_count,
        case_count * scale_factor,
        12,
        2,
    )


def _with_condition_mean(stays: DataFrame, tables: Tables) -> DataFrame:
    """Add the average of all bills for each stay's condition to `stays`.

    Uses an aggregate and a join because a window would send all rows for a common condition to one task.
    """
    billed_stays = tables.billed_stays().withColumn("condition", condition_key())
    unrounded_mean = exact_mean(F.sum("total_amount"), count("*"))
    condition_means = billed_stays.groupBy("condition").agg(
        unrounded_mean.cast(_MEAN_TYPE).alias("condition_mean"),
        unrounded_mean.cast("decimal(12,2)").alias("rounded_mean"),
    )
    return stays.withColumn("condition", condition_key()).join(
        materialize(condition_means), "condition"
    )
