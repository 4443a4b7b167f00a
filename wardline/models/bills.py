"""Models that predict the expected bill for a stay and detect anomalous bills for audit."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    datediff,
    element_at,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
)

from wardline.defaults import AS_OF, SCORING_START_DATE
from wardline.functions.money import zero_if_null
from wardline.functions.stays import length_of_stay
from wardline.integrity.guard import treatment_totals
from wardline.models.training import (
    CONVERGENCE_PARAMS,
    mae_with_median_baseline,
    fit_and_store,
    build_feature_hashing_pipeline,
    report,
    build_kmeans_pipeline,
)
from wardline.operators.numbering import with_row_number
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables
from wardline.sources.warehouse import Warehouse, read_tables

EXPECTED_BILLS = "expected_bills"
UNUSUAL_BILLS = "unusual_bills"

# Minimum fraction of bills a cluster must contain to count as a normal billing pattern.
MIN_CLUSTER_SHARE = 0.04

# Amounts are divided by this unit, roughly the price of a day or a treatment, to keep model inputs near 1.
MONEY_UNIT = 1000


def expected_bill_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = SCORING_START_DATE,
) -> DataFrame:
    """Train on stays discharged before `cutoff` and return each later bill's excess over its expected amount.

    A bill is modelled as its treatment costs plus a daily charge, which is predicted from the
    hospital, the urgency and the intensity of care. Huber loss keeps the fit robust to the
    incorrect bills that the model is meant to detect.
    """
    days = greatest(datediff("discharge_date", "admission_date"), lit(1))
    billed = col("total_amount").cast("double")
    treatment_cost = col("treatment_total").cast("double")
    features = {
        "hospital": col("hospital_id").cast("string"),
        "urgency": col("admission_type"),
        "same_day": col("discharge_date") == col("admission_date"),
        "intensity": _signed_log(treatment_cost / days / MONEY_UNIT),
    }
    stays = materialize(
        _bills_with_treatment_totals(read_tables(spark, input_dir))
        .where("discharge_date >= admission_date")
        .withColumns(features)
        .select(
            "admission_id",
            "admission_date",
            "discharge_date",
            "total_amount",
            "treatment_total",
            *features,
        )
    )
    is_before_cutoff = col("discharge_date") < lit(cutoff)
    train_df = stays.where(is_before_cutoff).withColumn(
        "label", (billed - treatment_cost) / days / MONEY_UNIT
    )
    test_df = stays.where(~is_before_cutoff)
    pipeline = build_feature_hashing_pipeline(
        features, LinearRegression(loss="huber", regParam=0.01, **CONVERGENCE_PARAMS)
    )
    expected = greatest(
        treatment_cost + col("prediction") * days * MONEY_UNIT, lit(0.0)
    )
    output_cols = [
        "admission_id",
        "total_amount",
        expected.alias("expected_amount"),
        (billed - expected).alias("excess"),
    ]
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as transaction:
        model = fit_and_store(transaction, EXPECTED_BILLS, pipeline, train_df)
        predictions = (
            model.transform(test_df)
            if model
            else test_df.withColumn("prediction", lit(0.0))
        )
        scored = transaction.replace(EXPECTED_BILLS, predictions.select(*output_cols))
        report(
            transaction,
            EXPECTED_BILLS,
            scored,
            mae_with_median_baseline(train_df, "total_amount", "expected_amount"),
        )
    return scored


def unusual_bill_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    num_clusters: int = 8,
) -> DataFrame:
    """Rank all bills for audit by an anomaly score over their treatment, coverage and payment ratios.

    K-means finds `num_clusters` billing patterns, and `score` is a bill's distance, in standard deviations,
    from the nearest large cluster's centroid. Small clusters are excluded, so repeated errors still score as
    outliers (He, Xu and Deng, "Discovering cluster-based local outliers", 2003). `main_reason` names
    the feature with the largest deviation, and `audit_rank` 1 is the most anomalous bill.
    """
    features = _billing_features(as_of)
    output_cols = [
        "bill_id",
        "admission_id",
        "hospital_id",
        "total_amount",
        "treatment_total",
    ]
    tables = read_tables(spark, input_dir)
    bills_with_providers = _bills_with_treatment_totals(tables).join(
        tables.insurance_providers, "provider_id", "left"
    )
    bills = materialize(
        bills_with_providers.withColumns(features).select(*output_cols, *features)
    )
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as transaction:
        model = fit_and_store(
            transaction,
            UNUSUAL_BILLS,
            build_kmeans_pipeline(features, num_clusters, "pattern"),
            bills,
        )
        if model:
            scored_bills = _with_centroid_distance(model, bills, list(features))
        else:
            scored_bills = bills.withColumns(
                {"score": lit(0.0), "main_reason": lit(None).cast("string")}
            )
        scores = materialize(scored_bills.select(*output_cols, "score", "main_reason"))
        ranked = with_row_number(
            scores.withColumn("usualness", -col("score")),
            ["usualness", "bill_id"],
            "audit_rank",
        )
        return transaction.replace(UNUSUAL_BILLS, ranked.drop("usualness")).orderBy(
            "audit_rank"
        )


def _bills_with_treatment_totals(tables: Tables) -> DataFrame:
    """Left-join each bill to its admission and to its treatment count and total cost."""
    return (
        tables.billing.join(tables.admissions, "admission_id", "left")
        .join(treatment_totals(tables.treatments), "admission_id", "left")
        .fillna(0, ["num_treatments", "treatment_total"])
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _billing_features(as_of: date) -> dict[str, Column]:
    """Build non-null billing features, using ratios so that a large amount alone does not make a bill an outlier."""
    billed, treatment_cost, covered, paid = (
        zero_if_null(name).cast("double")
        for name in (
            "total_amount",
            "treatment_total",
            "insurance_covered",
            "patient_paid",
        )
    )
    days = greatest(length_of_stay(as_of), lit(1))
    num_treatments = col("num_treatments")
    denominator = greatest(F.abs(billed), lit(1.0))
    return {
        "charge_per_day": _signed_log((billed - treatment_cost) / days / MONEY_UNIT),
        "cost_per_treatment": _signed_log(
            treatment_cost / greatest(num_treatments, lit(1)) / MONEY_UNIT
        ),
        "treatments_per_day": log1p(num_treatments / days),
        "covered_share": _signed_log(covered / denominator),
        "paid_share": _signed_log(paid / denominator),
        "share_of_plan_limit": _signed_log(
            zero_if_null(try_divide(covered, "max_coverage"))
        ),
    }


def _with_centroid_distance(
    model: PipelineModel, bills: DataFrame, feature_names: list[str]
) -> DataFrame:
    kmeans = model.stages[-1]
    sizes = kmeans.summary.clusterSizes
    min_size = min(MIN_CLUSTER_SHARE * sum(sizes), max(sizes))
    normal_centroids = [
        centroid.tolist()
        for cluster, centroid in enumerate(kmeans.clusterCenters())
        if sizes[cluster] >= min_size
    ]
    scaled_features = [col("position")[index] for index in range(len(feature_names))]

    def squared_distance_to(centroid: list[float]) -> Column:
        squared_diffs = [
            (value - mean) ** 2
            for value, mean in zip(scaled_features, centroid, strict=True)
        ]
        return struct(
            sum(squared_diffs).alias("sum"), array(*squared_diffs).alias("squares")
        )

    top_feature_index = array_position(
        "nearest.squares", array_max("nearest.squares")
    ).cast("int")
    return (
        model.transform(bills)
        .withColumn("position", vector_to_array("point"))
        .withColumn(
            "nearest", array_min(array(*map(squared_distance_to, normal_centroids)))
        )
        .withColumns(
            {
                "score": sqrt("nearest.sum"),
                "main_reason": element_at(lit(feature_names), top_feature_index),
            }
        )
    )
