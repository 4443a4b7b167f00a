"""Length-of-stay and 30-day readmission risk models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    trim,
    try_divide,
)

from wardline.defaults import AS_OF, RECORDS_START_DATE, SCORING_START_DATE
from wardline.functions.dates import years_between
from wardline.functions.labels import first_matching_label
from wardline.functions.stays import READMISSION_DAYS, condition_key
from wardline.models.training import (
    CONVERGENCE_PARAMS,
    mae_with_median_baseline,
    fit_and_store,
    build_feature_hashing_pipeline,
    report,
)
from wardline.operators.numbering import with_prefix_sum
from wardline.reports.returns import patient_timeline
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables
from wardline.sources.warehouse import Warehouse, read_tables

LENGTH_OF_STAY = "length_of_stay"
READMISSION_RISK = "readmission_risk"

MAX_AGE = 110

# Bucket labels, keyed by the inclusive upper bound on days since the patient's previous discharge.
READMISSION_BUCKETS = {
    -1: "overlapping",
    30: "within 30 days",
    90: "within 90 days",
    365: "within a year",
}


def length_of_stay_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = SCORING_START_DATE,
) -> DataFrame:
    """Train a length-of-stay model on discharges before `cutoff` and score admissions on or after it.

    Only features available at admission are used. Length of stay is skewed, so the target is
    log-transformed, which makes the model predict the typical stay rather than the mean.
    """
    tables = read_tables(spark, input_dir)
    features = _admission_features()
    los_days = datediff("discharge_date", "admission_date")
    stays = materialize(
        tables.admissions.where(los_days >= 0)
        .join(tables.patients, "patient_id")
        .withColumns({"los_days": los_days, "label": log1p(los_days), **features})
        .select(
            "admission_id",
            "admission_date",
            "discharge_date",
            "los_days",
            "label",
            *features,
        )
    )
    train_df = stays.where(col("discharge_date") < lit(cutoff))
    test_df = stays.where(col("admission_date") >= lit(cutoff))
    pipeline = build_feature_hashing_pipeline(
        features, LinearRegression(solver="l-bfgs", regParam=0.01, **CONVERGENCE_PARAMS)
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        model = fit_and_store(draft, LENGTH_OF_STAY, pipeline, train_df)
        predictions = (
            model.transform(test_df)
            if model
            else test_df.withColumn("prediction", lit(0.0))
        )
        scored_df = draft.replace(
            LENGTH_OF_STAY,
            predictions.select("admission_id", "los_days", predicted_days),
        )
        report(
            draft,
            LENGTH_OF_STAY,
            scored_df,
            mae_with_median_baseline(train_df, "los_days", "predicted_days"),
        )
    return scored_df


def readmission_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = SCORING_START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train a model of 30-day readmission risk at discharge and score discharges on or after `cutoff`.

    The label is only known 30 days after discharge, so the training set ends 30 days before `cutoff`
    and the test set ends 30 days before `as_of`. To avoid leakage, features never use later stays.
    """
    label_delay = timedelta(days=READMISSION_DAYS)
    features = _discharge_features()
    discharges = materialize(
        _build_discharge_dataset(read_tables(spark, input_dir), features)
    )
    train_df = discharges.where(col("discharge_date") < lit(cutoff - label_delay))
    test_df = discharges.where(
        col("discharge_date").between(lit(cutoff), lit(as_of - label_delay))
    )
    # Without standardization, regularization shrinks rare categories more than common ones.
    regression = LogisticRegression(
        family="binomial", regParam=0.002, standardization=False, **CONVERGENCE_PARAMS
    )
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        model = fit_and_store(
            draft,
            READMISSION_RISK,
            build_feature_hashing_pipeline(features, regression),
            train_df,
        )
        if model:
            predictions = model.transform(test_df).withColumn(
                "risk", vector_to_array("probability")[1]
            )
        else:
            predictions = test_df.withColumn("risk", lit(0.5))
        scored_df = draft.replace(
            READMISSION_RISK,
            predictions.select("admission_id", "patient_id", "readmitted", "risk"),
        )
        metrics = {
            "area_under_roc": lit(area_under_roc(scored_df, "risk", "readmitted")).cast(
                "double"
            ),
            "mean_risk": avg("risk"),
            "share_readmitted": avg(col("readmitted").cast("int")),
        }
        report(draft, READMISSION_RISK, scored_df, metrics)
    return scored_df


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC (the probability that a positive ranks above a negative), or None if a class is missing."""
    counts_by_score = scored_df.groupBy(score_col).agg(
        count_if(label_col).cast("double").alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked_df = with_prefix_sum(
        materialize(counts_by_score), [score_col], col("negatives"), "outscored"
    )
    pair_counts = ranked_df.withColumn(
        "wins", expr("positives * (outscored + negatives / 2)")
    )
    return pair_counts.agg(
        try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    ).first()[0]


def _admission_features() -> dict[str, Column]:
    age = least(greatest(years_between("dob", "admission_date"), lit(0)), lit(MAX_AGE))
    return {
        "condition": trim(condition_key()),
        "urgency": col("admission_type"),
        "hospital": col("hospital_id").cast("string"),
        "age_in_decades": age / 10,
    }


def _discharge_features() -> dict[str, Column]:
    gap_days = datediff("admission_date", "before.discharge_date")
    # Use a yearly rate, since a raw count of prior stays grows with the length of the recorded history.
    years_on_record = (
        greatest(datediff("admission_date", lit(RECORDS_START_DATE)), lit(0)) / 365 + 1
    )
    return _admission_features() | {
        "results": col("test_results"),
        "outcome": col("status"),
        "log_days": log1p(
            greatest(datediff("discharge_date", "admission_date"), lit(0))
        ),
        "log_stays_per_year": log1p(
            coalesce("earlier_stays", lit(0)) / years_on_record
        ),
        "return_kind": first_matching_label(
            READMISSION_BUCKETS, lambda max_days: gap_days <= max_days
        ),
    }


def _build_discharge_dataset(tables: Tables, features: dict[str, Column]) -> DataFrame:
    readmitted = coalesce(
        datediff("next.admission_date", "discharge_date") <= READMISSION_DAYS,
        lit(False),
    )
    return (
        patient_timeline(tables)
        .following("next", "admission_date")
        .previous("before", "discharge_date")
        .sum_before("earlier_stays", lit(1))
        .rows.where("discharge_date is not null")
        .join(tables.patients.select("patient_id", "dob"), "patient_id")
        .withColumns(
            {"readmitted": readmitted, "label": readmitted.cast("double"), **features}
        )
        .select(
            "admission_id",
            "patient_id",
            "discharge_date",
            "readmitted",
            "label",
            *features,
        )
    )
