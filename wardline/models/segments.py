"""Patient segmentation by healthcare utilization."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
)

from wardline.defaults import AS_OF
from wardline.functions.money import total
from wardline.functions.stays import is_emergency
from wardline.models.training import fit_and_store, build_kmeans_pipeline
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import Warehouse, read_tables

PATIENT_SEGMENTS = "patient_segments"
SEGMENT_PROFILES = "patient_segment_profiles"


def patient_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    segments: int = 4,
) -> DataFrame:
    """Cluster patients by the count, cost, emergency share and recency of their billed stays.

    Each segment's size and mean patient metrics are written to `SEGMENT_PROFILES`. The saved
    model holds the corresponding centroids in standardized feature space.
    """
    features = {
        "use": log("stays"),
        "spend": log1p(greatest(col("lifetime_spend").cast("double"), lit(0.0))),
        "urgency": col("emergency_share"),
        "recency": col("days_since_last"),
    }
    patients = materialize(
        read_tables(spark, input_dir)
        .billed_stays()
        .groupBy("patient_id")
        .agg(
            count("*").alias("stays"),
            total("total_amount").alias("lifetime_spend"),
            (count_if(is_emergency()) / count("*")).alias("emergency_share"),
            datediff(lit(as_of), F.max("admission_date")).alias("days_since_last"),
        )
    )
    features_df = patients.withColumns(features)
    mean_cols = [
        avg(col(name).cast("double")).alias(f"mean_{name}")
        for name in patients.columns[1:]
    ]
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        model = fit_and_store(
            draft,
            PATIENT_SEGMENTS,
            build_kmeans_pipeline(features, segments, "segment"),
            features_df,
        )
        clustered_df = (
            model.transform(features_df)
            if model
            else features_df.withColumn("segment", lit(0))
        )
        scored_df = draft.replace(
            PATIENT_SEGMENTS, clustered_df.select(*patients.columns, "segment")
        )
        draft.replace(
            SEGMENT_PROFILES,
            scored_df.groupBy("segment").agg(count("*").alias("patients"), *mean_cols),
        )
    return scored_df
