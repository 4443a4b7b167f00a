"""Approximate distinct patient counts across the network, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    lpad,
    when,
    year,
)

from wardline.sources.tables import Tables

# 2**15 HyperLogLog registers take 32 KB at most and have a standard error of about 0.6%.
SKETCH_BITS = 15


def patient_sketches(tables: Tables) -> DataFrame:
    """Return the exact stay count and a HyperLogLog sketch of patient IDs per hospital and admission year."""
    return tables.admissions.groupBy(
        "hospital_id", year("admission_date").alias("year")
    ).agg(
        count("*").alias("stays"),
        hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
    )


def unique_patients(sketches: DataFrame) -> DataFrame:
    """Return stay counts and estimated distinct patients per hospital and network-wide, by year and overall."""
    grouping_sets = [["hospital_id", "year"], ["hospital_id"], ["year"], []]
    return (
        sketches.groupingSets(grouping_sets, "hospital_id", "year")
        .agg(
            F.sum("stays").alias("stays"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("estimate"),
        )
        .select(
            when(col("hospital_id").isNull(), "network")
            .otherwise("hospital")
            .alias("scope"),
            "hospital_id",
            coalesce(lpad(col("year").cast("string"), 4, "0"), lit("all")).alias(
                "period"
            ),
            "stays",
            least("estimate", "stays").alias("unique_patients"),
        )
    )
