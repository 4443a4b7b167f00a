"""Reports on treatment outcomes, costs and transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from wardline.functions.labels import count_matching
from wardline.functions.money import total
from wardline.operators.combine import join_lookup
from wardline.operators.groups import lower_median
from wardline.operators.timeline import Timeline
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables

NO_MEDICATION = "(none)"


def treatment_outcomes(tables: Tables) -> DataFrame:
    """Return outcome counts, total cost and exact median cost per treatment and medication."""
    group_keys = ["treatment_name", "medication"]
    treatments = tables.treatments.fillna({"medication": NO_MEDICATION})
    metrics = treatments.groupBy(*group_keys).agg(
        count("*").alias("treatments"),
        count_distinct("admission_id").alias("stays"),
        count_matching("outcome", "Successful").alias("successful"),
        count_matching("outcome", "Ongoing").alias("ongoing"),
        count_matching("outcome", "Failed").alias("failed"),
        count_matching("outcome", "Referred").alias("referred"),
        (count_matching("outcome", "Failed") / count("*")).alias("failure_rate"),
        total("treatment_cost").alias("total_cost"),
    )
    return metrics.join(
        lower_median(treatments, group_keys, "treatment_cost", "median_cost"),
        group_keys,
    )


def treatment_transitions(tables: Tables) -> DataFrame:
    """Return the frequency and average gap in days for each pair of consecutive treatments within a stay."""
    transitions = materialize(
        Timeline.of(
            tables.treatments, "admission_id", ["treatment_date", "treatment_id"]
        )
        .previous("before", "treatment_name", "treatment_date")
        .rows.where("before is not null")
        .groupBy(
            col("before.treatment_name").alias("from_treatment"),
            col("treatment_name").alias("to_treatment"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("admission_id").alias("stays"),
            F.sum(datediff("treatment_date", "before.treatment_date")).alias("days"),
        )
    )
    outgoing_totals = transitions.groupBy("from_treatment").agg(
        F.sum("transitions").alias("leaving")
    )
    return join_lookup(transitions, outgoing_totals, "from_treatment", "inner").select(
        "from_treatment",
        "to_treatment",
        "transitions",
        "stays",
        (col("transitions") / col("leaving")).alias("share"),
        (col("days") / col("transitions")).alias("avg_days_between"),
    )
