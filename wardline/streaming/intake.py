"""Streaming job that routes raw insert requests to typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, size, when

from wardline.functions.dates import utc_day
from wardline.integrity.payloads import INTAKE_TARGETS, validate_payloads, typed_columns
from wardline.operators.combine import union_all
from wardline.schema import INTAKE_RECORDS
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion, Warehouse
from wardline.streaming.runner import read_feed, run_stream

STAGING_QUARANTINE = "staging_quarantine"

_ORIGIN_COLUMNS = ("intake_id", "submitted_by", "received_at")


def staging_table(table: str) -> str:
    """Return the name of the table that stages valid requests for `table`, typed and with defaults but no ids yet."""
    return f"staged_{table}"


def stream_intake_routing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stage valid requests, quarantine invalid ones, and return both counts per target and UTC day.

    Only payloads are validated here, not foreign keys or unique constraints.
    """
    requests = read_feed(spark, input_dir, "intake_records", files_per_batch)
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    snapshot = run_stream(
        "intake_routing",
        requests,
        warehouse,
        _route_requests,
        interval,
        once_per=["intake_id"],
    )
    targets = [spec.name for spec in INTAKE_TARGETS]
    staged_dfs = [
        snapshot[staging_table(target)].selectExpr(
            f"'{target}' as target", "received_at", "true as valid"
        )
        for target in targets
    ]
    target_col = when(
        col("target_table").isin(*targets), col("target_table")
    ).otherwise("unknown")
    quarantined_df = snapshot[STAGING_QUARANTINE].select(
        target_col.alias("target"), "received_at", lit(False).alias("valid")
    )
    return (
        union_all([*staged_dfs, quarantined_df])
        .groupBy("target", utc_day("received_at").alias("received_date"))
        .agg(
            count_if("valid").alias("staged"),
            count_if(~col("valid")).alias("quarantined"),
        )
    )


def _route_requests(draft: DraftVersion, requests: DataFrame) -> None:
    validated_df = materialize(validate_payloads(requests))
    outputs = {
        STAGING_QUARANTINE: validated_df.where("size(reasons) > 0").select(
            *INTAKE_RECORDS.columns, "reasons"
        )
    }
    for spec in INTAKE_TARGETS:
        accepted_df = validated_df.where(
            (col("target_table") == spec.name) & (size("reasons") == 0)
        )
        outputs[staging_table(spec.name)] = accepted_df.select(
            *_ORIGIN_COLUMNS, *typed_columns(spec)
        )
    draft.append_each(outputs)
