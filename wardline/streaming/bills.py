"""Streaming jobs for bill submissions: validation, hospital revenue and discharge-to-bill time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from wardline.changes.audit import status_changes_to
from wardline.functions.dates import MICROSECONDS_PER_HOUR
from wardline.functions.money import TOTAL_TYPE, zero_if_null, sum_or_zero
from wardline.integrity.guard import (
    is_below_cost,
    treatment_totals,
    with_treatment_total,
)
from wardline.operators.combine import (
    latest_per_key,
    join_lookup,
    filter_by_batch_keys,
    union_all,
)
from wardline.operators.timeline import Timeline
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion, Warehouse
from wardline.streaming.runner import read_feed, run_stream

TREATMENT_TOTALS = "treatment_totals"
ACCEPTED_BILLS = "passed_submissions"
REJECTED_BILLS = "refused_submissions"
LIVE_REVENUE = "live_hospital_revenue"
CURRENT_BILLS = "live_hospital_revenue_bills"
DISCHARGE_TO_BILL = "discharge_to_bill"
DISCHARGE_TO_BILL_EVENTS = "discharge_to_bill_events"

# A discharge should be billed within 14 days.
BILLING_DEADLINE = 14 * 24 * MICROSECONDS_PER_HOUR


def stream_billing_guard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each incoming bill to `ACCEPTED_BILLS` or `REJECTED_BILLS`, and return the rejected bills.

    Treatment cost totals are stored on the first run and recomputed only if the treatments change.
    """

    def write_treatment_totals(draft: DraftVersion) -> None:
        draft.arrange(
            TREATMENT_TOTALS,
            treatment_totals(draft.treatments),
            ["admission_id"],
            draft.treatments.count(),
        )

    def route_bills(draft: DraftVersion, batch_df: DataFrame) -> None:
        totals = filter_by_batch_keys(
            draft.around(TREATMENT_TOTALS, batch_df), batch_df, "admission_id"
        )
        bills_with_costs = with_treatment_total(batch_df, totals)
        rejected_bills = draft.append(
            REJECTED_BILLS,
            bills_with_costs.where(is_below_cost()).select(
                *batch_df.columns, "treatment_total"
            ),
        )
        draft.append(
            ACCEPTED_BILLS, batch_df.join(rejected_bills, "submission_id", "left_anti")
        )

    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    warehouse.run_once(
        TREATMENT_TOTALS,
        warehouse.current.fingerprint("treatments"),
        write_treatment_totals,
    )
    submissions = read_feed(spark, input_dir, "bill_submissions", files_per_batch)
    snapshot = run_stream(
        "billing_guard",
        submissions,
        warehouse,
        route_bills,
        interval,
        once_per=["submission_id"],
    )
    return snapshot[REJECTED_BILLS].select(
        "submission_id",
        "batch_id",
        "admission_id",
        "total_amount",
        "treatment_total",
        (col("treatment_total") - col("total_amount"))
        .cast(TOTAL_TYPE)
        .alias("shortfall"),
        "submitted_at",
    )


def stream_hospital_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain billed totals per hospital in `LIVE_REVENUE` as submissions supersede earlier bills.

    Stored stays and bills are read once. Each micro-batch then subtracts the superseded bills and adds
    their replacements. A submission is applied only if it is newer than the stay's current bill,
    which also makes duplicate deliveries idempotent.
    """
    submissions = (
        read_feed(spark, input_dir, "bill_submissions", files_per_batch)
        .where("admission_id is not null and total_amount is not null")
        .select("admission_id", "submission_id", _bill_struct())
    )
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    return run_stream(LIVE_REVENUE, submissions, warehouse, _update_revenue, interval)[
        LIVE_REVENUE
    ]


def stream_discharge_to_bill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `DISCHARGE_TO_BILL`, which matches each discharge to the stay's first bill within 14 days.

    Either event may arrive first; a discharge appears as unbilled until its bill arrives. Both feeds are
    merged into one timeline per stay to avoid a many-to-many join on stays with many discharges and bills.
    """
    discharges = read_feed(
        spark, input_dir, "admission_changes", files_per_batch
    ).where(status_changes_to("Discharged"))
    discharges = discharges.selectExpr(
        "admission_id",
        "unix_micros(changed_at) as time",
        "false as is_bill",
        "change_id as id",
        "hospital_id",
    )
    bills = read_feed(spark, input_dir, "bill_submissions", files_per_batch).where(
        "admission_id is not null"
    )
    bills = bills.selectExpr(
        "admission_id",
        "unix_micros(submitted_at) as time",
        "true as is_bill",
        "submission_id as id",
        "total_amount",
    )
    events = discharges.unionByName(bills, allowMissingColumns=True)
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    return run_stream(DISCHARGE_TO_BILL, events, warehouse, _update_matches, interval)[
        DISCHARGE_TO_BILL
    ].drop("period")


def _bill_struct() -> Column:
    return struct(
        "total_amount", "insurance_covered", "patient_paid", "payment_status"
    ).alias("bill")


def _update_revenue(draft: DraftVersion, submissions: DataFrame) -> None:
    if LIVE_REVENUE in draft:
        previous_revenue = draft[LIVE_REVENUE]
    else:
        bills = draft.billing.select(
            "admission_id",
            lit(None).cast("long").alias("submission_id"),
            _bill_struct(),
        )
        stays = draft.admissions.select("admission_id", "hospital_id").join(
            bills, "admission_id", "left"
        )
        initial_bills = draft.arrange(
            CURRENT_BILLS, stays, ["admission_id"], draft.admissions.count()
        )
        previous_revenue = _compute_revenue_deltas(initial_bills, "bill", 1)
    new_bills = materialize(_get_superseding_bills(draft, submissions))
    contributions = union_all(
        [
            previous_revenue,
            _compute_revenue_deltas(new_bills, "bill", 1),
            _compute_revenue_deltas(new_bills, "replaced", -1),
        ]
    )
    amount_cols = (
        "gross_revenue",
        "insurance_revenue",
        "patient_revenue",
        "total_outstanding",
    )
    totals = contributions.groupBy("hospital_id").agg(
        F.sum("billed_stays").alias("billed_stays"),
        *(sum_or_zero(name).alias(name) for name in amount_cols),
        F.sum("pending_payments").alias("pending_payments"),
    )
    draft.replace(LIVE_REVENUE, totals)
    draft.put(CURRENT_BILLS, new_bills.drop("replaced"), ["admission_id"])


def _get_superseding_bills(draft: DraftVersion, submissions: DataFrame) -> DataFrame:
    """Return submissions that become a known stay's current bill, with the hospital and any `replaced` bill."""
    current_bills = draft.around(CURRENT_BILLS, submissions)
    return (
        current_bills.withColumnsRenamed(
            {"submission_id": "id_in_force", "bill": "replaced"}
        )
        .join(
            latest_per_key(submissions, ["admission_id"], "submission_id"),
            "admission_id",
        )
        .where("id_in_force is null or submission_id > id_in_force")
        .select(*current_bills.columns, "replaced")
    )


def _compute_revenue_deltas(df: DataFrame, bill_col: str, sign: int) -> DataFrame:
    """Return each bill's contribution to its hospital's totals. A negative `sign` reverses the contribution."""
    billed, covered, paid = (
        zero_if_null(f"{bill_col}.{field}") * sign
        for field in ("total_amount", "insurance_covered", "patient_paid")
    )
    return df.where(col(bill_col).isNotNull()).select(
        "hospital_id",
        lit(sign).alias("billed_stays"),
        billed.alias("gross_revenue"),
        covered.alias("insurance_revenue"),
        paid.alias("patient_revenue"),
        (billed - covered - paid).alias("total_outstanding"),
        when(col(f"{bill_col}.payment_status") == "Pending", sign)
        .otherwise(0)
        .alias("pending_payments"),
    )


def _update_matches(draft: DraftVersion, events: DataFrame) -> None:
    """Recompute bill matches for discharges in each new event's period and the preceding period.

    The period length equals the billing deadline, so a matching bill is in the discharge's period or the next.
    Duplicate deliveries are idempotent because they upsert the same rows.
    """
    stay_period_key = ["admission_id", "period"]
    period = col("period")
    new_events = materialize(
        events.distinct().withColumn("period", expr(f"time div {BILLING_DEADLINE}"))
    )
    draft.put(DISCHARGE_TO_BILL_EVENTS, new_events, ["id", "is_bill"], stay_period_key)
    lookup_keys = new_events.select(
        *stay_period_key, explode(lit([-1, 0, 1])).alias("step")
    )
    lookup_keys = lookup_keys.withColumn("period", period + col("step"))
    rematch_flags = lookup_keys.groupBy(*stay_period_key).agg(
        (F.min("step") <= 0).alias("rematch")
    )
    candidate_events = join_lookup(
        draft.around(DISCHARGE_TO_BILL_EVENTS, lookup_keys),
        rematch_flags,
        stay_period_key,
        "inner",
    )
    # Discharges sort before bills on ties, so a bill with the same timestamp still matches.
    matches = (
        Timeline.of(
            materialize(candidate_events), "admission_id", ["time", "is_bill", "id"]
        )
        .min_after("next", when(col("is_bill"), struct("time", "id", "total_amount")))
        .rows.where("rematch and not is_bill")
        .withColumn(
            "bill",
            when(col("next.time") - col("time") <= BILLING_DEADLINE, col("next")),
        )
        .selectExpr(
            "id as change_id",
            "admission_id",
            "hospital_id",
            "timestamp_micros(time) as discharged_at",
            "bill.id as submission_id",
            "timestamp_micros(bill.time) as submitted_at",
            "bill.total_amount",
            "period",
        )
    )
    draft.put(DISCHARGE_TO_BILL, materialize(matches), ["change_id"], stay_period_key)
