"""Jobs that modify the billing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    lit,
    nullif,
    size,
    when,
)

from wardline.changes.bills import (
    DUPLICATE_BILL_REASON,
    validate_submissions,
    upsert_bills,
    get_latest_valid_submissions,
    insert_rejection_reasons,
    with_batch_verdicts,
)
from wardline.changes.ids import with_new_ids
from wardline.changes.statements import delete_rows
from wardline.functions.labels import first_matching_label
from wardline.integrity.columns import collect_reasons
from wardline.operators.combine import join_lookup
from wardline.schema import BILL_SUBMISSIONS, BILLING
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion, Warehouse, read_tables

BATCH_LEDGER = "bill_batch_ledger"
BATCH_QUARANTINE = "bill_batch_quarantine"
UPSERT_LEDGER = "newest_usable_submissions"
UPSERT_QUARANTINE = "bill_upsert_quarantine"

# Rejection reasons for otherwise valid bills, keyed by batch verdict.
BATCH_REASONS = {
    "invalid": "batch: another of its bills is invalid",
    "conflict": "batch: would give a stay a second bill",
    "late": "batch: was settled before this bill arrived",
}


def billing_batch_insert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically append or quarantine each batch of submitted bills; return the verdict per batch.

    Each batch is processed once. Bills that arrive after that run are included in the batch's
    `bill_count` but are quarantined.
    """
    submissions = read_tables(spark, input_dir).bill_submissions
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        validated = validate_submissions(
            draft.unseen(BATCH_LEDGER, submissions, "submission_id"), draft
        )
        processed_batches = (
            draft.get(BATCH_LEDGER, "batch_id bigint").select("batch_id").distinct()
        )
        on_time = with_batch_verdicts(
            join_lookup(validated, processed_batches, "batch_id", "left_anti")
        )
        late = join_lookup(
            validated, processed_batches, "batch_id", "left_semi"
        ).withColumn("verdict", lit("late"))
        _write_batch_results(draft, materialize(on_time.unionByName(late)))
    return (
        draft[BATCH_LEDGER]
        .groupBy("batch_id")
        .agg(
            count("*").alias("bill_count"),
            F.min(nullif("verdict", lit("late"))).alias("verdict"),
            F.min("bill_id").alias("first_bill_id"),
        )
    )


def billing_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid submission for each stay; return all bills with their `action`.

    A submission replaces the stay's existing bill, or is inserted if it passes the billing guard.
    An older submission that arrives after a newer one is ignored, even if the guard rejected the newer one.
    """
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        validated = validate_submissions(
            read_tables(spark, input_dir).bill_submissions, draft
        )
        latest = materialize(
            _drop_superseded(draft, get_latest_valid_submissions(validated))
        )
        merged = draft.replace("billing", upsert_bills(draft, latest))
        draft.put(
            UPSERT_LEDGER,
            latest.select("admission_id", "submission_id"),
            ["admission_id"],
        )
        draft.append_unseen(
            UPSERT_QUARANTINE,
            _get_rejected_submissions(validated, latest),
            "submission_id",
        )
    return merged


def insurer_delete_set_null(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    where: str = "coverage_type = 'Basic'",
) -> DataFrame:
    """Atomically delete insurers matching the SQL predicate `where` and set their bills' foreign keys to null.

    Returns all bills with a `cleared` flag.
    """
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        return delete_rows(draft, "insurance_providers", expr(where))["billing"]


def _write_batch_results(draft: DraftVersion, submissions: DataFrame) -> None:
    outcome_columns = ["submission_id", "batch_id", "verdict"]
    committed = submissions.where("verdict = 'committed'")
    failed = submissions.where("verdict != 'committed'")
    with_ids = with_new_ids(committed, draft, "billing", ["batch_id", "submission_id"])
    inserted = draft.append(
        "billing", with_ids.select(*BILLING.columns, *outcome_columns)
    )
    ledger = inserted.select(*outcome_columns, "bill_id").unionByName(
        failed.select(*outcome_columns), allowMissingColumns=True
    )
    draft.append_each(
        {BATCH_LEDGER: ledger, BATCH_QUARANTINE: _with_batch_reasons(failed)}
    )


def _with_batch_reasons(failed: DataFrame) -> DataFrame:
    row_reasons = concat(
        "reasons",
        collect_reasons(
            [when(col("stored_bill_id").isNotNull(), DUPLICATE_BILL_REASON)]
        ),
    )
    batch_reasons = array(
        first_matching_label(BATCH_REASONS, lambda verdict: col("verdict") == verdict)
    )
    reasons = when(size(row_reasons) > 0, row_reasons).otherwise(batch_reasons)
    return failed.select(*BILL_SUBMISSIONS.columns, "verdict", reasons.alias("reasons"))


def _drop_superseded(draft: DraftVersion, latest: DataFrame) -> DataFrame:
    ledger = draft.get(UPSERT_LEDGER, "admission_id bigint, submission_id bigint")
    return (
        latest.join(
            ledger.withColumnRenamed("submission_id", "merged_id"),
            "admission_id",
            "left",
        )
        .where("merged_id is null or submission_id >= merged_id")
        .drop("merged_id")
    )


def _get_rejected_submissions(validated: DataFrame, latest: DataFrame) -> DataFrame:
    columns = [*BILL_SUBMISSIONS.columns, "reasons"]
    rejected_inserts = latest.where("action is null").withColumn(
        "reasons", insert_rejection_reasons()
    )
    return (
        validated.where("size(reasons) > 0")
        .select(columns)
        .unionByName(rejected_inserts.select(columns))
    )
