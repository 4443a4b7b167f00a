"""Streaming alerts for patients readmitted soon after a discharge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    row_number,
    unix_date,
    when,
)

from wardline.changes.audit import is_admission
from wardline.functions.stays import READMISSION_DAYS
from wardline.operators.combine import join_lookup
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion, Warehouse
from wardline.streaming.runner import read_feed, run_stream

READMISSION_ALERTS = "readmission_alerts"
NEW_ADMISSIONS = "readmission_alert_admissions"
KNOWN_DISCHARGES = "readmission_alert_discharges"

_ADMISSION_COLUMNS = [
    "change_id",
    "admission_id",
    "patient_id",
    "hospital_id",
    "admission_date",
]
_PATIENT_PERIOD_KEY = ["patient_id", "period"]


def stream_readmission_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `READMISSION_ALERTS`: new stays that begin within 30 days of a known discharge.

    A discharge counts as known if it was already stored or has a lower change id than the admission.
    A late-arriving change still raises the alert or updates it to a more recent discharge.
    Stored stays are read only once, in the first micro-batch.
    """
    events = (
        read_feed(spark, input_dir, "admission_changes", files_per_batch)
        .where(is_admission() | col("discharge_date").isNotNull())
        .select(*_ADMISSION_COLUMNS, "op", "discharge_date")
    )
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    return run_stream(READMISSION_ALERTS, events, warehouse, _update_alerts, interval)[
        READMISSION_ALERTS
    ]


def find_alerts(admissions: DataFrame, discharges: DataFrame) -> DataFrame:
    """Match each admission to the patient's latest discharge from another stay in the preceding 30 days.

    A discharge's `change_id` marks when it became known; null means it was in the initial data. Only the
    first two known stays per patient and discharge date are needed (two, as one may be the admission itself).
    This limits join fan-out to two rows per day across two periods, however many stays a patient has.
    """
    patient_day_key = ["patient_id", "discharge_date"]
    discharge_rank = row_number().over(
        Window.partitionBy(*patient_day_key).orderBy("known_since", "discharged_id")
    )
    candidates = (
        discharges.groupBy(*patient_day_key, col("admission_id").alias("discharged_id"))
        .agg(
            when(count("change_id") == count("*"), F.min("change_id")).alias(
                "known_since"
            )
        )
        .withColumn("place", discharge_rank)
        .where("place <= 2")
        .withColumn("period", _period_index("discharge_date"))
    )
    return (
        join_lookup(
            _explode_lookback_periods(admissions),
            candidates,
            _PATIENT_PERIOD_KEY,
            "inner",
        )
        .where(
            datediff("admission_date", "discharge_date").between(0, READMISSION_DAYS)
        )
        .where(
            "discharged_id != admission_id and (known_since is null or known_since < change_id)"
        )
        .groupBy(*_ADMISSION_COLUMNS)
        .agg(F.max("discharge_date").alias("prev_discharge_date"))
        .withColumn("gap_days", datediff("admission_date", "prev_discharge_date"))
    )


def _update_alerts(draft: DraftVersion, events: DataFrame) -> None:
    """Recompute alerts only for new admissions and those that a new discharge may affect.

    New discharges can add or update an alert but never retract one. Duplicate deliveries are
    idempotent because they upsert the same rows.
    """
    new_admissions = materialize(
        events.where(is_admission())
        .select(*_ADMISSION_COLUMNS, _period_index("admission_date"))
        .distinct()
    )
    new_discharges = materialize(_extract_discharges(events).distinct())
    draft.put(NEW_ADMISSIONS, new_admissions, ["change_id"], _PATIENT_PERIOD_KEY)
    if KNOWN_DISCHARGES in draft:
        draft.put(KNOWN_DISCHARGES, new_discharges, ["change_id"])
    else:
        initial_discharges = _extract_discharges(
            draft.admissions.withColumn("change_id", lit(None))
        )
        draft.arrange(
            KNOWN_DISCHARGES,
            new_discharges.union(initial_discharges),
            _PATIENT_PERIOD_KEY,
            draft.admissions.count(),
        )

    affected_admissions = _read_patient_periods(
        draft, NEW_ADMISSIONS, new_discharges, also=1
    )
    admissions = materialize(new_admissions.unionByName(affected_admissions).distinct())
    alerts = find_alerts(
        admissions, _read_patient_periods(draft, KNOWN_DISCHARGES, admissions, also=-1)
    )
    draft.put(READMISSION_ALERTS, materialize(alerts), ["change_id"])


def _extract_discharges(stays: DataFrame) -> DataFrame:
    discharged_stays = stays.where("discharge_date is not null")
    return discharged_stays.select(
        "patient_id",
        "admission_id",
        "discharge_date",
        "change_id",
        _period_index("discharge_date"),
    )


def _read_patient_periods(
    draft: DraftVersion, table: str, df: DataFrame, also: int
) -> DataFrame:
    """Read the rows of `table` for each patient and period in `df`, plus the period at offset `also`."""
    period = col("period")
    keys_df = df.select(
        "patient_id", explode(array(period, period + also)).alias("period")
    )
    return draft.around(table, keys_df).join(
        keys_df.distinct(), _PATIENT_PERIOD_KEY, "left_semi"
    )


def _period_index(date_col: str) -> Column:
    """Bin dates into lookback-length periods, so a lookback spans only the current and previous period."""
    return floor(unix_date(date_col) / READMISSION_DAYS).alias("period")


def _explode_lookback_periods(admissions: DataFrame) -> DataFrame:
    admission_period = _period_index("admission_date")
    return admissions.select(
        *_ADMISSION_COLUMNS,
        explode(array(admission_period, admission_period - 1)).alias("period"),
    )
