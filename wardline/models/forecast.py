"""Monthly admission forecasts per hospital."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from wardline.defaults import FORECAST_START_DATE
from wardline.functions.dates import month_label, month_number
from wardline.functions.money import zero_if_null
from wardline.models.training import report
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables
from wardline.sources.warehouse import Warehouse, read_tables

ADMISSION_FORECAST = "admission_forecast"

# Pseudo-count added to both actual and trend stays to shrink each seasonal factor toward 1.
SEASON_PRIOR_STAYS = 20

# Number of historical stays at which the hospital and network trends have equal weight.
TREND_PRIOR_STAYS = 500


def admission_volume_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_month: date = FORECAST_START_DATE,
    months_ahead: int = 6,
    baseline_months: int = 48,
) -> DataFrame:
    """Return forecast and actual monthly admissions for each hospital, starting at `first_month`.

    The forecast is a linear trend times a monthly seasonal factor. Seasonality is estimated across
    the network, since a single hospital has too few stays to separate it from noise. For the same
    reason, a small hospital's trend is shrunk toward the network trend. The model is fitted on the
    full history and evaluated against the hospital's mean over the last `baseline_months`.
    """
    monthly_stays = materialize(
        _count_monthly_stays(
            read_tables(spark, input_dir), first_month, baseline_months, months_ahead
        )
    )
    step = col("step")
    stays = col("stays")
    season = col("season")
    by_hospital = Window.partitionBy("hospital_id")
    monthly_mean = avg(when(step < 0, stays)).over(by_hospital)
    historical_stays = F.sum(when(step < 0, stays)).over(by_hospital)
    weight = historical_stays / (historical_stays + TREND_PRIOR_STAYS)
    trend = weight * _linear_trend(stays / season, by_hospital) + (
        1 - weight
    ) * monthly_mean * col("growth")
    output_cols = {
        "month": month_label(add_months(lit(first_month), step)),
        "actual_admissions": stays,
        "forecast_admissions": trend * season,
        "baseline_admissions": avg(
            when(step.between(-baseline_months, -1), stays)
        ).over(by_hospital),
    }
    horizon_df = (
        monthly_stays.join(_network_factors(monthly_stays), "step")
        .withColumns(output_cols)
        .where(step >= 0)
    )
    metrics = {
        "model_error": expr("sum(abs(actual_admissions - forecast_admissions))"),
        "baseline_error": expr("sum(abs(actual_admissions - baseline_admissions))"),
    }
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        forecasts = draft.replace(
            ADMISSION_FORECAST, horizon_df.select("hospital_id", *output_cols)
        )
        report(draft, ADMISSION_FORECAST, forecasts, metrics)
    return forecasts.drop("baseline_admissions")


def _count_monthly_stays(
    tables: Tables, first_month: date, min_history_months: int, months_ahead: int
) -> DataFrame:
    """Count stays per hospital and month. `step` is the month offset from `first_month`, negative for history."""
    step = month_number("admission_date") - month_number(lit(first_month))
    counts = materialize(
        tables.admissions.groupBy("hospital_id", step.alias("step")).agg(
            count("*").alias("stays")
        )
    )
    min_step = counts.agg(least(F.min("step"), lit(-min_history_months))).first()[0]
    steps = explode(sequence(lit(min_step), lit(months_ahead - 1))).alias("step")
    return (
        tables.hospitals.select("hospital_id", steps)
        .join(counts, ["hospital_id", "step"], "left")
        .fillna(0)
    )


def _network_factors(monthly_stays: DataFrame) -> DataFrame:
    """Return the network's growth (trend / monthly mean) and seasonal (stays / trend) factors for each `step`."""
    # The aggregate has one row per month, so the windows need no finer partitioning.
    all_months = Window.partitionBy()
    by_calendar_month = Window.partitionBy(pmod("step", lit(12)))
    network_totals = monthly_stays.groupBy("step").agg(F.sum("stays").alias("stays"))

    def historical_value(column: str) -> Column:
        return when(col("step") < 0, col(column))

    def smoothed_seasonal_sum(column: str) -> Column:
        return (
            zero_if_null(F.sum(historical_value(column)).over(by_calendar_month))
            + SEASON_PRIOR_STAYS
        )

    return network_totals.withColumn(
        "trend", _linear_trend(col("stays"), all_months)
    ).select(
        "step",
        zero_if_null(
            try_divide("trend", avg(historical_value("stays")).over(all_months))
        ).alias("growth"),
        (smoothed_seasonal_sum("stays") / smoothed_seasonal_sum("trend")).alias(
            "season"
        ),
    )


def _linear_trend(value: Column, window: WindowSpec) -> Column:
    """Fit a least-squares line to each window partition's history and evaluate it at each step, floored at 0."""
    step = col("step")
    observed = when(step < 0, value)
    fitted = (
        regr_intercept(observed, step).over(window)
        + regr_slope(observed, step).over(window) * step
    )
    return greatest(fitted, lit(0.0))
