"""Forecast each service's hourly log volume a week ahead, for capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from logscope.functions.names import extract_service
from logscope.functions.times import DAY_MS, HOUR_MS, WEEK_MS, period_start
from logscope.operators.counting import partial_distinct_counts
from logscope.workspace import materialize

_HOURS_PER_WEEK = WEEK_MS // HOUR_MS

# Exponential decay: each week has half the weight of the following week.
_WEEKLY_DECAY = 0.5

# Maximum factor by which a service's volume is expected to recover in one week after a drop.
_MAX_REBOUND = 1.5


def hourly_volume(entries: DataFrame) -> DataFrame:
    """Count the `entries` collected per `service` and `hour` (in epoch milliseconds)."""
    hour = period_start(unix_millis("collected_at"), HOUR_MS).alias("hour")
    return (
        partial_distinct_counts(entries, hour)
        .groupBy(extract_service(), "hour")
        .agg(F.sum("entries").alias("entries"))
    )


def forecast_week(volume: DataFrame, start_ms: int) -> DataFrame:
    """Forecast the 168 hours starting at `start_ms` from the preceding `hourly_volume`.

    The seasonal baseline is the service's level times its hour-of-day and day-of-week factors. The
    residual for each hour of the week is added in proportion to the week-over-week autocorrelation
    of the residuals, so a weekly batch job is forecast but a one-off spike is not. `naive_entries`,
    the count one week earlier, is included for comparison.
    """
    entries = col("entries")
    weeks_ago = col("weeks_ago")
    hour_of_week = col("slot")
    weight = F.pow(lit(_WEEKLY_DECAY), weeks_ago)
    service_window = Window.partitionBy("service")
    hour_window = Window.partitionBy("service", hour_of_week)

    def weighted_mean(value: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("service", *partition_cols)
        return F.sum(value * weight).over(window) / F.sum(weight).over(window)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    level = col("level")
    baseline = col("smooth")
    residual = entries - col("smooth")
    prev_residual = col("earlier_remainder")
    autocorrelation = safe_divide(
        F.sum(residual * prev_residual).over(service_window),
        F.sum(prev_residual**2).over(service_window),
    )
    residual_weight = least(greatest(autocorrelation, lit(0.0)), lit(1.0))
    last_week_level = avg(when(weeks_ago == 1, entries)).over(service_window)
    damping = least(safe_divide(last_week_level * _MAX_REBOUND, level), lit(1.0))
    forecast = damping * (
        baseline + residual_weight * weighted_mean(residual, hour_of_week)
    )
    return (
        _fill_missing_hours(volume, start_ms)
        .withColumn("level", weighted_mean(entries))
        .withColumn(
            "smooth",
            safe_divide(
                weighted_mean(entries, hour_of_week % 24)
                * weighted_mean(entries, floor(hour_of_week / 24)),
                level,
            ),
        )
        .withColumn(
            "earlier_remainder", lead(residual).over(hour_window.orderBy(weeks_ago))
        )
        .withColumn("forecast_entries", greatest(forecast, lit(0.0)))
        .filter(weeks_ago == 1)
        .select(
            "service",
            (col("hour") + WEEK_MS).alias("hour"),
            entries.alias("naive_entries"),
            "forecast_entries",
        )
    )


def log_volume_forecast(entries: DataFrame) -> DataFrame:
    """Backtest the forecast on the seven calendar days ending on the latest collection date."""
    volume = materialize(hourly_volume(entries), "volume")
    last_day = volume.agg(F.max(period_start(col("hour"), DAY_MS))).first()[0] or 0
    return (
        forecast_week(volume, last_day + DAY_MS - WEEK_MS)
        .join(volume, ["service", "hour"], "left")
        .select(
            "service",
            timestamp_millis("hour").alias("hour_start"),
            zeroifnull("entries").alias("actual_entries"),
            "naive_entries",
            "forecast_entries",
        )
    )


def _fill_missing_hours(volume: DataFrame, start_ms: int) -> DataFrame:
    """Return one row per service, past week and hour of the week (`slot`), filling gaps with 0."""
    num_weeks = ceil((start_ms - F.min("hour")) / WEEK_MS)
    return (
        volume.filter(col("hour") < start_ms)
        .groupBy("service")
        .agg(num_weeks.alias("weeks"))
        .select("service", explode(sequence(lit(1), "weeks")).alias("weeks_ago"))
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .withColumn(
            "hour", start_ms - col("weeks_ago") * WEEK_MS + col("slot") * HOUR_MS
        )
        .join(volume, ["service", "hour"], "left")
        .fillna(0, ["entries"])
    )
